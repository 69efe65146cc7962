"""Column expressions: date and time arithmetic, text parsing and numeric helpers."""
