"""Tables that are updated incrementally through atomic commits."""
