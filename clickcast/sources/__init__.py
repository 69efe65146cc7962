"""I/O for input tables, delimited text, output directories and stored tables."""
