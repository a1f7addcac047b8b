"""Column expressions. Each takes column names and returns a Column of built-in functions."""
