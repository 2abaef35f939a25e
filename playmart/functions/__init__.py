"""Column expressions for time, numbers, text and ordering."""
