"""Column expressions: the log layout, clock times and random draws."""
