"""Column expressions shared across jobs, composed from Spark's built-in functions."""
