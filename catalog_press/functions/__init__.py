"""Column expressions shared by the jobs, using only Spark built-in functions."""
