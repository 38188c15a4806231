"""Column expressions for date strings, JSON values and launch metrics."""
