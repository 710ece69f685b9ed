"""Column expressions and DataFrame-level metric functions."""
