"""Column expressions for row-level logic."""
