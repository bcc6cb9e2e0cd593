"""Column expressions of the order warehouse."""
