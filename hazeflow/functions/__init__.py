"""Column expressions: surrogate keys, JSON handling and numeric casts."""
