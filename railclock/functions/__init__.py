"""Column expressions: times, surrogate keys, JSON values, delays and geometry."""
