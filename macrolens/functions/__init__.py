"""Column expressions used by the operators (parsing, rounding, labels)."""
