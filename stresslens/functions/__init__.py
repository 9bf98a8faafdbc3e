"""Column expressions: exact money sums, rounding, ratios and stress bands."""
