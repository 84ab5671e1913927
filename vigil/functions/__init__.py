"""Column expressions: exact rounding, calendar features and the scoring formulas."""
