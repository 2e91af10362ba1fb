"""Column expressions for the rating formulas, text fields and dates."""
