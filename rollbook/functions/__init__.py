"""Column expressions: missing values, text, numbers and dates."""
