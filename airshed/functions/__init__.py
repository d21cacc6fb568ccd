"""Column expressions: missing values, text cleaning, time conversion and payload parsing."""
