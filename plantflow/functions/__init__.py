"""Column expressions: parsing, numeric coercion, measures and class labels."""
