"""Column expressions: parsing, geometry, labels and flags."""
