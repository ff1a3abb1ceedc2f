"""Column expressions: parsing, text, time, vectors and tracking parameters."""
