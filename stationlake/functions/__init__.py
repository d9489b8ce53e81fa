"""Column expressions: line parsing, object keys, dates and exact rounding."""
