"""Column expressions: value rendering, exact rounding, naming, meanings, extraction, embedding."""
