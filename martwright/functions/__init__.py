"""Column expressions: text, dates and exact money arithmetic."""
