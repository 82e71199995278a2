"""Published aggregates and dashboard extracts."""
