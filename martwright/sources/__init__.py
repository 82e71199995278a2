"""Data sources and sinks: source tables, delivered CSV files and stored tables."""
