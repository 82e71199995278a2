"""Data quality rules, reports and profiling for the sales model."""
