"""Dimensional warehousing and data quality on PySpark."""

__version__ = "0.1.0"
