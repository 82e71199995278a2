"""Test helpers: synthetic datasets, row comparison and pure-Python reference implementations."""
