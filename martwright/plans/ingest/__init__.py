"""Ingest delivered files into staged, conformed and country-linked tables."""
