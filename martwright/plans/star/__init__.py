"""The star schema: quality gate, six dimensions, sales fact table and initial load."""
