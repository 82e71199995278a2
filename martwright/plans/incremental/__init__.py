"""Incremental merge of delta batches into the star schema."""
