"""Readers and writers: parquet tables, manifest CSV text, CSV sinks, models."""
