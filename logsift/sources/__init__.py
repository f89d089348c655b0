"""Readers and writers: parquet tables, raw log text, staged counts, reports."""
