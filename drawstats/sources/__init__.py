"""Readers and writers: stored Parquet tables, CSV exchange formats, saved pages and the broker."""
