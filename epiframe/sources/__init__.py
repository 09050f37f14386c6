"""Readers and writers: Parquet tables, raw landing lines and text results."""
