"""Readers and writers: Parquet tables, lineup list files, delimited logs, JSON records."""
