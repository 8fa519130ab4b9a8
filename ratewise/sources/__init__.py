"""Readers and writers: Parquet tables, raw text exports, zip archives, result sinks."""
