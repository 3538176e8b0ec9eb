"""Readers: declared table schemas, Parquet tables, and delivered CSV lines."""
