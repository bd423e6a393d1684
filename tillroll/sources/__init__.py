"""Readers and writers: Parquet tables by name, and headed CSV files."""
