"""Readers and writers for Parquet directories, stored tables, CSV lakes and databases."""
