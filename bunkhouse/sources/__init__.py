"""Readers and writers for Parquet tables, CSV feeds, JDBC databases and published releases."""
