"""Readers for tables and collections: Parquet folders, JDBC sources and file streams."""
