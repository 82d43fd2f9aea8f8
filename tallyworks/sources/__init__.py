"""Schemas, readers and writers for Parquet tables, CSV and text files, and persisted tables."""
