"""Readers and writers: Parquet export tables, CSV file families, result tables."""
