"""Readers and writers for the registry's Parquet extracts."""
