"""Readers for provider data, from raw files or Parquet landing tables."""
