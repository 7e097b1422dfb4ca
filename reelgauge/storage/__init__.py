"""Output storage: shared directories, Parquet and text sinks, and catalog tables."""
