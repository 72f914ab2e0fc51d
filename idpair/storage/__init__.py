"""Output storage: plain Parquet folders, versioned tables and shared scratch space."""
