"""Reading the raw line tables and parquet tables; writing and committing tables."""
