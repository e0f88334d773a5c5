"""Storage I/O: versioned Parquet tables, text extracts and shared staging storage."""
