"""Table storage: scratch space and versioned releases of Parquet tables."""
