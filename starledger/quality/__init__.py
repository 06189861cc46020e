"""Data quality: constraints that Parquet does not enforce, and reconciliations."""
