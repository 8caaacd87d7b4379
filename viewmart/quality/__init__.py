"""Data quality jobs. Parquet does not enforce constraints, so these jobs validate the schema's rules."""
