"""I/O for Parquet tables and feeds, the persisted star schema, and shared scratch space."""
