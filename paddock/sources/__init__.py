"""Sources: the raw Parquet tables and landed CSV files."""
