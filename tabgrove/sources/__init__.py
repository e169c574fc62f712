"""Schema definitions, readers and writers for Parquet tables, CSV files and raw CSV lines."""
