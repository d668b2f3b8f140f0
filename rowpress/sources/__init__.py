"""Read the inputs of an export: Parquet tables, CSV folders, database queries and file feeds."""
