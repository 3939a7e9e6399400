"""Reading and writing: parquet tables, delivered CSV files, the JSON run summary and SQL views."""
