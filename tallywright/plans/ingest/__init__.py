"""Data ingestion and export: landed CSV files, incremental loads and change feeds."""
