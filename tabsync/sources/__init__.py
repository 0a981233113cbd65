"""Data sources: CSV files, archived CSV deliveries, database tables and Parquet datasets."""
