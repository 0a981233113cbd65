"""Output sinks: Parquet tables, database tables, load logs and the vector store."""
