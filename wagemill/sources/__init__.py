"""Data sources and sinks: files, topics, Parquet tables, databases and warehouses."""
