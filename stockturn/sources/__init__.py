"""Data sources and sinks: feed files, Parquet tables, the warehouse and scratch storage."""
