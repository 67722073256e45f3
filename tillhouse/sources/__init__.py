"""Data sources and sinks: Parquet, flat files, JSON pages and databases."""
