"""Output sinks: the Parquet lake, a relational table, a key-value cache, CSV and plain Parquet tables."""
