"""Input sources: Parquet tables and message topics, each with an explicit schema."""
