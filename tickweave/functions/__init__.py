"""Column expressions. All use only built-in Spark functions, and none raises on malformed data."""
