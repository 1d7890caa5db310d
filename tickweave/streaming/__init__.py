"""Structured Streaming jobs. Each takes a `runs.RunConfig` and returns a query for the caller to await or stop."""
