"""Column expressions. All use built-in Spark functions, so they work in batch and streaming."""
