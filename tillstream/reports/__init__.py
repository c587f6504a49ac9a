"""Read-only batch reports on the order feed, data quality and sales."""
