"""Streaming jobs. Each ``start_*`` function incrementally updates tables from its sources."""
