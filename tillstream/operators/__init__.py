"""DataFrame transformations that are independent of tables, paths and checkpoints."""
