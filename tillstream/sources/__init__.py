"""Order sources: the landing folder, its persisted schema, and historical replay."""
