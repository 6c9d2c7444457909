"""Silver: canonical tables with one row per record, and version history for master data."""
