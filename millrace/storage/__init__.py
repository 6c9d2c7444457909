"""Storage layer: Parquet tables with atomic commits, the run log and dead letters."""
