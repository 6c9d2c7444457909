"""Data quality: validation, profiling, referential integrity and cross-layer reconciliation."""
