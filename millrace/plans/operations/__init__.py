"""Operational jobs: monitor runs and sources, and manage watermarks and dead letters."""
