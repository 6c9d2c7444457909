"""Serving: named views for the application's screens, with row-level security."""
