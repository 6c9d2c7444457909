"""Millrace: loads ERP change feeds through staging and canonical tables into a star schema."""

__version__ = "0.1.0"
