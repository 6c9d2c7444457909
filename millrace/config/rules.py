"""Validation rules as declared in ``rules.json``."""

from millrace.config import read_config


def get_validation_rules() -> dict[str, dict[str, str]]:
    """Return SQL conditions by table and rule name. Only false is a violation; null passes."""
    return read_config("rules.json")
