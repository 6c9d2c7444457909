"""JSON configuration for source feeds, validation rules, and workflows and their roles.

The files in this package are the defaults. To override any of them, set ``MILLRACE_CONFIG_DIR``
to a directory containing a file with the same name.
"""

import json
import os
from importlib.resources import files
from pathlib import Path

CONFIG_DIR_ENV_VAR = "MILLRACE_CONFIG_DIR"


class ConfigError(ValueError):
    """Raised when the configuration is inconsistent or does not match the data."""


def read_config(file_name: str) -> dict:
    """Read a config file from the override directory, falling back to the packaged default."""
    config_dir = os.environ.get(CONFIG_DIR_ENV_VAR)
    has_override = config_dir and Path(config_dir, file_name).is_file()
    path = (
        Path(config_dir, file_name)
        if has_override
        else files(__name__).joinpath(file_name)
    )
    entries = json.loads(path.read_text(encoding="utf-8"))
    return {name: entry for name, entry in entries.items() if name != "_comment"}
