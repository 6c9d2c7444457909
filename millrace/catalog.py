"""Discovery of the library's runnable jobs by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from millrace import plans, streaming


def _is_job(func: Callable) -> bool:
    parameters = inspect.signature(func).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that require exactly ``spark`` and ``data_dir``, by name."""
    registry = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                import_module(module.name), inspect.isfunction
            )
            registry |= {
                name: f
                for name, f in functions
                if not name.startswith("_") and _is_job(f)
            }
    return registry


def get_job_description(job: Callable) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
