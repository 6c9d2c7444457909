"""Reference SQL queries for validating job output in another engine.

Each package has one DuckDB query per job in its ``sql`` folder. The queries read each feed from a
view of the same name and may use the shared CTEs in ``records.sql``. They omit nondeterministic
columns, such as the surrogate key of a fact row.
"""

from importlib.resources import files
from types import ModuleType


def load_queries(package: ModuleType) -> dict[str, str]:
    """Return a package's queries keyed by job name, with the shared CTEs prepended."""
    shared_ctes = files(__package__).joinpath("records.sql").read_text(encoding="utf-8")
    query_files = sorted(
        files(package).joinpath("sql").iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): (
            f"WITH\n{shared_ctes}SELECT * FROM (\n{file.read_text(encoding='utf-8')})"
        )
        for file in query_files
        if file.name.endswith(".sql")
    }
