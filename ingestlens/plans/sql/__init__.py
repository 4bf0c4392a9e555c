"""DuckDB SQL reference implementations of the plans, used to verify the Spark results.

The queries favour clear correctness over performance. They expect the captured tables as views
of the same names, and build on the shared CTEs in `decoded_tables.sql`.
"""

from importlib.resources import files

_COMMON_CTE_FILE = "decoded_tables"


def list_sql_plans() -> list[str]:
    """Return the names of the plans that have an exact SQL equivalent."""
    file_names = (
        path.name for path in files(__name__).iterdir() if path.name.endswith(".sql")
    )
    return sorted(
        {name.removesuffix(".sql") for name in file_names} - {_COMMON_CTE_FILE}
    )


def build_statement(plan_name: str) -> str:
    """Build a self-contained SQL statement that returns the named plan's result."""
    return with_decoded_tables(_read_sql_file(plan_name))


def with_decoded_tables(query: str) -> str:
    """Wrap `query` so that it can reference the shared CTEs."""
    return f"{_read_sql_file(_COMMON_CTE_FILE)}\nSELECT * FROM (\n{query})"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
