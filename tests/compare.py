"""Helpers for comparing query results with each other and against DuckDB."""

import io
import json
import math
import re
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ingestlens.plans.sql import build_statement, with_decoded_tables
from ingestlens.schemas import TABLE_SCHEMAS

# JSON string columns whose whitespace and key order are unspecified.
_SCHEMALESS_JSON_COLUMNS = {
    "dispatch_shards": "body",
    "publish_request_records": "value",
}


def collect_sorted(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, with timezone-aware timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, using float values only to break ties."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def format_schema(df: DataFrame) -> str:
    return ", ".join(map(" ".join, df.dtypes))


def documented_columns() -> dict[str, str]:
    """Return each plan's output schema as documented in `docs/plans.md`."""
    text = (Path(__file__).parents[1] / "docs" / "plans.md").read_text()
    return dict(
        re.findall(
            r"^\*\*`(\w+)`\*\*.*?^Returns `(.*?)`", text, re.MULTILINE | re.DOTALL
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(capture_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(capture_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(query).to_arrow_table()


def query_rows(capture_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query that may reference the decoded tables, and return its sorted rows."""
    return collect_sorted(run_sql(capture_dir, with_decoded_tables(query)))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(df: DataFrame, plan: str, capture_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as the plan's SQL statement."""
    actual = df.toArrow()
    expected = run_sql(capture_dir, build_statement(plan))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types

    def normalize_rows(table: pa.Table) -> list[tuple]:
        return [
            tuple(
                (
                    json.loads(value)
                    if name == _SCHEMALESS_JSON_COLUMNS.get(plan)
                    else value
                )
                for name, value in zip(table.column_names, row)
            )
            for row in collect_sorted(table)
        ]

    assert_same_rows(normalize_rows(actual), normalize_rows(expected))


def _values_match(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-10, abs_tol=1e-9)
    return value == wanted
