"""Helpers for comparing results as multisets of rows, ignoring row order."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.12g}")
    return value


def to_multiset(rows: Iterable[Iterable]) -> Counter:
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def to_dicts(result: DataFrame | pa.Table) -> list[dict]:
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in to_dicts(result)]


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[Iterable]
) -> None:
    actual_rows = to_multiset(to_tuples(result))
    expected_rows = to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not (unexpected or missing), (
        f"{len(unexpected)} unexpected, such as {unexpected[:2]}; "
        f"{len(missing)} missing, such as {missing[:2]}"
    )


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` as a view of the same name."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/**/*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert actual.column_names == expected.column_names
    assert_rows_equal(actual, to_tuples(expected))
