"""Helpers for building test tables and comparing results against expected rows or reference SQL."""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickweave.sources.schemas import TABLE_SCHEMAS


def utc_time(time_of_day: str, day: str = "2026-05-19") -> datetime:
    """Return the UTC timestamp for a time of day on the given date."""
    return datetime.fromisoformat(f"{day}T{time_of_day}").replace(tzinfo=UTC)


def _to_arrow_table(rows: Iterable[dict], schema: str | StructType) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        to_arrow_schema(TABLE_SCHEMAS[schema] if isinstance(schema, str) else schema),
    )


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from rows, given a schema or an input table name. Omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table as Parquet and return the directory path. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(tables.get(name, []), name), folder / f"{name}.parquet"
        )
    return str(folder)


def append_parquet_file(
    folder: Path, schema: str | StructType, rows: Iterable[dict]
) -> None:
    """Atomically add a Parquet file to a directory, so that a stream never reads a partial file."""
    folder.mkdir(parents=True, exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(_to_arrow_table(rows, schema), folder / f".{name}")
    (folder / f".{name}").rename(folder / name)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(
        [tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))]
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()


def _sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    """Sort rows by exact columns first, then by floating-point columns, whose last digits may differ."""
    inexact_indices = {
        i
        for row in rows
        for i, value in enumerate(row)
        if isinstance(value, float | list)
    }

    def sort_key(row: tuple) -> list:
        exact_keys = [
            (value is None, value)
            for i, value in enumerate(row)
            if i not in inexact_indices
        ]
        return exact_keys + [
            f"{row[i] + 0.0:020.9f}" if isinstance(row[i], float) else ""
            for i in sorted(inexact_indices)
        ]

    return sorted(rows, key=sort_key)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    return actual == expected


def assert_rows(
    actual: Sequence[tuple], expected: Sequence[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, including duplicates, comparing floats within ``tolerance``."""
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}\nnot {expected_row}\n({len(actual)} rows for {len(expected)})"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, statement: str, data_dir: str, extra_columns: Sequence[str] = ()
) -> None:
    """Assert that ``df`` matches the SQL result. ``extra_columns`` exist only in ``df`` and must be non-null."""
    expected = run_sql(statement, data_dir)
    actual = collect_dicts(df)
    columns = expected.column_names
    assert sorted([*columns, *extra_columns]) == sorted(df.columns)
    assert all(row[name] is not None for row in actual for name in extra_columns)
    assert_rows(
        *(
            [tuple(row[name] for name in columns) for row in rows]
            for rows in (actual, expected.to_pylist())
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def list_parquet_files(folder: Path) -> list[Path]:
    """Recursively list the Parquet part files in a directory."""
    return sorted(folder.rglob("part-*.parquet"))
