"""Helpers for writing, reading and comparing small test tables."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from flowwarden.session import arrow_schema
from flowwarden.sources.schemas import TABLE_SCHEMAS

START_TIME = datetime(2025, 3, 14)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START_TIME`."""
    return START_TIME + timedelta(seconds=seconds)


def write_table(folder: Path, table: str, rows: Sequence[dict], files: int = 1) -> None:
    """Append rows to a table as new Parquet files, each written atomically. Missing columns are null."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    rows_per_file = max(1, math.ceil(len(rows) / files))
    for start in range(0, max(len(rows), 1), rows_per_file):
        part = pa.Table.from_pylist(
            list(rows[start : start + rows_per_file]),
            arrow_schema(TABLE_SCHEMAS[table]),
        )
        file_name = f"part-{len(list(table_dir.iterdir())):03}.parquet"
        pq.write_table(part, table_dir / f".{file_name}")
        (table_dir / f".{file_name}").rename(table_dir / file_name)


def arrow_to_dicts(table: pa.Table) -> list[dict]:
    """Convert an Arrow table to a list of dicts with naive UTC timestamps."""

    def to_naive_utc(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if is_tz_aware
            else value
        )

    return [
        {name: to_naive_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def load(folder: Path | str, table: str) -> list[dict]:
    """Read a table from the data folder as a list of dicts."""
    return arrow_to_dicts(pq.read_table(Path(folder) / f"{table}.parquet"))


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return arrow_to_dicts(df.toArrow())


def run_sql(folder: Path | str, statement: str) -> list[dict]:
    """Run a SQL statement in DuckDB against the data folder's tables and return the rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if (path := Path(folder) / f"{name}.parquet").exists():
                table = pq.read_table(path)
                tz_naive_fields = [
                    (
                        f.with_type(pa.timestamp("us"))
                        if pa.types.is_timestamp(f.type)
                        else f
                    )
                    for f in table.schema
                ]
                connection.register(name, table.cast(pa.schema(tz_naive_fields)))
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(actual: DataFrame | list[dict], expected: Iterable[dict]) -> None:
    """Assert that rows match on the columns of `actual`, ignoring order and within floating-point tolerance."""
    actual, expected = (
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    ), list(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    non_float_columns = [
        name
        for name in actual[0]
        if not any(isinstance(row[name], float) for row in actual)
    ]

    def sort_key(row: dict) -> str:
        return repr([row[name] for name in non_float_columns])

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        differences = {
            name: (value, expected_row[name])
            for name, value in actual_row.items()
            if not _values_match(value, expected_row[name])
        }
        assert not differences, f"{differences} in {actual_row}"
