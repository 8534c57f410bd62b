"""Helpers that compare Spark results with DuckDB or with expected rows."""

from __future__ import annotations

import contextlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert _normalise_type_names(actual) == _normalise_type_names(expected)
    _assert_equal_unordered(_to_tuples(actual), _to_tuples(expected))


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has the expected rows, including duplicates, in any order."""
    _assert_equal_unordered(rows(df), [tuple(row) for row in expected])


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def read_parquet_parts(directory: Path) -> list[list[dict]]:
    """Return the rows of each Parquet part file in ``directory``, in file name order."""
    return [
        pq.read_table(part).to_pylist() for part in sorted(directory.glob("part-*"))
    ]


def read_text_parts(directory: Path) -> list[str]:
    """Return the text of each part file in ``directory``, in file name order."""
    return [part.read_bytes().decode() for part in sorted(directory.glob("part-*"))]


def _normalise_type_names(table: pa.Table) -> dict[str, str]:
    """Map columns to logical type names, ignoring Arrow offset widths and list item field names."""
    ignored_pattern = re.compile(r"large_|(?<=list<)\w+: ")
    return {
        field.name: ignored_pattern.sub("", str(field.type)) for field in table.schema
    }


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_reprs,
        [f"{value + 0.0:.9e}" for value in row if isinstance(value, float)],
        repr(row),
    )


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11) or (math.isnan(a) and math.isnan(b))
    return a == b


def _assert_equal_unordered(actual: list[tuple], expected: list[tuple]) -> None:
    with contextlib.suppress(TypeError):
        # Fast path: skip sorting and float tolerance when hashable rows match exactly.
        if Counter(actual) == Counter(expected):
            return
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
