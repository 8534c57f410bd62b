"""Intermediate tables in the cluster's shared checkpoint directory.

These tables survive executor loss and give Spark accurate sizes for planning downstream joins. If
no checkpoint directory is configured, they go under the warehouse directory, which is also shared.
"""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.filesystem import SharedPath

_RUN_FOLDER = f"tallyhouse-{uuid.uuid4().hex}"

_OWNED_FOLDERS: dict[str, SharedPath] = {}
_FOLDER_BY_TABLE: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_root(spark: SparkSession) -> str:
    """Return the root under which each process creates its own scratch directory."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch"
    )
    return root.rstrip("/")


def _run_folder(spark: SparkSession) -> str:
    path = f"{shared_root(spark)}/{_RUN_FOLDER}"
    if path not in _OWNED_FOLDERS:
        _OWNED_FOLDERS[path] = SharedPath(spark, path)
    return path


@atexit.register
def _remove_owned_folders() -> None:
    for folder in _OWNED_FOLDERS.values():
        # The JVM may have shut down before the interpreter.
        with suppress(Py4JError, ConnectionError):
            folder.delete()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in shared storage."""
    return f"{_run_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Compute `df` once, store it as a scratch table and return a scan of that table."""
    path = scratch_folder(df.sparkSession, label)
    table = _write_and_reload(df, path)
    _FOLDER_BY_TABLE[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize`. They must not be read afterwards."""
    for table in tables:
        SharedPath(table.sparkSession, _FOLDER_BY_TABLE.pop(table)).delete()


def checkpoint_iteration(
    previous_df: DataFrame, next_df: DataFrame, label: str = "step"
) -> DataFrame:
    """Checkpoint one loop iteration: materialize `next_df`, then release `previous_df`."""
    table = materialize(next_df, label)
    release(previous_df)
    return table


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Like `scratch_folder`, but the directory is deleted when the context exits."""
    path = scratch_folder(spark, label)
    try:
        yield path
    finally:
        SharedPath(spark, path).delete()


@contextmanager
def temporary_table(df: DataFrame, label: str = "step") -> Iterator[DataFrame]:
    """Like `materialize`, but the table is deleted when the context exits."""
    with temporary_folder(df.sparkSession, label) as path:
        yield _write_and_reload(df, path)


def remove_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory.

    Call this once no results from the library are needed. Otherwise, cleanup runs at process exit.
    """
    SharedPath(spark, _run_folder(spark)).delete()


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
