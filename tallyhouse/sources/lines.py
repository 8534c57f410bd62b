"""Read raw text files as DataFrames of lines, preserving line order.

Every lines DataFrame has `line_text`, without the trailing line feed, and a `line_no` that
increases in file order. A line archive holds multiple files and adds a `file_name` column.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import compress
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.plans.parallelism import run_concurrently
from tallyhouse.plans.scratch import materialize, temporary_folder
from tallyhouse.sources.filesystem import SharedPath
from tallyhouse.sources.sinks import write_sorted_lines

ARCHIVE_TABLE = "file_lines"
ARCHIVE_SCHEMA = "line_no bigint, file_name string, line_text string"

BYTE_ORDER_MARK = "\ufeff"


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a folder of part files in name order, in a single parallel scan.

    Here `line_no` is only a sort key, and its value depends on the input splits. Materialize
    the result before comparing positions across two uses of it.
    """
    return scan_files(spark, [path]).drop("file")


def scan_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read multiple paths like `scan_lines`, adding the source `file` of each line.

    Spark's reader strips a byte order mark (BOM) at the start of a file. It is restored so that
    a line's content does not depend on whether it comes first in a part file.
    """

    def read_text(files: Sequence[str]) -> DataFrame:
        split = F.struct("_metadata.file_name", "_metadata.file_block_start").alias(
            "split"
        )
        lines = spark.read.text(list(files), lineSep="\n")
        return lines.select(split, "value", F.col("_metadata.file_path").alias("file"))

    def with_position(lines: DataFrame) -> DataFrame:
        position = F.struct("split", F.monotonically_increasing_id().alias("row"))
        return lines.select(
            position.alias("line_no"), F.col("value").alias("line_text"), "file"
        )

    all_lines = read_text(paths)
    bom_files, non_bom_files = _split_files_by_bom(all_lines)
    if not bom_files:
        return with_position(all_lines)
    in_first_split = F.col("split.file_block_start") == 0
    is_first_line = (
        F.row_number().over(Window.partitionBy("file").orderBy("line_no")) == 1
    )
    restored_text = F.concat(
        F.when(is_first_line, BYTE_ORDER_MARK).otherwise(""), "line_text"
    )
    first_splits = with_position(read_text(bom_files).where(in_first_split)).withColumn(
        "line_text", restored_text
    )
    other_splits = read_text(bom_files).where(~in_first_split)
    return first_splits.union(
        with_position(
            other_splits.union(read_text(non_bom_files))
            if non_bom_files
            else other_splits
        )
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like `scan_lines`, numbered consecutively from 1. Requires a scratch copy."""
    return assign_row_numbers(materialize(scan_lines(spark, path), "lines"))


def assign_row_numbers(
    materialized_df: DataFrame, position_col: str = "line_no"
) -> DataFrame:
    """Replace a (`split`, `row`) position struct with a consecutive 1-based row number.

    `materialized_df` must contain every row of each split, with `row` consecutive within a split.
    """
    split = F.col(position_col)["split"]
    row = F.col(position_col)["row"]
    # This unpartitioned window processes only one summary row per input split.
    preceding_rows = F.sum("rows").over(Window.orderBy("_split")) - F.col("rows")
    offsets = (
        materialized_df.groupBy(split.alias("_split"))
        .agg(F.count("*").alias("rows"), F.min(row).alias("first_row"))
        .select("_split", (preceding_rows - F.col("first_row") + 1).alias("_shift"))
    )
    with_offsets = materialized_df.join(
        materialize(offsets, "splits"), split == F.col("_split")
    )
    return with_offsets.withColumn(position_col, row + F.col("_shift")).drop(
        "_split", "_shift"
    )


def read_archived_file(archive: DataFrame, file_name: str) -> DataFrame:
    """Return the lines of one file in an archive."""
    return archive.where(F.col("file_name") == file_name).select("line_no", "line_text")


@contextmanager
def restored_files(archive: DataFrame, *file_names: str) -> Iterator[list[str]]:
    """Restore archived files as raw text and yield their paths, valid until the context exits."""
    spark = archive.sparkSession

    def restore_file(file_name: str, path: str) -> None:
        write_sorted_lines(
            read_archived_file(archive, file_name), path, "line_text", ["line_no"]
        )

    with temporary_folder(spark, "restored") as folder:
        paths = [f"{folder}/{index}" for index in range(len(file_names))]
        run_concurrently(
            spark, [partial(restore_file, *args) for args in zip(file_names, paths)]
        )
        yield paths


def _split_files_by_bom(df: DataFrame) -> tuple[list[str], list[str]]:
    """Return escaped glob patterns for the input files with and without a leading BOM."""
    spark = df.sparkSession
    bom_bytes = BYTE_ORDER_MARK.encode()

    def has_bom(file: str) -> bool:
        return SharedPath(spark, file).read_start(len(bom_bytes)) == bom_bytes

    files = list(map(unquote, df.inputFiles()))
    patterns = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", file) for file in files]
    bom_flags = run_concurrently(spark, [partial(has_bom, file) for file in files])
    bom_patterns = set(compress(patterns, bom_flags))
    return sorted(bom_patterns), sorted(set(patterns) - bom_patterns)
