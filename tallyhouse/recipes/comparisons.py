"""Individual steps for comparing two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.pairing import compare_columns, pair_by_occurrence
from tallyhouse.plans.scratch import materialize
from tallyhouse.snapshots.compare import pair_by_position
from tallyhouse.snapshots.layout import (
    KEY_COLUMNS,
    MANDATORY_COLUMNS,
    ORDER_WITHIN_KEY,
    select_extract_lines,
    parse_rows,
)
from tallyhouse.snapshots.sql import PAIRS, build_checks_sql
from tallyhouse.sources.tables import load_table


def paired_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new line numbers, pairing rows with duplicate keys by occurrence."""
    lines = select_extract_lines(load_table(spark, data_dir, "file_lines"))
    rows = materialize(
        parse_rows(lines, [*KEY_COLUMNS, "description", "dept_description"]), "rows"
    )
    return pair_by_occurrence(rows, KEY_COLUMNS, ORDER_WITHIN_KEY, ["line_no"]).select(
        *KEY_COLUMNS,
        "occurrence",
        F.col("old.line_no").alias("old_line_no"),
        F.col("new.line_no").alias("new_line_no"),
    )


PAIRED_LINE_NUMBERS_SQL = f"""
SELECT shop_code, barcode, occurrence, o.line_no AS old_line_no, n.line_no AS new_line_no
FROM {PAIRS}
"""


def compared_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the old and new quantity and value of each row pair."""
    pairs = pair_by_position(
        select_extract_lines(load_table(spark, data_dir, "file_lines"))
    )
    return compare_columns(pairs, ["qty", "value"])


COMPARED_MEASURES_SQL = f"""
SELECT shop_code, barcode, occurrence, {build_checks_sql("qty", "value")} FROM {PAIRS}
"""


def unchanged_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each key, flag whether all of its row pairs match on every mandatory column."""
    pairs = pair_by_position(
        select_extract_lines(load_table(spark, data_dir, "file_lines"))
    )
    grouped = compare_columns(pairs, MANDATORY_COLUMNS).groupBy(*KEY_COLUMNS)
    return grouped.agg(F.every("complete_match").alias("complete_match"))


UNCHANGED_KEYS_SQL = f"""
SELECT shop_code, barcode, bool_and(complete_match) AS complete_match
FROM (SELECT shop_code, barcode, {build_checks_sql(*MANDATORY_COLUMNS)} FROM {PAIRS}) GROUP BY 1, 2
"""
