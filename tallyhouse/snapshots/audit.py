"""Data quality checks to run before comparing extracts. Input lines need a `file_name` column."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.functions.text import after_first, before_first
from tallyhouse.plans.parallelism import coalesce_scan
from tallyhouse.snapshots.layout import COLUMNS, FIELDS, KEY_COLUMNS, parse_rows

HOT_KEY_SHARE = 0.01


def ragged_lines(lines: DataFrame) -> DataFrame:
    """Return non-empty lines with an unexpected field count, preserving their raw text."""
    field_counts = lines.select(
        "file_name",
        "line_no",
        F.size(F.split("line_text", "\t")).alias("field_count"),
        "line_text",
    )
    return field_counts.where(
        (F.col("line_text") != "") & (F.col("field_count") != len(FIELDS))
    )


def audit_lines(lines: DataFrame) -> DataFrame:
    """Count empty, short and long lines, blank barcodes and duplicate keys per file."""
    fields = F.when(F.col("line_text") != "", F.split("line_text", "\t"))
    key_cols = [
        F.coalesce(F.get("fields", COLUMNS.index(name)), F.lit("")).alias(name)
        for name in KEY_COLUMNS
    ]
    key_stats = (
        lines.select("file_name", fields.alias("fields"))
        .groupBy("file_name", F.col("fields").isNotNull().alias("has_key"), *key_cols)
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.array_size("fields") < len(FIELDS)).alias("short_lines"),
            F.count_if(F.array_size("fields") > len(FIELDS)).alias("long_lines"),
        )
    )
    key_line_count = F.when(F.col("has_key"), F.col("lines")).otherwise(0)
    return key_stats.groupBy("file_name").agg(
        F.sum("lines").alias("line_count"),
        F.sum(F.col("lines") - key_line_count).alias("empty_lines"),
        F.sum("short_lines").alias("short_lines"),
        F.sum("long_lines").alias("long_lines"),
        F.sum(F.when(F.col("barcode") == "", key_line_count).otherwise(0)).alias(
            "blank_barcodes"
        ),
        F.count_if("has_key").alias("distinct_keys"),
        F.count_if(key_line_count > 1).alias("repeated_keys"),
        F.max(key_line_count).alias("largest_key_lines"),
    )


def hot_keys(lines: DataFrame, share: float = HOT_KEY_SHARE) -> DataFrame:
    """Return all keys with at least `share` of their file's rows, and none below `share / 2`.

    Each task keeps one frequent-items sketch per file, which avoids a shuffle by key. The sketch
    is sized to keep the error below `share / 4`, and the filter threshold is `0.75 * share`.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(15 / share)
    keys = parse_rows(lines, KEY_COLUMNS).select(
        "file_name", F.concat_ws("\t", *KEY_COLUMNS).alias("key")
    )
    return (
        coalesce_scan(keys)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("file_rows"),
            F.expr(f"approx_top_k(key, {top_k}, {max_items_tracked})").alias(
                "frequent"
            ),
        )
        .select("file_name", "file_rows", F.inline("frequent"))
        .where(F.col("count") >= 0.75 * share * F.col("file_rows"))
        .select(
            "file_name",
            before_first("item", "\t").alias("shop_code"),
            after_first("item", "\t").alias("barcode"),
            "file_rows",
            F.col("count").alias("key_rows"),
        )
    )


def field_profile(lines: DataFrame) -> DataFrame:
    """Compute exact blank count, max length and approximate distinct count per file and field."""
    value = F.col("col")
    approx_distinct = F.hll_sketch_estimate(distinct_sketch(value, where=value != ""))
    return (
        parse_rows(coalesce_scan(lines))
        .select("file_name", F.posexplode(F.array(*COLUMNS)))
        .groupBy("file_name", "pos")
        .agg(
            F.count_if(value == "").alias("blank_count"),
            F.max(F.length(value)).alias("max_length"),
            approx_distinct.alias("distinct_values"),
        )
        .select(
            "file_name",
            (F.col("pos") + 1).alias("field_no"),
            F.lit(list(FIELDS))[F.col("pos")].alias("field_name"),
            "blank_count",
            "max_length",
            "distinct_values",
        )
    )
