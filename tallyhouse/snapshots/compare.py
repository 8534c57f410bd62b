"""Comparisons of the old and new extracts. Values are compared as exact strings: `1` is not `1.0`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import cast_if_matches
from tallyhouse.functions.text import composite_key
from tallyhouse.operators import pairing
from tallyhouse.plans.scratch import materialize
from tallyhouse.snapshots.layout import (
    FIELDS,
    KEY_COLUMNS,
    MANDATORY_COLUMNS,
    ORDER_WITHIN_KEY,
    parse_rows,
)

AMOUNT_PATTERN = r"-?[0-9]{1,12}(?:\.[0-9]{1,4})?"
TOTAL_TYPE = "decimal(28,4)"

# Columns that must match to pair two rows with the same key, ordered from most to least similar.
SIMILARITY_TIERS = {
    "identical": ("period", "description", "dept_description", "qty", "value"),
    "same product and quantity": ("description", "dept_description", "qty"),
    "same description": ("description",),
    "same figures": ("qty", "value"),
}


def pair_by_position(
    lines: DataFrame, columns: Sequence[str] = MANDATORY_COLUMNS
) -> DataFrame:
    """Pair each key's i-th old and new row, ordered by description, department and line number.

    The raw lines are scanned once; only the requested columns are materialized for later passes.
    """
    rows = materialize(
        parse_rows(lines.select("side", "line_no", "line_text"), columns), "rows"
    )
    return pairing.pair_by_occurrence(rows, KEY_COLUMNS, ORDER_WITHIN_KEY, columns)


def build_comparison_report(
    pairs: DataFrame, columns: Sequence[str] = MANDATORY_COLUMNS
) -> DataFrame:
    """Return `diff_key`, `occurrence`, both values and a check per column, and `complete_match`."""
    keyed_pairs = pairs.select(
        composite_key(*KEY_COLUMNS).alias("diff_key"), *pairs.drop(*KEY_COLUMNS).columns
    )
    return pairing.compare_columns(keyed_pairs, columns)


def filter_mismatched_pairs(
    pairs: DataFrame, columns: Sequence[str] = MANDATORY_COLUMNS
) -> DataFrame:
    """Return the pairs that differ in at least one of `columns`."""
    return pairs.where(~pairing.complete_match(columns))


def pair_by_likeness(lines: DataFrame) -> DataFrame:
    """Build a comparison report that pairs each row with the most similar row for its key.

    `paired_on` names the matching tier in `SIMILARITY_TIERS`. It is `key only` for pairs that
    matched no tier, and `removed` or `added` for unmatched rows.
    """
    parsed = parse_rows(lines.select("side", "line_no", "line_text"), MANDATORY_COLUMNS)
    tiers = list(SIMILARITY_TIERS.values())
    pairs = pairing.pair_by_similarity(
        materialize(parsed, "rows"), KEY_COLUMNS, ORDER_WITHIN_KEY, tiers
    )
    paired_on = (
        F.when(F.col("new").isNull(), "removed")
        .when(F.col("old").isNull(), "added")
        .otherwise(F.element_at(F.lit([*SIMILARITY_TIERS, "key only"]), F.col("tier")))
    )
    line_numbers = [
        F.col(f"{side}.line_no").alias(f"{side}_line_no") for side in pairing.SIDES
    ]
    labelled_pairs = pairs.select(
        *KEY_COLUMNS, *line_numbers, paired_on.alias("paired_on"), *pairing.SIDES
    )
    return pairing.compare_columns(labelled_pairs, SIMILARITY_TIERS["identical"])


def column_mismatches(lines: DataFrame) -> DataFrame:
    """Count mismatches in each of the 31 fields, across all pairs and across pairs with both sides.

    Lines are paired as whole strings and split for field comparison only when the strings differ.
    """
    raw_lines = lines.select(
        "side", "line_no", "line_text", F.col("line_text").alias("line")
    )
    rows = materialize(
        parse_rows(raw_lines, [*KEY_COLUMNS, "description", "dept_description"]), "rows"
    )
    old_line, new_line = (
        F.coalesce(f"{side}.line", F.lit("")) for side in pairing.SIDES
    )
    pairs = pairing.pair_by_occurrence(rows, KEY_COLUMNS, ORDER_WITHIN_KEY, ["line"])

    def is_mismatch(old_field: Column, new_field: Column) -> Column:
        return F.coalesce(old_field, F.lit("")) != F.coalesce(new_field, F.lit(""))

    flags = F.when(
        old_line != new_line,
        F.zip_with(F.split(old_line, "\t"), F.split(new_line, "\t"), is_mismatch),
    )
    has_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    counts_sql = ", ".join(
        f"""struct({index + 1} AS field_no, '{field}' AS field_name, count(*) AS pair_count,
                   count_if(get(flags, {index})) AS mismatches,
                   count_if(get(flags, {index}) AND has_both) AS changed)"""
        for index, field in enumerate(FIELDS)
    )
    flagged_pairs = pairs.select(flags.alias("flags"), has_both.alias("has_both"))
    return flagged_pairs.selectExpr(f"array({counts_sql}) AS counts").select(
        F.inline("counts")
    )


def count_rows_by_side(lines: DataFrame) -> DataFrame:
    """Group rows by the mandatory columns and return `old_count` and `new_count` per group."""
    count_exprs = [
        F.count_if(F.col("side") == side).alias(f"{side}_count")
        for side in pairing.SIDES
    ]
    return (
        parse_rows(lines, MANDATORY_COLUMNS)
        .groupBy(*MANDATORY_COLUMNS)
        .agg(*count_exprs)
    )


def unmatched_rows(lines: DataFrame) -> DataFrame:
    """Return added or removed rows, identified by differing old and new counts."""
    unmatched = count_rows_by_side(lines).where(
        F.col("old_count") != F.col("new_count")
    )
    return unmatched.withColumnRenamed("value", "value_text")


def shop_totals(lines: DataFrame) -> DataFrame:
    """Aggregate each side's row count, quantity and value by shop and department.

    A quantity or value that does not match `AMOUNT_PATTERN` is excluded from its sum, and its row
    is counted in `unreadable_rows`.
    """
    measures = ("qty", "value")
    rows = parse_rows(lines, ["shop_code", "dept_description", *measures]).withColumns(
        {
            name: cast_if_matches(name, AMOUNT_PATTERN, "decimal(16,4)")
            for name in measures
        }
    )
    side_filters = {side: F.col("side") == side for side in pairing.SIDES}
    count_exprs = [
        F.count_if(is_side).alias(f"{side}_rows")
        for side, is_side in side_filters.items()
    ]
    sum_exprs = {
        f"{side}_{name}": F.zeroifnull(F.sum(F.when(is_side, F.col(name))))
        for name in measures
        for side, is_side in side_filters.items()
    }
    sum_exprs["value_change"] = sum_exprs["new_value"] - sum_exprs["old_value"]
    return rows.groupBy("shop_code", "dept_description").agg(
        *count_exprs,
        *[total.cast(TOTAL_TYPE).alias(name) for name, total in sum_exprs.items()],
        F.count_if(F.col("qty").isNull() | F.col("value").isNull()).alias(
            "unreadable_rows"
        ),
    )
