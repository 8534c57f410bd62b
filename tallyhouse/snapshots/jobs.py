"""Jobs that read raw extracts and write a report, a sorted copy or a master table."""

from __future__ import annotations

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.merging import merge_with_origin, initialize_with_origin
from tallyhouse.operators.pairing import union_sides
from tallyhouse.plans.scratch import materialize
from tallyhouse.snapshots import audit, compare
from tallyhouse.snapshots.layout import (
    FIELD_TO_COLUMN,
    COLUMNS,
    KEY_COLUMNS,
    ORDER_WITHIN_KEY,
    compared_fields,
    parse_rows,
)
from tallyhouse.sources.lines import scan_lines
from tallyhouse.sources.sinks import (
    get_result_path,
    save_results,
    write_csv,
    write_sorted_tsv,
)
from tallyhouse.sources.stored import StoredTable


class ReportMode(StrEnum):
    """Whether a report includes all pairs or only mismatches."""

    FULL = "full"
    MISMATCHES = "mismatches"


def read_extracts(spark: SparkSession, old_path: str, new_path: str) -> DataFrame:
    """Read both raw extracts as lines tagged by side. Each is a file or a directory of part files."""
    if not old_path or not new_path:
        raise ValueError("A comparison needs both an old and a new extract.")
    return union_sides(scan_lines(spark, old_path), scan_lines(spark, new_path))


def compare_extracts(
    spark: SparkSession,
    old_path: str,
    new_path: str,
    output: str,
    extra_fields: Sequence[str] = (),
    mode: ReportMode | str = ReportMode.FULL,
) -> DataFrame:
    """Compare two raw extracts, write the CSV report to `output/comparison`, and return its rows.

    When read in filename order, the CSV output is sorted by shop, barcode and occurrence.
    """
    fields = compared_fields(extra_fields)
    mode = ReportMode(mode)
    report_path = get_result_path(output, "comparison")
    columns = [FIELD_TO_COLUMN[field] for field in fields]
    lines = read_extracts(spark, old_path, new_path)
    pairs = compare.pair_by_position(lines, columns)
    if mode is ReportMode.MISMATCHES:
        pairs = compare.filter_mismatched_pairs(pairs, columns)
    pairs = materialize(pairs, "pairs")
    sorted_report = compare.build_comparison_report(
        pairs.orderBy(*KEY_COLUMNS, "occurrence"), columns
    )
    write_csv(_with_report_header(sorted_report, fields), report_path)
    return compare.build_comparison_report(pairs, columns)


def export_sorted(lines: DataFrame, output: str) -> str:
    """Write one extract, normalized to 31 fields and stably sorted, and return the output path."""
    path = get_result_path(output, "sorted")
    write_sorted_tsv(
        parse_rows(lines), path, COLUMNS, [*KEY_COLUMNS, *ORDER_WITHIN_KEY]
    )
    return path


def audit_extracts(lines: DataFrame, output: str) -> DataFrame:
    """Save the `ragged_lines` of the extracts and a `summary` per file, and return the summary."""
    results = {
        "summary": audit.audit_lines(lines),
        "ragged_lines": audit.ragged_lines(lines),
    }
    return save_results(results, output)["summary"]


def merge_into_master(lines: DataFrame, path: str) -> DataFrame:
    """Upsert the lines of one extract into the master table at `path`, and return the table.

    The first extract initializes the table. Later extracts replace all rows for their keys.
    `origin` records whether a row's key was `kept` from the initial load, `replaced` or `inserted`.
    """
    master = StoredTable(lines.sparkSession, path, KEY_COLUMNS, large_keys=True)
    if master.exists():
        merge_with_origin(master, parse_rows(lines), "replaced")
    else:
        initialize_with_origin(master, parse_rows(lines))
    return master.read()


def _with_report_header(report: DataFrame, fields: Sequence[str]) -> DataFrame:
    select_exprs = ["diff_key AS Key"]
    for field in fields:
        column = FIELD_TO_COLUMN[field]
        select_exprs += [
            f"old_{column} AS Old_{field}",
            f"new_{column} AS New_{field}",
            f"{column}_check AS {field}_check",
        ]
    return report.selectExpr(
        *select_exprs, "if(complete_match, 'True', 'False') AS Complete_match"
    )
