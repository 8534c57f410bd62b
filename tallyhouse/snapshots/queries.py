"""Queries that run the extract jobs against a data directory's line archive.

For jobs that read raw files, the files are first restored from the archive. Restored files and
query outputs are written to shared scratch space.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.parallelism import run_concurrently
from tallyhouse.plans.scratch import scratch_folder
from tallyhouse.snapshots import audit, compare, jobs
from tallyhouse.snapshots.layout import (
    MANDATORY_COLUMNS,
    NEW_FILE,
    OLD_FILE,
    select_extract_lines,
)
from tallyhouse.snapshots.resumable import ResumableComparison, outcomes_by_shop
from tallyhouse.sources.lines import (
    ARCHIVE_TABLE,
    read_archived_file,
    read_numbered_lines,
    restored_files,
    scan_lines,
)
from tallyhouse.sources.tables import load_table

# Fields that the mismatch report compares in addition to the mandatory fields.
EXTRA_COMPARED_FIELDS = ("SupplierCode", "FCrefStatus", "URL")


def _load_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, ARCHIVE_TABLE)


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_extract_lines(_load_archive(spark, data_dir))


def diff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two raw extracts, write the full CSV report and return its rows."""
    with restored_files(_load_archive(spark, data_dir), OLD_FILE, NEW_FILE) as (
        old_path,
        new_path,
    ):
        return jobs.compare_extracts(
            spark, old_path, new_path, scratch_folder(spark, "full-report")
        )


def mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return only the mismatched pairs, also comparing supplier, status and URL."""
    output = scratch_folder(spark, "mismatch-report")
    mode = jobs.ReportMode.MISMATCHES
    with restored_files(_load_archive(spark, data_dir), OLD_FILE, NEW_FILE) as (
        old_path,
        new_path,
    ):
        return jobs.compare_extracts(
            spark, old_path, new_path, output, EXTRA_COMPARED_FIELDS, mode
        )


def diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the archived extracts side by side without restoring files or saving a report."""
    return compare.build_comparison_report(
        compare.pair_by_position(_load_lines(spark, data_dir))
    )


def mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs from `diff` that differ in a mandatory field."""
    pairs = compare.pair_by_position(_load_lines(spark, data_dir))
    return compare.build_comparison_report(compare.filter_mismatched_pairs(pairs))


def sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize, sort and export both raw extracts, then read back and return the exported lines."""

    def export_file(file_name: str) -> DataFrame:
        with restored_files(_load_archive(spark, data_dir), file_name) as [path]:
            export_path = jobs.export_sorted(
                scan_lines(spark, path), scratch_folder(spark, "export")
            )
        lines = read_numbered_lines(spark, export_path).withColumnRenamed(
            "line_no", "sort_position"
        )
        return lines.select(F.lit(file_name).alias("file_name"), "*")

    old_lines, new_lines = run_concurrently(
        spark, [partial(export_file, name) for name in (OLD_FILE, NEW_FILE)]
    )
    return old_lines.union(new_lines)


def paused_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pause a comparison halfway, resume it from its checkpoint, and summarize it by shop."""
    checkpoint_dir = scratch_folder(spark, "paused-comparison")
    first_run = ResumableComparison(spark, checkpoint_dir)
    first_run.start(_load_lines(spark, data_dir), parts=4)
    first_run.resume(max_parts=2)
    second_run = ResumableComparison(spark, checkpoint_dir)
    second_run.resume()
    return outcomes_by_shop(second_run.report())


def line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ragged lines of both extracts and return a summary of each file."""
    return jobs.audit_extracts(
        _load_lines(spark, data_dir), scratch_folder(spark, "line-audit")
    )


def column_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches in each of the 31 fields."""
    return compare.column_mismatches(_load_lines(spark, data_dir))


def unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return added or removed rows, ignoring row order."""
    return compare.unmatched_rows(_load_lines(spark, data_dir))


def shop_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each extract's row count, quantity and value by shop and department."""
    return compare.shop_totals(_load_lines(spark, data_dir))


def merged_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the old extract as the master table, upsert the new one, and return the result."""
    archive = _load_archive(spark, data_dir)
    master_path = scratch_folder(spark, "master")
    jobs.merge_into_master(read_archived_file(archive, OLD_FILE), master_path)
    merged = jobs.merge_into_master(read_archived_file(archive, NEW_FILE), master_path)
    result = merged.select("line_no", *MANDATORY_COLUMNS, "origin")
    return result.withColumnRenamed("value", "value_text")


def similarity_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the extracts, pairing each key's rows by similarity instead of position."""
    return compare.pair_by_likeness(_load_lines(spark, data_dir))


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that account for roughly 1% or more of an extract's rows."""
    return audit.hot_keys(_load_lines(spark, data_dir))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile blanks, maximum length and approximate distinct count per field in both extracts."""
    return audit.field_profile(_load_lines(spark, data_dir))
