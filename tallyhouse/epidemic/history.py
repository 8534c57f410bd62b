"""Version history (SCD Type 2) of the daily reports, for point-in-time queries."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.epidemic.jobs import open_reports_table
from tallyhouse.epidemic.tables import REPORT_KEY
from tallyhouse.operators.windows import with_row_number
from tallyhouse.plans.scratch import temporary_table
from tallyhouse.sources.stored import Batch, BatchId, StoredTable, apply_batches

TRACKED_COLUMNS = (
    "continent",
    "population",
    "total_cases",
    "new_cases",
    "total_deaths",
    "new_deaths",
)


def merge_versions(
    spark: SparkSession, batches: Iterable[Batch], path: str
) -> DataFrame:
    """Merge batches of reports into the history table at `path` and return it.

    Each version has a `version_no`, a validity interval [`valid_from`, `valid_to`) and its
    corrected fields in `changed_columns`. Duplicates are dropped and late-arriving versions are
    inserted in sequence, so the merge is idempotent and independent of batch order.
    """
    return apply_batches(
        open_reports_table(spark, path, large_keys=True), batches, _merge_batch
    )


def reports_in_force(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each report that was valid at `as_of`."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    not_superseded = F.col("valid_to").isNull() | (F.col("valid_to") > as_of_ts)
    return history.where((F.col("valid_from") <= as_of_ts) & not_superseded)


def _merge_batch(table: StoredTable, reports: DataFrame, batch: BatchId) -> None:
    versions = reports.select(
        *REPORT_KEY, F.col("reported_at").alias("valid_from"), *TRACKED_COLUMNS
    )
    if table.exists():
        existing_versions = table.read_matching(reports.select(*REPORT_KEY))
        versions = versions.union(existing_versions.select(versions.columns))
    with temporary_table(versions.distinct(), "versions") as affected_versions:
        table.merge(_link_adjacent_versions(affected_versions), batch)


def _link_adjacent_versions(versions: DataFrame) -> DataFrame:
    """Emulate lag/lead by grouping on version number, avoiding skew from heavily revised reports."""

    def value_at_offset(offset: int, value: Column) -> Column:
        return F.first(F.when(F.col("step") == offset, value), ignorenulls=True)

    numbered = with_row_number(versions, REPORT_KEY, ["valid_from"], "own_no")
    exploded = numbered.withColumn("step", F.explode(F.lit([-1, 0, 1])))
    linked = exploded.groupBy(
        *REPORT_KEY, (F.col("own_no") - F.col("step")).alias("version_no")
    ).agg(
        value_at_offset(-1, F.struct(*TRACKED_COLUMNS)).alias("previous"),
        value_at_offset(0, F.struct(*TRACKED_COLUMNS)).alias("own"),
        value_at_offset(0, F.col("valid_from")).alias("valid_from"),
        value_at_offset(1, F.col("valid_from")).alias("valid_to"),
    )
    current = F.col("own")
    previous = F.col("previous")
    changed_cols = [
        F.when(~current[name].eqNullSafe(previous[name]), name)
        for name in TRACKED_COLUMNS
    ]
    return linked.where(current.isNotNull()).select(
        *REPORT_KEY,
        "version_no",
        "valid_from",
        "valid_to",
        "own.*",
        F.when(previous.isNotNull(), F.concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
    )
