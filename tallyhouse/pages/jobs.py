"""Jobs that scrape stored pages and save the records."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.markup import Field, Selector, explode_rows, extract_lists
from tallyhouse.operators.merging import filter_newer_records
from tallyhouse.pages import charts
from tallyhouse.plans.parallelism import run_concurrently
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources import sinks
from tallyhouse.sources.stored import Batch, BatchId, StoredTable, apply_batches

EXPORT_HEADER = ("name", "rank", "year", "rating")


def extract_rows(
    pages: DataFrame,
    container: Selector,
    row: Selector,
    fields: Mapping[str, Field],
    required: Sequence[str] = (),
) -> DataFrame:
    """Extract rows from arbitrary pages, setting `failed` where a `required` field is missing."""
    lists_df = extract_lists(pages.select("page_id", "html"), container, row, fields)
    return explode_rows(lists_df, "page_id").withColumn(
        "failed", ~all_not_null(required)
    )


def export_chart_records(
    pages: DataFrame, output_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Write the valid `records` and the `failures` of chart pages under `output_dir`.

    Returns all records, including failed ones. Malformed pages or rows never abort the export.
    """
    sinks.require_export_format(file_format)
    records_path = sinks.get_result_path(output_dir, "records")
    failures_path = sinks.get_result_path(output_dir, "failures")
    scraped_df = materialize(charts.scrape(pages), "scraped")
    records_df = charts.all_records(scraped_df)
    failures_df = charts.failures(scraped_df)
    valid_df = records_df.where(~F.col("failed")).select(charts.RECORD_COLUMNS)
    writes = [
        lambda: sinks.export_records(
            valid_df, records_path, EXPORT_HEADER, file_format
        ),
        lambda: sinks.export_records(
            failures_df, failures_path, failures_df.columns, file_format
        ),
    ]
    run_concurrently(pages.sparkSession, writes)
    return records_df


def upsert_rankings(
    spark: SparkSession, batches: Iterable[Batch], path: str
) -> DataFrame:
    """Upsert each URL's latest ranking into the table at `path` and return the table.

    A newer page with at least one valid record replaces the entire ranking. Older pages and
    failed fetches are ignored, regardless of arrival order.
    """
    return apply_batches(StoredTable(spark, path, ["url"]), batches, _merge_pages)


def _merge_pages(table: StoredTable, pages: DataFrame, batch: BatchId) -> None:
    scraped_df = charts.scrape(pages).withColumn("records", charts.valid_records())
    valid_df = scraped_df.where(F.size("records") > 0).drop("status")
    latest_df = filter_newer_records(
        table, valid_df, ["fetched_at", "page_id"], raw=pages
    )
    updates_df = latest_df.select("url", "page_id", "fetched_at", F.inline("records"))
    table.merge(
        updates_df.select(
            "url", "row_no", "page_id", "fetched_at", *charts.RECORD_COLUMNS
        ),
        batch,
    )
