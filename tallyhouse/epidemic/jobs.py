"""Jobs that run the exploratory analysis and maintain the current reports table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.epidemic import analysis
from tallyhouse.epidemic.tables import DEATHS, REPORT_KEY, SCHEMAS, VACCINATIONS
from tallyhouse.operators.merging import filter_newer_records
from tallyhouse.sources.sinks import save_results
from tallyhouse.sources.stored import Batch, BatchId, StoredTable, apply_batches
from tallyhouse.sources.tables import require_schema


def run_exploration(
    deaths: DataFrame,
    vaccinations: DataFrame,
    output_dir: str,
    location: str | None = None,
) -> DataFrame:
    """Write all results to `output_dir` and return the daily series with death and infection rates.

    `location` filters the series, rates and peak infection. Cross-country comparisons and
    global totals always cover all locations.
    """
    deaths = require_schema(deaths, SCHEMAS[DEATHS], DEATHS)
    vaccinations = require_schema(vaccinations, SCHEMAS[VACCINATIONS], VACCINATIONS)
    filtered_deaths = analysis.filter_by_location(deaths, location)
    results = {
        "series_with_rates": analysis.series_with_rates(filtered_deaths),
        "peak_infection": analysis.peak_infection(filtered_deaths),
        "peak_deaths": analysis.peak_deaths(deaths),
        "daily_totals": analysis.daily_totals(deaths),
        "joined_reports": lambda: analysis.join_vaccinations(deaths, vaccinations),
        "vaccination_totals": lambda: analysis.vaccination_totals(deaths, vaccinations),
    }
    return save_results(results, output_dir)["series_with_rates"]


def open_reports_table(
    spark: SparkSession, path: str, large_keys: bool = False
) -> StoredTable:
    """Open a table keyed by location and date, bucketed by date since most batches span few days."""
    return StoredTable(
        spark, path, REPORT_KEY, bucket_by=["report_date"], large_keys=large_keys
    )


def merge_reports(table: StoredTable, reports: DataFrame, batch: BatchId) -> None:
    """Upsert reports that are newer than the stored record for their location and date."""
    table.merge(filter_newer_records(table, reports, ["reported_at"]), batch)


def upsert_reports(
    spark: SparkSession, batches: Iterable[Batch], path: str
) -> DataFrame:
    """Upsert the batches into the current reports table at `path` and return it.

    Late, duplicate and corrected reports may arrive in any batch and in any order.
    """
    return apply_batches(open_reports_table(spark, path), batches, merge_reports)
