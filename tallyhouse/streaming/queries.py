"""Streaming queries over a data directory. Each processes all input and returns the result.

Checkpoints and stored tables are written to shared scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cricket import tables as cricket
from tallyhouse.epidemic import tables as epidemic
from tallyhouse.loyalty import tables as loyalty
from tallyhouse.pages.charts import PAGES, PAGES_SCHEMA
from tallyhouse.plans.scratch import scratch_folder
from tallyhouse.snapshots.layout import select_extract_lines
from tallyhouse.sources.lines import ARCHIVE_SCHEMA, ARCHIVE_TABLE
from tallyhouse.sources.tables import load_table, get_table_path
from tallyhouse.store import tables as store
from tallyhouse.streaming import feeds
from tallyhouse.streaming.runner import read_arrivals

SCHEMAS = {
    **loyalty.SCHEMAS,
    **store.SCHEMAS,
    **epidemic.SCHEMAS,
    **cricket.SCHEMAS,
    PAGES: PAGES_SCHEMA,
    ARCHIVE_TABLE: ARCHIVE_SCHEMA,
}


def _stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    # Use a glob pattern so the path can be either a single file or a directory.
    return read_arrivals(
        spark, get_table_path(data_dir, f"{{{table_name}}}"), SCHEMAS[table_name]
    )


def loyalty_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders and return each customer's spend and points."""
    orders = _stream(spark, data_dir, loyalty.ORDERS)
    menu = load_table(spark, data_dir, loyalty.MENU)
    return feeds.loyalty_balances(
        orders, menu, scratch_folder(spark, "balances")
    ).catch_up()


def continent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cases and deaths per continent, with corrections replacing earlier reports."""
    deaths = _stream(spark, data_dir, epidemic.DEATHS)
    return feeds.continent_totals(
        deaths, scratch_folder(spark, "continent-totals")
    ).catch_up()


def matched_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join case and vaccination reports published within a week of each other."""
    deaths = _stream(spark, data_dir, epidemic.DEATHS)
    vaccinations = _stream(spark, data_dir, epidemic.VACCINATIONS)
    return feeds.matched_reports(
        deaths, vaccinations, scratch_folder(spark, "matched")
    ).catch_up()


def live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the deliveries stream and return the innings scores."""
    deliveries = _stream(spark, data_dir, cricket.DELIVERIES)
    return feeds.live_scores(deliveries, scratch_folder(spark, "scores")).catch_up()


def genre_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream invoices and return monthly sales per genre, including late-arriving invoices."""
    invoices = _stream(spark, data_dir, store.INVOICES)
    tracks = load_table(spark, data_dir, store.TRACKS)
    return feeds.genre_revenue(
        invoices, tracks, scratch_folder(spark, "revenue")
    ).catch_up()


def film_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape the pages stream and return each film's ranking history per list."""
    pages = _stream(spark, data_dir, PAGES)
    return feeds.film_history(pages, scratch_folder(spark, "film-history")).catch_up()


def extract_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both extracts and return the unmatched row counts per shop."""
    lines = select_extract_lines(_stream(spark, data_dir, ARCHIVE_TABLE))
    return feeds.extract_balance(
        lines, scratch_folder(spark, "extract-balance")
    ).catch_up()
