"""Run scraping jobs against a data directory. Any output is written to shared scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.markup import Field, Selector
from tallyhouse.pages import charts, jobs
from tallyhouse.plans.scratch import scratch_folder
from tallyhouse.sources.stored import split_backfill_batches
from tallyhouse.sources.tables import load_table

WEB_PAGES = "pages"


def chart_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, rank, year and rating of every chart row, without saving them."""
    return charts.all_records(charts.scrape(load_table(spark, data_dir, charts.PAGES)))


def chart_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export chart records and failures, and return all records."""
    pages = load_table(spark, data_dir, charts.PAGES)
    return jobs.export_chart_records(pages, scratch_folder(spark, "chart-export"))


def chart_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fetched page's scrape status, to detect errors and layout changes."""
    return charts.page_audit(charts.scrape(load_table(spark, data_dir, charts.PAGES)))


def current_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the current rankings table in batches and return it."""
    batches = split_backfill_batches(
        load_table(spark, data_dir, charts.PAGES), ["page_id"]
    )
    return jobs.upsert_rankings(spark, batches, scratch_folder(spark, "rankings"))


def rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films that entered, left or changed rank between consecutive fetches of each chart."""
    return charts.rank_changes(charts.scrape(load_table(spark, data_dir, charts.PAGES)))


def navigation_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the link text and `href` of each item in every page's first navigation bar."""
    link_path = [Selector("a")]
    fields = {
        "link_text": Field(link_path),
        "link_href": Field(link_path, attribute="href"),
    }
    pages = load_table(spark, data_dir, WEB_PAGES)
    return jobs.extract_rows(
        pages, Selector("nav"), Selector("li"), fields, ["link_text"]
    )
