"""Recipes for scraping pages with custom row and field selectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.markup import Field, Selector
from tallyhouse.pages import charts
from tallyhouse.pages.jobs import extract_rows
from tallyhouse.pages.sql import CHART_ROWS, NAVIGATION_ITEMS, link_target, extract_text
from tallyhouse.sources.tables import load_table


def navigation_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the position and full text of each entry in every page's navigation bar."""
    pages = load_table(spark, data_dir, "pages")
    entries = extract_rows(
        pages, Selector("nav"), Selector("li"), {"entry_text": Field([])}
    )
    return entries.drop("failed")


NAVIGATION_ENTRIES_SQL = f"""
SELECT page_id, row_no, {extract_text("item")} AS entry_text FROM ({NAVIGATION_ITEMS})
"""


def film_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the film URL from each chart row using nested selectors."""
    fields = {"film_url": Field([charts.TITLE_CELL, Selector("a")], attribute="href")}
    pages = load_table(spark, data_dir, "chart_pages")
    return extract_rows(pages, charts.LIST, charts.ROW, fields, required=["film_url"])


FILM_LINKS_SQL = f"""
SELECT page_id, row_no, {link_target("title")} AS film_url, film_url IS NULL AS failed
FROM ({CHART_ROWS})
"""
