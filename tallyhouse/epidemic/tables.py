"""Report table schemas. Feeds may contain duplicates, or corrections with a later `reported_at`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import load_table

DEATHS = "epi_deaths"
VACCINATIONS = "epi_vaccinations"

SCHEMAS = {
    DEATHS: """
        location_name string, report_date date, continent string, population double,
        total_cases double, new_cases double, total_deaths double, new_deaths string,
        reported_at timestamp_ntz
    """,
    VACCINATIONS: """
        location_name string, report_date date, new_vaccinations string, reported_at timestamp_ntz
    """,
}

REPORT_KEY = ["location_name", "report_date"]


def load_all(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the case and vaccination report tables, in that order."""
    return load_table(spark, data_dir, DEATHS), load_table(
        spark, data_dir, VACCINATIONS
    )
