"""Recipes for selecting columns and filtering rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.statistics import filter_above_average
from tallyhouse.sources.tables import load_table


def surviving_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, rename and derive columns to get the non-fatal case count for each report."""
    return load_table(spark, data_dir, "epi_deaths").select(
        F.col("location_name").alias("location"),
        "report_date",
        (F.col("total_cases") - F.col("total_deaths")).alias("survivors"),
    )


SURVIVING_CASES_SQL = """
SELECT location_name AS location, report_date, total_cases - total_deaths AS survivors
FROM epi_deaths
"""


def defended_after_toss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to matches the toss winner won by runs, using literal and column comparisons."""
    won_by_runs = (F.col("result_type") == "runs") & (F.col("result_margin") > 0)
    matches = load_table(spark, data_dir, "cricket_matches")
    return matches.where(won_by_runs & (F.col("toss_winner") == F.col("winner")))


DEFENDED_AFTER_TOSS_SQL = """
SELECT * FROM cricket_matches
WHERE result_type = 'runs' AND result_margin > 0 AND toss_winner = winner
"""


def sales_lacking_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales that have a parcel ID but a null property address."""
    sales = load_table(spark, data_dir, "housing")
    return sales.where(
        F.col("property_address").isNull() & F.col("parcel_id").isNotNull()
    )


SALES_LACKING_ADDRESS_SQL = """
SELECT * FROM housing WHERE property_address IS NULL AND parcel_id IS NOT NULL
"""


def rock_family_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracks whose genre contains `Rock`, using a case-sensitive LIKE pattern."""
    tracks = load_table(spark, data_dir, "store_tracks")
    return tracks.where(F.col("genre_name").like("%Rock%")).select(
        "track_id", "genre_name"
    )


ROCK_FAMILY_TRACKS_SQL = """
SELECT track_id, genre_name FROM store_tracks WHERE genre_name LIKE '%Rock%'
"""


def large_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices with an above-average total (a scalar subquery comparison)."""
    totals = load_table(spark, data_dir, "store_invoices").select("invoice_id", "total")
    return filter_above_average(totals, "total")


LARGE_INVOICES_SQL = """
SELECT invoice_id, total FROM store_invoices
QUALIFY total::DECIMAL(28, 2) * count(total) OVER () > sum(total) OVER ()
"""


def ball_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivery as wicket, six, four, runs or null with nested CASE expressions."""
    runs = F.col("batsman_runs")
    run_label = F.when(runs == 6, "six").when(runs == 4, "four").otherwise("runs")
    outcome = F.when(F.col("dismissal_kind").isNotNull(), "wicket").when(
        runs != 0, run_label
    )
    deliveries = load_table(spark, data_dir, "cricket_deliveries")
    return deliveries.select(
        "match_id", "inning", "over_no", "ball_no", outcome.alias("outcome")
    )


BALL_OUTCOMES_SQL = """
SELECT match_id, inning, over_no, ball_no,
       CASE WHEN dismissal_kind IS NOT NULL THEN 'wicket'
            WHEN batsman_runs <> 0 THEN
                CASE batsman_runs WHEN 6 THEN 'six' WHEN 4 THEN 'four' ELSE 'runs' END
       END AS outcome
FROM cricket_deliveries
"""


def visit_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits by number of dishes, using an intermediate DataFrame in place of a CTE."""
    orders = load_table(spark, data_dir, "diner_orders")
    visits = orders.groupBy("customer_id", "order_date").agg(
        F.count("*").alias("dishes")
    )
    return visits.groupBy("dishes").agg(F.count("*").alias("visits"))


VISIT_SIZES_SQL = """
WITH visits AS (SELECT count(*) AS dishes FROM diner_orders GROUP BY customer_id, order_date)
SELECT dishes, count(*) AS visits FROM visits GROUP BY 1
"""
