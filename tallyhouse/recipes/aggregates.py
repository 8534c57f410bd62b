"""Aggregation and data profiling recipes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import percent
from tallyhouse.operators import profiling
from tallyhouse.operators.ranking import descending_order
from tallyhouse.sources.tables import load_table
from tallyhouse.store import sql as store_sql
from tallyhouse.store.analysis import MONEY, invoice_lines


def track_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue (price times quantity) per track."""
    lines = invoice_lines(load_table(spark, data_dir, "store_invoices"))
    return lines.groupBy("track_id").agg(F.sum("amount").cast(MONEY).alias("revenue"))


TRACK_REVENUE_SQL = f"""
SELECT track_id, sum(amount)::DECIMAL(28, 2) AS revenue FROM ({store_sql.LINES}) GROUP BY 1
"""


def bowler_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count balls (all rows) and dismissals (non-null values) per bowler."""
    by_bowler = load_table(spark, data_dir, "cricket_deliveries").groupBy("bowler")
    return by_bowler.agg(
        F.count("*").alias("balls"), F.count("dismissal_kind").alias("dismissals")
    )


BOWLER_WORKLOAD_SQL = """
SELECT bowler, count(*) AS balls, count(dismissal_kind) AS dismissals
FROM cricket_deliveries GROUP BY 1
"""


def customers_per_dish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct customer count per dish."""
    by_dish = load_table(spark, data_dir, "diner_orders").groupBy("product_id")
    return by_dish.agg(F.count_distinct("customer_id").alias("customers"))


CUSTOMERS_PER_DISH_SQL = """
SELECT product_id, count(DISTINCT customer_id) AS customers FROM diner_orders GROUP BY 1
"""


def peak_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum daily new cases and death percentage per location."""
    by_location = load_table(spark, data_dir, "epi_deaths").groupBy("location_name")
    return by_location.agg(
        F.max("new_cases").alias("most_new_cases"),
        F.max(percent("total_deaths", "total_cases")).alias("highest_death_percent"),
    )


PEAK_DAILY_METRICS_SQL = """
SELECT location_name, max(new_cases) AS most_new_cases,
       max(total_deaths / nullif(total_cases, 0) * 100) AS highest_death_percent
FROM epi_deaths GROUP BY 1
"""


def average_track_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean track length as a global aggregate."""
    return load_table(spark, data_dir, "store_tracks").agg(
        F.avg("length_ms").alias("average_ms")
    )


AVERAGE_TRACK_LENGTH_SQL = "SELECT avg(length_ms) AS average_ms FROM store_tracks"


def distinct_vacancy_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct vacancy flag values for each land use."""
    return (
        load_table(spark, data_dir, "housing")
        .select("land_use", "sold_as_vacant")
        .distinct()
    )


DISTINCT_VACANCY_VALUES_SQL = "SELECT DISTINCT land_use, sold_as_vacant FROM housing"


def artist_catalogue_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks per artist, retaining the functionally dependent name as a grouping key."""
    by_artist = load_table(spark, data_dir, "store_tracks").groupBy(
        "artist_id", "artist_name"
    )
    return by_artist.agg(F.count("*").alias("tracks"))


ARTIST_CATALOGUE_SIZES_SQL = """
SELECT artist_id, artist_name, count(*) AS tracks FROM store_tracks GROUP BY 1, 2
"""


def extras_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's extras conceded per 100 runs off the bat, as a ratio of sums."""
    by_team = load_table(spark, data_dir, "cricket_deliveries").groupBy("bowling_team")
    return by_team.agg(
        percent(F.sum("extra_runs"), F.sum("batsman_runs")).alias("extras_percent")
    )


EXTRAS_RATE_SQL = """
SELECT bowling_team, sum(extra_runs) / nullif(sum(batsman_runs), 0) * 100 AS extras_percent
FROM cricket_deliveries GROUP BY 1
"""


def venue_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per non-null venue, sorted by descending count."""
    matches = load_table(spark, data_dir, "cricket_matches")
    counts = profiling.value_counts(matches, "venue", "match_count")
    return counts.orderBy(*descending_order("match_count", "venue"))


VENUE_FREQUENCIES_SQL = """
SELECT venue, count(*) AS match_count FROM cricket_matches WHERE venue IS NOT NULL GROUP BY 1
"""


def home_billing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often an invoice's billing country matches the customer's country."""
    invoices = load_table(spark, data_dir, "store_invoices")
    return profiling.agreement_rate(invoices, "country", "billing_country")


HOME_BILLING_RATE_SQL = """
SELECT count(*) FILTER (country = billing_country) AS agreements,
       count(billing_country) AS outcomes,
       100 * agreements / nullif(outcomes, 0) AS agreement_percent
FROM store_invoices
"""


def order_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and null count of each column of the orders table in a single scan."""
    return profiling.profile_columns(load_table(spark, data_dir, "diner_orders"))


ORDER_NULL_COUNTS_SQL = """
SELECT unnest([1, 2, 3]) AS column_no,
       unnest(['customer_id', 'order_date', 'product_id']) AS column_name,
       unnest(['string', 'date', 'bigint']) AS data_type, count(*) AS row_count,
       count(*) - unnest([count(customer_id), count(order_date), count(product_id)]) AS null_count
FROM diner_orders
"""


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of sale prices with ten equal-width bins over the full range."""
    return profiling.histogram(load_table(spark, data_dir, "housing"), "sale_price")


PRICE_HISTOGRAM_SQL = """
WITH prices AS (SELECT sale_price::DOUBLE AS price FROM housing), limits AS (
    SELECT CASE WHEN min(price) = max(price) THEN 0.5 ELSE 0 END AS padding,
           min(price) - padding AS lo, max(price) + padding AS hi
    FROM prices HAVING count(price) > 0
), bins AS (
    SELECT i::INTEGER AS bin_no, lo + i * ((hi - lo) / 10) AS bin_low,
           CASE WHEN i = 9 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 10) END AS bin_high
    FROM (SELECT *, unnest(range(10)) AS i FROM limits)
)
SELECT *, (SELECT count(*) FROM prices WHERE price >= bin_low AND (price < bin_high OR bin_no = 9))
              AS row_count
FROM bins
"""


def top_genre_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top five genres' shares of their combined track count, e.g. for a pie chart."""
    tracks = load_table(spark, data_dir, "store_tracks")
    counts = profiling.value_counts(tracks, "genre_name", "tracks")
    return profiling.top_k_shares(counts, "genre_name", "tracks")


TOP_GENRE_SHARES_SQL = """
SELECT *, (row_number() OVER (ORDER BY tracks DESC, genre_name))::INTEGER AS sort_position,
       100 * tracks / sum(tracks) OVER () AS share_percent
FROM (
    SELECT genre_name, count(*) AS tracks FROM store_tracks WHERE genre_name IS NOT NULL
    GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5
)
"""
