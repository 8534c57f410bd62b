"""Sorting, ranking and top-k recipes. Null ordering is explicit because engine defaults differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import with_group_stats
from tallyhouse.operators.profiling import value_counts
from tallyhouse.operators.ranking import descending_order, top_k_rows, top_k_per_group
from tallyhouse.operators.windows import with_rank, with_row_number
from tallyhouse.sources.tables import load_table


def price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense-rank sales by ascending price within each land use."""
    sales = load_table(spark, data_dir, "housing").select(
        "unique_id", "land_use", "sale_price"
    )
    return with_rank(sales, ["land_use"], "sale_price", "price_level", dense=True)


PRICE_LEVELS_SQL = """
SELECT unique_id, land_use, sale_price,
       dense_rank() OVER (PARTITION BY land_use ORDER BY sale_price NULLS LAST) AS price_level
FROM housing
"""


def invoice_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank invoices by descending total within each billing country, with gaps after ties."""
    invoices = load_table(spark, data_dir, "store_invoices")
    invoice_totals = invoices.select("invoice_id", "billing_country", "total")
    return with_rank(invoice_totals, ["billing_country"], -F.col("total"), "place")


INVOICE_RANKS_SQL = """
SELECT invoice_id, billing_country, total,
       rank() OVER (PARTITION BY billing_country ORDER BY total DESC NULLS LAST) AS place
FROM store_invoices
"""


def parcel_sale_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to each parcel's sales, ordered by date with nulls first."""
    sales = load_table(spark, data_dir, "housing").select(
        "unique_id", "parcel_id", "sale_date"
    )
    return with_row_number(sales, ["parcel_id"], ["sale_date", "unique_id"], "sale_no")


PARCEL_SALE_NUMBERS_SQL = """
SELECT unique_id, parcel_id, sale_date,
       row_number() OVER (PARTITION BY parcel_id ORDER BY sale_date NULLS FIRST, unique_id)
           AS sale_no
FROM housing
"""


def team_batting_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each team's batsmen by total runs."""
    grouped = load_table(spark, data_dir, "cricket_deliveries").groupBy(
        "batting_team", "batsman"
    )
    totals = grouped.agg(F.sum("batsman_runs").alias("runs"))
    return with_rank(totals, ["batting_team"], -F.col("runs"), "place")


TEAM_BATTING_RANKS_SQL = """
SELECT batting_team, batsman, sum(batsman_runs)::BIGINT AS runs,
       rank() OVER (PARTITION BY batting_team ORDER BY sum(batsman_runs) DESC NULLS LAST) AS place
FROM cricket_deliveries GROUP BY 1, 2
"""


def invoices_with_country_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the billing country's total revenue to each invoice."""
    invoices = load_table(spark, data_dir, "store_invoices")
    invoice_totals = invoices.select("invoice_id", "billing_country", "total")
    aggregations = {"country_total": F.sum("total")}
    return with_group_stats(
        invoice_totals, ["billing_country"], aggregations, ["invoice_id"]
    )


INVOICES_WITH_COUNTRY_TOTAL_SQL = """
SELECT invoice_id, billing_country, total,
       (sum(total) OVER (PARTITION BY billing_country))::DECIMAL(28, 2) AS country_total
FROM store_invoices
"""


def outbreak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each location's reports with new cases by date. Other reports get a null rank."""
    deaths = load_table(spark, data_dir, "epi_deaths")
    reports = deaths.select("location_name", "report_date", "new_cases")
    has_cases = F.col("new_cases") > 0
    return with_rank(
        reports, ["location_name"], "report_date", "outbreak_rank", where=has_cases
    )


OUTBREAK_DAYS_SQL = """
SELECT location_name, report_date, new_cases,
       CASE WHEN new_cases > 0 THEN
           rank() OVER (PARTITION BY location_name, new_cases > 0 ORDER BY report_date)
       END AS outbreak_rank
FROM epi_deaths
"""


def tracks_by_genre_and_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort tracks by genre, descending length and track ID, omitting the ID from the output."""
    sort_keys = [
        F.asc_nulls_last("genre_name"),
        *descending_order("length_ms", "track_id"),
    ]
    tracks = load_table(spark, data_dir, "store_tracks")
    return tracks.orderBy(*sort_keys).select("genre_name", "track_name", "length_ms")


TRACKS_BY_GENRE_AND_LENGTH_SQL = """
SELECT genre_name, track_name, length_ms FROM store_tracks
ORDER BY genre_name NULLS LAST, length_ms DESC NULLS LAST, track_id
"""


def three_largest_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three invoices by total, breaking ties by invoice ID."""
    totals = load_table(spark, data_dir, "store_invoices").select("invoice_id", "total")
    return top_k_rows(totals, descending_order("total", "invoice_id"), 3)


THREE_LARGEST_INVOICES_SQL = """
SELECT (row_number() OVER (ORDER BY total DESC NULLS LAST, invoice_id))::INTEGER AS sort_position,
       invoice_id, total
FROM store_invoices QUALIFY sort_position <= 3
"""


def first_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five matches, ordered by ID so the result is deterministic."""
    return top_k_rows(load_table(spark, data_dir, "cricket_matches"), ["match_id"], 5)


FIRST_MATCHES_SQL = """
SELECT (row_number() OVER (ORDER BY match_id))::INTEGER AS sort_position, *
FROM cricket_matches QUALIFY sort_position <= 5
"""


def most_dismissed_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players by dismissal count, e.g. for a bar chart."""
    deliveries = load_table(spark, data_dir, "cricket_deliveries")
    counts = value_counts(deliveries, "player_dismissed", "dismissals")
    return top_k_rows(counts, descending_order("dismissals", "player_dismissed"), 10)


MOST_DISMISSED_PLAYERS_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, player_dismissed))::INTEGER AS sort_position,
       player_dismissed, count(*) AS dismissals
FROM cricket_deliveries WHERE player_dismissed IS NOT NULL GROUP BY 2 ORDER BY 1 LIMIT 10
"""


def top_sale_by_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single highest-priced sale for each land use."""
    sales = load_table(spark, data_dir, "housing").select(
        "land_use", "unique_id", "sale_price"
    )
    return top_k_per_group(
        sales, ["land_use"], descending_order("sale_price", "unique_id")
    )


TOP_SALE_BY_LAND_USE_SQL = """
SELECT land_use, unique_id, sale_price FROM housing
QUALIFY row_number() OVER (PARTITION BY land_use ORDER BY sale_price DESC NULLS LAST, unique_id) = 1
"""
