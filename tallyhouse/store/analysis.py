"""Queries for the music store analysis.

Monetary amounts are summed as decimals, so totals and ties are exact. Queries that select one top
row break ties by the lowest id or name, and nulls always rank last. Invoice lines can be heavily
skewed by track, so they are pre-aggregated per track before the catalogue join wherever possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join, null_safe_join
from tallyhouse.operators.ranking import (
    descending_order,
    keep_group_max,
    keep_max_totals,
    top_entity,
    top_k_rows,
    top_k_per_group,
)
from tallyhouse.operators.statistics import filter_above_average
from tallyhouse.operators.windows import with_row_number
from tallyhouse.plans.scratch import materialize
from tallyhouse.store.tables import ARTIST_COLUMNS, CUSTOMER_COLUMNS, GENRE_COLUMNS

FEATURED_GENRE = "Rock"
MONEY = "decimal(28,2)"


def invoice_lines(invoices: DataFrame, *invoice_cols: Column | str) -> DataFrame:
    """Explode invoices into one row per line, with `invoice_cols` and the line's `amount`."""
    lines = invoices.select(*invoice_cols, F.inline("invoice_lines"))
    return lines.withColumn("amount", F.col("unit_price") * F.col("quantity"))


def senior_employee(invoices: DataFrame) -> DataFrame:
    """Return the highest-level employee. Levels sort as strings, so `L8` ranks above `L10`."""
    employees = invoices.where(F.col("support_rep").isNotNull()).select("support_rep.*")
    order_by = descending_order("levels", "last_name", "first_name", "title")
    return (
        employees.orderBy(*order_by).limit(1).select("title", "last_name", "first_name")
    )


def invoices_by_country(invoices: DataFrame) -> DataFrame:
    """Count invoices per billing country, sorted by descending count."""
    counts = invoices.groupBy("billing_country").agg(
        F.count("*").alias("invoice_count")
    )
    return counts.orderBy(*descending_order("invoice_count", "billing_country"))


def invoice_totals(invoices: DataFrame) -> DataFrame:
    """Return each invoice's total and its `sort_position` in descending order of total."""
    order_by = [F.col("total").isNull(), -F.col("total"), "invoice_id"]
    ranked = with_row_number(
        invoices.select("invoice_id", "total"), [], order_by, "sort_position"
    )
    return ranked.select("sort_position", "invoice_id", "total")


def best_city(invoices: DataFrame) -> DataFrame:
    """Return the billing city with the highest revenue. Cities with the same name are combined."""
    totals = invoices.groupBy("billing_city").agg(F.sum("total").alias("invoice_total"))
    return totals.orderBy(*descending_order("invoice_total", "billing_city")).limit(1)


def best_customer(invoices: DataFrame) -> DataFrame:
    """Return the customer with the highest total spending."""
    return (
        _aggregate_customer_spending(invoices)
        .orderBy(*descending_order("total_spending", *CUSTOMER_COLUMNS))
        .limit(1)
    )


def top_customer(invoices: DataFrame) -> DataFrame:
    """Return one top spender per billing country. Null countries form a single group."""
    spending = _aggregate_customer_spending(invoices, "billing_country")
    return top_k_per_group(
        spending,
        ["billing_country"],
        descending_order("total_spending", *CUSTOMER_COLUMNS),
    )


def top_customer_ties(invoices: DataFrame) -> DataFrame:
    """Return the top spenders per non-null billing country, including ties."""
    spending = _aggregate_customer_spending(
        invoices.where(F.col("billing_country").isNotNull()), "billing_country"
    )
    return keep_group_max(
        spending, ["billing_country"], "total_spending", ["customer_id"]
    )


def genre_buyers(
    invoices: DataFrame, tracks: DataFrame, genre: str = FEATURED_GENRE
) -> DataFrame:
    """Return a mailing list of customers who bought a track in `genre`, ordered by email."""
    contact_cols = ["email", "first_name", "last_name"]
    track_id = F.explode(F.array_distinct("invoice_lines.track_id")).alias("track_id")
    lines = invoices.where(F.col("customer_id").isNotNull()).select(
        *contact_cols, track_id
    )
    genre_tracks = tracks.where(F.col("genre_name") == genre).select("track_id")
    buyers = (
        lookup_join(lines, genre_tracks, ["track_id"], "left_semi")
        .select(*contact_cols)
        .distinct()
    )
    return buyers.orderBy(*map(F.asc_nulls_last, contact_cols))


def top_artists(
    tracks: DataFrame, genre: str = FEATURED_GENRE, k: int = 10
) -> DataFrame:
    """Return the `k` artists with the most catalogue tracks in `genre`."""
    counts = (
        tracks.where((F.col("genre_name") == genre) & F.col("artist_id").isNotNull())
        .groupBy(*ARTIST_COLUMNS)
        .agg(F.count("*").alias("number_of_songs"))
    )
    return top_k_rows(counts, descending_order("number_of_songs", *ARTIST_COLUMNS), k)


def long_tracks(tracks: DataFrame) -> DataFrame:
    """Return tracks of above-average length, longest first."""
    above_average = filter_above_average(
        tracks.select("track_id", "track_name", "length_ms"), "length_ms"
    )
    return above_average.orderBy(*descending_order("length_ms", "track_id"))


def best_selling_artist(invoices: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return the single artist with the highest invoice line revenue."""
    track_revenue = (
        invoice_lines(invoices).groupBy("track_id").agg(F.sum("amount").alias("amount"))
    )
    return top_entity(track_revenue.join(tracks, "track_id"), ARTIST_COLUMNS, "amount")


def spend_on_top_artist(invoices: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return each customer's spending on the best-selling artist, in descending order."""
    top_artist = F.broadcast(best_selling_artist(invoices, tracks))
    artist_tracks = null_safe_join(tracks, top_artist, ARTIST_COLUMNS, "left_semi")
    # Materialize so Spark knows the lookup is small and can avoid shuffling the invoice lines.
    track_lookup = materialize(
        artist_tracks.select("track_id", "artist_name"), "artist-tracks"
    )
    lines = invoice_lines(
        invoices.where(F.col("customer_id").isNotNull()), *CUSTOMER_COLUMNS
    )
    return (
        lookup_join(lines, track_lookup, ["track_id"])
        .groupBy(*CUSTOMER_COLUMNS, "artist_name")
        .agg(F.sum("amount").cast(MONEY).alias("amount_spent"))
        .orderBy(*descending_order("amount_spent", *CUSTOMER_COLUMNS))
    )


def top_genre(invoices: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return one top genre per customer country, counting lines with a non-null quantity."""
    counts = _count_genre_purchases(invoices, tracks, F.count("quantity"))
    return top_k_per_group(
        counts, ["country"], descending_order("purchases", *GENRE_COLUMNS)
    )


def top_genre_ties(invoices: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return the top genres per non-null customer country by total line count, including ties."""
    counts = _count_genre_purchases(
        invoices.where(F.col("country").isNotNull()), tracks, F.count("*")
    )
    return keep_max_totals(counts, ["country"], "purchases")


def monthly_genre_sales(invoices: DataFrame, tracks: DataFrame) -> DataFrame:
    """Aggregate invoice line counts and revenue by calendar month and genre."""
    month = F.trunc(F.col("invoice_date").cast("date"), "month").alias("month_start")
    return (
        invoice_lines(invoices.where(F.col("invoice_date").isNotNull()), month)
        .groupBy("month_start", "track_id")
        .agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
        .join(tracks.where(F.col("genre_id").isNotNull()), "track_id")
        .groupBy("month_start", *GENRE_COLUMNS)
        .agg(
            F.sum("lines").alias("purchases"),
            F.sum("amount").cast(MONEY).alias("revenue"),
        )
    )


def reconcile_invoices(invoices: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return invoices whose total differs from the sum of their lines, or that have invalid lines.

    A line is invalid if its price or quantity is null or its track is not in the catalogue. Amounts
    are summed within each invoice's array; only track ids are exploded, for the catalogue lookup.
    """
    lines = F.coalesce("invoice_lines", F.array())
    amounts = F.array_compact(
        F.transform(lines, lambda line: line.unit_price * line.quantity)
    )
    lines_total = F.aggregate(
        "amounts", F.lit(0).cast(MONEY), lambda acc, x: (acc + x).cast(MONEY)
    )
    with_totals = (
        invoices.withColumns(
            {"line_count": F.size(lines).cast("bigint"), "amounts": amounts}
        )
        .withColumn("lines_total", lines_total)
        .withColumn("unpriced_lines", F.col("line_count") - F.size("amounts"))
    )
    sold_tracks = invoices.select(
        "invoice_id", F.explode("invoice_lines.track_id").alias("track_id")
    )
    unmatched_counts = (
        lookup_join(sold_tracks, tracks.select("track_id"), ["track_id"], "left_anti")
        .groupBy("invoice_id")
        .agg(F.count("*").alias("unknown_tracks"))
    )
    reconciliation = with_totals.join(unmatched_counts, "invoice_id", "left").select(
        "invoice_id",
        "total",
        "lines_total",
        (F.col("total") - F.col("lines_total")).cast(MONEY).alias("difference"),
        "line_count",
        "unpriced_lines",
        F.coalesce("unknown_tracks", F.lit(0)).alias("unknown_tracks"),
    )
    line_error_count = F.col("unpriced_lines") + F.col("unknown_tracks")
    return reconciliation.where(
        ~F.col("difference").eqNullSafe(0) | (line_error_count > 0)
    )


def _aggregate_customer_spending(invoices: DataFrame, *group_cols: str) -> DataFrame:
    customer_invoices = invoices.where(F.col("customer_id").isNotNull())
    return customer_invoices.groupBy(*group_cols, *CUSTOMER_COLUMNS).agg(
        F.sum("total").alias("total_spending")
    )


def _count_genre_purchases(
    invoices: DataFrame, tracks: DataFrame, count_expr: Column
) -> DataFrame:
    return (
        invoice_lines(invoices.where(F.col("customer_id").isNotNull()), "country")
        .groupBy("country", "track_id")
        .agg(count_expr.alias("lines"))
        .join(tracks.where(F.col("genre_id").isNotNull()), "track_id")
        .groupBy("country", *GENRE_COLUMNS)
        .agg(F.sum("lines").alias("purchases"))
    )
