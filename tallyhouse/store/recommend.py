"""Artist recommendations based on each customer's genre affinity.

An artist's score for a customer is the artist's buyer count times the customer's affinity for the
artist's primary genre. The ranking within a genre is the same for all customers, and every genre a
customer has never bought gets the same base affinity. The best new artists are therefore near the
top of either the overall ranking or the ranking of a purchased genre. Limiting candidates to the
top of those rankings gives the exact top-k without a cross join of customers and artists.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import descending_order, top_k_per_group
from tallyhouse.operators.windows import with_row_number
from tallyhouse.plans.scratch import materialize
from tallyhouse.store.analysis import invoice_lines

TRAINING_CUTOFF = date(2024, 1, 1)

# Smoothing prior: each customer gets this many pseudo-purchases in the store's average genre mix,
# so recommendations for customers with little history stay close to the overall ranking.
PRIOR_PURCHASES = 10.0

OVERALL_RANKING = "overall"

# Candidate ranks are generated in chunks of this size to avoid one huge array per customer.
RANKS_PER_CHUNK = 10_000


def recommend_artists(
    invoices: DataFrame,
    tracks: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
    top_k: int = 5,
) -> DataFrame:
    """Recommend `top_k` artists each customer has not bought, based on sales before `cutoff`."""
    history = materialize(_build_purchase_history(invoices, tracks, cutoff), "history")
    entries = materialize(_build_ranking_entries(history), "chart-entries")
    by_buyers = [-F.col("buyers"), "artist_id"]
    rankings = materialize(
        with_row_number(entries, ["chart"], by_buyers, "place"), "charts"
    )
    affinities = materialize(_compute_customer_affinities(history, entries), "tastes")

    # Previously purchased artists occupy at most `known_artists` positions in a ranking.
    max_rank = F.col("known_artists") + top_k
    start_rank = F.col("first_place")
    chunk_starts = F.explode(F.sequence(F.lit(1), max_rank, F.lit(RANKS_PER_CHUNK)))
    ranks = F.explode(
        F.sequence(start_rank, F.least(start_rank + RANKS_PER_CHUNK - 1, max_rank))
    )
    candidates = affinities.withColumn("first_place", chunk_starts).withColumn(
        "place", ranks
    )
    scored = lookup_join(candidates, rankings, ["chart", "place"]).select(
        "customer_id", "artist_id", (F.col("affinity") * F.col("buyers")).alias("score")
    )

    # An artist found in both rankings gets the genre score. The same aggregation excludes
    # previously purchased artists, which are marked by a null score.
    new_artists = (
        scored.unionByName(
            history.select("customer_id", "artist_id"), allowMissingColumns=True
        )
        .groupBy("customer_id", "artist_id")
        .agg(
            F.max("score").alias("score"),
            F.every(F.col("score").isNotNull()).alias("is_new"),
        )
        .where("is_new")
    )
    by_score = descending_order("score", "artist_id")
    top_artists = top_k_per_group(
        new_artists, ["customer_id"], by_score, top_k, "sort_position"
    )
    return top_artists.select("customer_id", "sort_position", "artist_id")


def _build_purchase_history(
    invoices: DataFrame, tracks: DataFrame, cutoff: date
) -> DataFrame:
    """Count invoice `lines` per customer, artist and genre before `cutoff`."""
    training = invoices.where(F.col("invoice_date").cast("date") < cutoff)
    lines = invoice_lines(
        training.where(F.col("customer_id").isNotNull()), "customer_id"
    )
    sales = lookup_join(
        lines, tracks.where(F.col("artist_id").isNotNull()), ["track_id"]
    )
    return sales.groupBy("customer_id", "artist_id", "genre_id").agg(
        F.count("*").alias("lines")
    )


def _build_ranking_entries(history: DataFrame) -> DataFrame:
    """Return each artist's buyer count for both the overall and best-selling genre rankings."""
    primary_genres = (
        history.groupBy("artist_id", "genre_id")
        .agg(F.sum("lines").alias("lines"))
        .groupBy("artist_id")
        .agg(F.max(F.struct("lines", "genre_id"))["genre_id"].alias("genre_id"))
    )
    buyer_counts = history.groupBy("artist_id").agg(
        F.count_distinct("customer_id").alias("buyers")
    )
    ranking_names = F.array(
        F.lit(OVERALL_RANKING), F.concat_ws(" ", F.lit("genre"), "genre_id")
    )
    artists = primary_genres.join(buyer_counts, "artist_id")
    return artists.select(
        "artist_id", "buyers", F.explode(ranking_names).alias("chart")
    )


def _compute_customer_affinities(history: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute `affinity` and `known_artists` for each ranking a customer has purchased from."""
    purchases = (
        lookup_join(history, entries, ["artist_id"])
        .groupBy("customer_id", "chart")
        .agg(F.sum("lines").alias("lines"), F.count("*").alias("known_artists"))
    )
    is_overall = F.col("chart") == OVERALL_RANKING
    base_affinity = (
        PRIOR_PURCHASES / entries.where(is_overall).agg(F.sum("buyers")).scalar()
    )
    genre_affinity = F.when(is_overall, 0.0).otherwise(
        F.col("lines") / F.col("chart_buyers")
    )
    buyer_totals = entries.groupBy("chart").agg(F.sum("buyers").alias("chart_buyers"))
    return lookup_join(
        purchases, materialize(buyer_totals, "chart-sizes"), ["chart"]
    ).select(
        "customer_id",
        "chart",
        "known_artists",
        (genre_affinity + base_affinity).alias("affinity"),
    )
