"""Exploratory analysis of match results, producing the data for report tables and charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cricket.tables import BY_RUNS, BY_WICKETS
from tallyhouse.functions.dates import parse_iso_date
from tallyhouse.functions.numbers import format_fixed
from tallyhouse.operators import profiling
from tallyhouse.operators.ranking import descending_order, top_k_rows
from tallyhouse.operators.windows import with_row_number
from tallyhouse.plans.scratch import materialize


def parse_match_date() -> Column:
    """Parse `match_date`, returning null unless it is a valid `yyyy-MM-dd` date."""
    return parse_iso_date("match_date")


def filter_outright_wins(matches: DataFrame) -> DataFrame:
    """Return the matches won by runs or by wickets."""
    return matches.where(F.col("result_type").isin(BY_RUNS, BY_WICKETS))


def frequencies(matches: DataFrame) -> DataFrame:
    """Build frequency tables for player of the match, result type, toss winner, city and year."""
    dimensions = {
        "player_of_match": "player_of_match",
        "result": "result_type",
        "toss_winner": "toss_winner",
        "city": "city",
        "year": F.date_format(parse_match_date(), "yyyy"),
    }
    return profiling.frequency_tables(matches, dimensions, "match_count")


def count_matches_by_year(matches: DataFrame) -> DataFrame:
    """Count matches per calendar year, sorted by count descending."""
    years = matches.select(F.year(parse_match_date()).alias("match_year"))
    counts = profiling.value_counts(years, "match_year", "match_count")
    return counts.orderBy(*descending_order("match_count", "match_year"))


def top_players(matches: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` players with the most player-of-the-match awards."""
    awards = profiling.value_counts(matches, "player_of_match", "awards")
    return top_k_rows(awards, descending_order("awards", "player_of_match"), k)


def margin_histogram(matches: DataFrame, bins: int = 10) -> DataFrame:
    """Build a histogram of winning margins, with separate bin ranges for runs and wickets."""
    histogram = profiling.histogram(
        filter_outright_wins(matches), "result_margin", bins, ["result_type"]
    )
    return histogram.withColumnRenamed("row_count", "match_count")


def count_wins_by_team(matches: DataFrame) -> DataFrame:
    """Count each team's wins when batting first and when batting second."""
    return profiling.value_counts(
        filter_outright_wins(matches), "winner", "wins", ["result_type"]
    )


def winner_shares(matches: DataFrame, k: int = 5) -> DataFrame:
    """Rank teams by wins per result type, with each top-`k` team's share of the top-`k` total."""
    wins = materialize(count_wins_by_team(matches), "wins")
    ranked_df = with_row_number(
        wins, ["result_type"], [-F.col("wins"), "winner"], "sort_position"
    )
    shares = profiling.top_k_shares(wins, "winner", "wins", k, ["result_type"])
    join_keys = ["result_type", "winner"]
    return ranked_df.join(shares.select(*join_keys, "share_percent"), join_keys, "left")


def toss_advantage(matches: DataFrame) -> DataFrame:
    """Return the count and percentage of decided matches won by the toss winner."""
    return profiling.agreement_rate(matches, "toss_winner", "winner").select(
        F.col("agreements").alias("toss_and_match_wins"),
        F.col("outcomes").alias("decided_matches"),
        F.col("agreement_percent").alias("win_percent"),
        format_fixed("agreement_percent").alias("win_percent_text"),
    )
