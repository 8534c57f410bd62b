"""Cricket queries over a data directory. Any saved output is written to shared scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cricket import chase, deliveries, jobs, matches, strength
from tallyhouse.cricket.tables import DELIVERIES, MATCHES, load_all
from tallyhouse.plans.scratch import scratch_folder
from tallyhouse.sources.lines import (
    ARCHIVE_TABLE,
    read_archived_file,
    read_numbered_lines,
    restored_files,
)
from tallyhouse.sources.tables import load_table


def _load_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, ARCHIVE_TABLE)


def match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse the raw match export, save all results and return the frequency tables."""
    with restored_files(_load_archive(spark, data_dir), jobs.MATCH_FILE) as [path]:
        return jobs.explore_matches(spark, path, scratch_folder(spark, "match-report"))


def match_csv_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the inferred type and missing values of each column in the raw match export."""
    lines = read_archived_file(_load_archive(spark, data_dir), jobs.MATCH_FILE)
    return jobs.profile_match_lines(lines, scratch_folder(spark, "match-profile"))


def match_csv_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw match export into a stored copy of the match table and return the result."""
    scratch_dir = scratch_folder(spark, "match-upsert")
    table = jobs.open_match_table(
        load_table(spark, data_dir, MATCHES), f"{scratch_dir}/matches"
    )
    with restored_files(_load_archive(spark, data_dir), jobs.MATCH_FILE) as [path]:
        return jobs.upsert_matches(table, read_numbered_lines(spark, path), scratch_dir)


def match_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build frequency tables for player of the match, result type, toss winner, city and year."""
    return matches.frequencies(load_table(spark, data_dir, MATCHES))


def match_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per year, sorted by count descending."""
    return matches.count_matches_by_year(load_table(spark, data_dir, MATCHES))


def top_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten players with the most player-of-the-match awards."""
    return matches.top_players(load_table(spark, data_dir, MATCHES))


def margin_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ten-bin histogram of winning margins per result type."""
    return matches.margin_histogram(load_table(spark, data_dir, MATCHES))


def winner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's wins when batting first and when batting second."""
    return matches.count_wins_by_team(load_table(spark, data_dir, MATCHES))


def winner_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by wins per result type, with win shares among the top five."""
    return matches.winner_shares(load_table(spark, data_dir, MATCHES))


def toss_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the toss winner also wins the match."""
    return matches.toss_advantage(load_table(spark, data_dir, MATCHES))


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate team ratings adjusted for opponent strength."""
    return strength.estimate_team_strength(load_table(spark, data_dir, MATCHES))


def chase_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the chasing team's win probability after ten overs for matches from 2020 onwards."""
    return chase.predict_chase_win_probability(*load_all(spark, data_dir))


def clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill delivery nulls with default labels, save all results and return the cleaned table."""
    source_df = load_table(spark, data_dir, DELIVERIES)
    return jobs.clean_deliveries(
        spark, source_df, scratch_folder(spark, "clean-deliveries")
    )


def delivery_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per delivery column before and after filling with default labels."""
    return deliveries.profile_nulls(load_table(spark, data_dir, DELIVERIES))


def delivery_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build frequency tables for dismissal kind, dismissed player and bowling team."""
    return deliveries.frequencies(load_table(spark, data_dir, DELIVERIES))


def delivery_counts_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries per match."""
    return deliveries.counts_by_match(load_table(spark, data_dir, DELIVERIES))


def missing_bowling_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries with no bowling team, adding the team inferred from the match table."""
    return deliveries.infer_bowling_team(*load_all(spark, data_dir))


def innings_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries by run value and dismissal kind in innings 1 and 2 of every match."""
    return deliveries.innings_breakdown(load_table(spark, data_dir, DELIVERIES))


def result_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile recorded match results against the ball-by-ball run totals."""
    return deliveries.check_results(*load_all(spark, data_dir))


def player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute career stats per player."""
    return deliveries.aggregate_player_totals(*load_all(spark, data_dir))
