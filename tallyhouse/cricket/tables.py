"""Cricket table schemas: matches (one row per match) and deliveries (one row per ball bowled)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import load_table

MATCHES = "cricket_matches"
DELIVERIES = "cricket_deliveries"

SCHEMAS = {
    MATCHES: """
        match_id bigint, city string, match_date string, player_of_match string, venue string,
        team1 string, team2 string, toss_winner string, toss_decision string, winner string,
        result_type string, result_margin double
    """,
    DELIVERIES: """
        match_id bigint, inning int, over_no int, ball_no int, batsman string, bowler string,
        batsman_runs int, extra_runs int, dismissal_kind string, player_dismissed string,
        fielder string, extras_type string, batting_team string, bowling_team string
    """,
}

# Values of `result_type`: the side batting first wins by runs, the chasing side by wickets.
BY_RUNS = "runs"
BY_WICKETS = "wickets"
TIE = "tie"


def load_all(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the deliveries and matches tables, in that order."""
    return load_table(spark, data_dir, DELIVERIES), load_table(spark, data_dir, MATCHES)
