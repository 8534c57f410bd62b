"""Clean and summarise ball-by-ball data.

The feed resends rows, so the input can contain duplicates. Frequency counts include them, while
aggregations that sum runs count exact duplicates only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cricket.tables import BY_RUNS, BY_WICKETS, TIE
from tallyhouse.operators import profiling
from tallyhouse.operators.joins import lookup_join

# Fill values for columns where null means the event did not occur.
NULL_LABELS = {
    "dismissal_kind": "No Dismissal",
    "player_dismissed": "No one dismissed",
    "fielder": "No fielder",
    "extras_type": "No extra",
}

# Extras that require the ball to be bowled again.
ILLEGAL_BALLS = ("wides", "noballs")


def delivery_runs() -> Column:
    """Return a delivery's batsman runs plus extras, treating nulls as zero."""
    return F.zeroifnull("batsman_runs").cast("bigint") + F.zeroifnull("extra_runs")


def fill_labels(deliveries: DataFrame) -> DataFrame:
    """Fill nulls in the `NULL_LABELS` columns, leaving other columns unchanged."""
    return deliveries.fillna(NULL_LABELS)


def profile_nulls(deliveries: DataFrame) -> DataFrame:
    """Count nulls per column before and after `fill_labels` in a single pass."""
    before_after_df = fill_labels(deliveries.withColumn("_before", F.struct("*")))
    null_counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col("_before")[name].isNull()).alias("nulls_before"),
            F.count_if(F.col(name).isNull()).alias("nulls_after"),
        )
        for name in deliveries.columns
    ]
    return before_after_df.agg(F.array(*null_counts).alias("columns")).select(
        F.inline("columns")
    )


def frequencies(deliveries: DataFrame) -> DataFrame:
    """Count deliveries by dismissal kind (raw and filled), dismissed player and bowling team."""
    dimensions = {
        "dismissal_kind": "dismissal_kind",
        "dismissal_kind_filled": _filled_dismissal_kind(),
        "player_dismissed": "player_dismissed",
        "bowling_team": "bowling_team",
    }
    return profiling.frequency_tables(deliveries, dimensions, "deliveries")


def counts_by_match(deliveries: DataFrame) -> DataFrame:
    """Count deliveries per match."""
    return profiling.value_counts(deliveries, "match_id", "deliveries")


def innings_breakdown(deliveries: DataFrame, match_id: int | None = None) -> DataFrame:
    """Count deliveries by run value and dismissal kind in innings 1 and 2 of one or all matches."""
    innings = deliveries.where(F.col("inning").isin(1, 2))
    if match_id is not None:
        innings = innings.where(F.col("match_id") == match_id)
    dimensions = {
        "batsman_runs": "batsman_runs",
        "dismissal_kind": _filled_dismissal_kind(),
    }
    return profiling.frequency_tables(
        innings, dimensions, "deliveries", ["match_id", "inning"]
    )


def without_bowling_team(deliveries: DataFrame) -> DataFrame:
    """Return deliveries with a null bowling team, for which there is no meaningful default."""
    return deliveries.where(F.col("bowling_team").isNull())


def infer_bowling_team(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return deliveries with no bowling team, proposing the batting team's opponent if known."""
    batting_team = F.col("batting_team")
    opponent = F.when(batting_team == F.col("team1"), F.col("team2")).when(
        batting_team == F.col("team2"), F.col("team1")
    )
    teams = matches.select("match_id", "team1", "team2")
    joined_df = lookup_join(
        without_bowling_team(deliveries), teams, ["match_id"], "left"
    )
    return joined_df.select(*deliveries.columns, opponent.alias("proposed_team"))


def aggregate_innings_scores(distinct_deliveries: DataFrame) -> DataFrame:
    """Aggregate deliveries, legal balls, runs and wickets per innings (batch or streaming)."""
    return distinct_deliveries.groupBy("match_id", "inning").agg(
        F.count("*").alias("deliveries"),
        (F.count("*") - F.count_if(F.col("extras_type").isin(*ILLEGAL_BALLS))).alias(
            "legal_balls"
        ),
        F.sum(delivery_runs()).alias("total_runs"),
        F.count("dismissal_kind").alias("wickets"),
    )


def check_results(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each match's delivery count, innings totals and result reconciliation status."""

    def sum_innings_runs(inning: int) -> Column:
        return F.sum(F.when(F.col("inning") == inning, delivery_runs()).otherwise(0))

    distinct_deliveries = deliveries.groupBy(*deliveries.columns).agg(
        F.count("*").alias("copies")
    )
    scores = distinct_deliveries.groupBy("match_id").agg(
        F.sum("copies").alias("deliveries"),
        sum_innings_runs(1).alias("first_runs"),
        sum_innings_runs(2).alias("second_runs"),
    )
    result_type = F.col("result_type")
    run_diff = F.col("first_runs") - F.col("second_runs")
    is_consistent = (
        ((result_type == BY_RUNS) & (run_diff == F.col("result_margin")))
        | ((result_type == BY_WICKETS) & (run_diff < 0))
        | ((result_type == TIE) & (run_diff == 0))
    )
    status = (
        F.when(F.col("is_listed").isNull(), "unknown_match")
        .when(result_type.isNull(), "no_result")
        .when(is_consistent, "agrees")
        .otherwise("differs")
    )
    joined_df = scores.join(
        matches.withColumn("is_listed", F.lit(True)), "match_id", "left"
    )
    return joined_df.select(*scores.columns, status.alias("status"))


def aggregate_player_totals(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute career stats per player: batting, bowling, dismissals, awards and batting average."""
    delivery_events = deliveries.distinct().selectExpr(
        """stack(3, 'batted', batsman, batsman_runs,
                    'bowled', bowler, 0,
                    'dismissed', player_dismissed, 0) AS (role, player, runs)"""
    )
    award_events = matches.selectExpr(
        "'awarded' AS role", "player_of_match AS player", "0 AS runs"
    )
    role = F.col("role")
    return (
        delivery_events.unionByName(award_events)
        .where(F.col("player").isNotNull())
        .groupBy("player")
        .agg(
            F.count_if(role == "batted").alias("balls_faced"),
            F.sum(F.zeroifnull("runs")).alias("runs_scored"),
            F.count_if(role == "bowled").alias("balls_bowled"),
            F.count_if(role == "dismissed").alias("dismissals"),
            F.count_if(role == "awarded").alias("awards"),
        )
        .withColumn("batting_average", F.try_divide("runs_scored", "dismissals"))
    )


def _filled_dismissal_kind() -> Column:
    return F.coalesce("dismissal_kind", F.lit(NULL_LABELS["dismissal_kind"]))
