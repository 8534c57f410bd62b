"""Team ratings adjusted for opponent strength.

Fits a Bradley-Terry model using the iterative algorithm from Hunter, "MM algorithms for
generalized Bradley-Terry models" (2004). For regularization, each team gets one win and one loss
against a dummy opponent of strength 1, keeping ratings finite for unbeaten and winless teams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import HotKeys, lookup_join
from tallyhouse.plans.scratch import checkpoint_iteration, materialize, release

ITERATIONS = 20


def estimate_team_strength(
    matches: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Return `games`, `wins` and `strength` per team, using matches won by one of the two teams.

    Matches are scanned once and aggregated by team and opponent. Each iteration reuses that
    aggregate and checkpoints its ratings, so executor loss recomputes at most one iteration.
    """
    head_to_head = materialize(_aggregate_head_to_head(matches), "fixtures")
    total_aggs = [F.sum("games").alias("games"), F.sum("wins").alias("wins")]
    team_strength = F.col("own")
    opponent_strength = F.col("theirs")
    denominator = 2 / (F.max(team_strength) + 1) + F.sum(
        F.col("games") / (team_strength + opponent_strength)
    )
    new_strength = ((F.sum("wins") + 1) / denominator).alias("strength")

    hot_keys = {key: HotKeys(head_to_head, [key]) for key in ("team", "opponent")}
    ratings = head_to_head.groupBy("team").agg(
        *total_aggs, F.lit(1.0).alias("strength")
    )
    ratings = materialize(ratings, "ratings")
    for _ in range(iterations):
        strengths = ratings.select("team", "strength")
        joined = head_to_head
        for key, strength_col in {"opponent": "theirs", "team": "own"}.items():
            joined = lookup_join(
                joined, strengths.toDF(key, strength_col), [key], hot=hot_keys[key]
            )
        ratings = checkpoint_iteration(
            ratings, joined.groupBy("team").agg(*total_aggs, new_strength), "ratings"
        )
    release(head_to_head)
    return ratings


def _aggregate_head_to_head(matches: DataFrame) -> DataFrame:
    team1 = F.col("team1")
    team2 = F.col("team2")
    winner = F.col("winner")
    return (
        matches.where((team1 != team2) & winner.isin(team1, team2))
        .selectExpr(
            "winner", "stack(2, team1, team2, team2, team1) AS (team, opponent)"
        )
        .groupBy("team", "opponent")
        .agg(
            F.count("*").alias("games"),
            F.count_if(winner == F.col("team")).alias("wins"),
        )
    )
