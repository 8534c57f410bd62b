"""Predict the chasing team's win probability partway through its innings."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cricket.deliveries import delivery_runs
from tallyhouse.cricket.matches import parse_match_date, filter_outright_wins
from tallyhouse.cricket.tables import BY_WICKETS
from tallyhouse.plans.scratch import materialize

TRAINING_CUTOFF = date(2020, 1, 1)
OVERS_OBSERVED = 10

FEATURES = ["target", "runs", "wickets"]


def predict_chase_win_probability(
    deliveries: DataFrame,
    matches: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
    overs_observed: int = OVERS_OBSERVED,
) -> DataFrame:
    """Train on matches before `cutoff` and predict `win_probability` for chases on or after it.

    The model is a logistic regression on the target score and the runs scored and wickets lost in
    the first `overs_observed` overs. Only chases that continued past that point are included.
    """
    features_df = materialize(
        _build_chase_features(deliveries, matches, overs_observed), "chases"
    )
    examples = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        features_df
    )
    examples = examples.withColumn("label", F.col("chase_won").cast("int"))
    train_df = examples.where(F.col("day") < cutoff)
    test_df = examples.where(F.col("day") >= cutoff)
    num_chases, num_wins = train_df.agg(F.count("*"), F.count_if("chase_won")).first()
    if 0 < num_wins < num_chases:
        # The L2 penalty is equivalent to a standard normal prior on each standardised coefficient.
        test_df = (
            LogisticRegression(regParam=1 / num_chases, tol=1e-4)
            .fit(train_df)
            .transform(test_df)
        )
        probability = vector_to_array(F.col("probability"))[1]
    else:
        # Fitting needs both classes, so use the Laplace-smoothed win rate (0.5 with no data).
        probability = F.lit((num_wins + 1) / (num_chases + 2))
    return test_df.select("match_id", "chase_won", probability.alias("win_probability"))


def _build_chase_features(
    deliveries: DataFrame, matches: DataFrame, overs_observed: int
) -> DataFrame:
    def sum_runs_where(condition: Column) -> Column:
        return F.sum(F.when(condition, delivery_runs()).otherwise(0))

    is_chasing = F.col("inning") == 2
    is_observed = is_chasing & (F.col("over_no") < overs_observed)
    distinct_deliveries = deliveries.distinct()
    features_df = distinct_deliveries.groupBy("match_id").agg(
        sum_runs_where(F.col("inning") == 1).alias("target"),
        sum_runs_where(is_observed).alias("runs"),
        F.count_if(is_observed & F.col("dismissal_kind").isNotNull()).alias("wickets"),
        F.bool_or(is_chasing & ~is_observed).alias("went_on"),
    )
    chase_won = (F.col("result_type") == BY_WICKETS).alias("chase_won")
    outcomes = filter_outright_wins(matches).select(
        "match_id", parse_match_date().alias("day"), chase_won
    )
    return features_df.where("went_on").join(outcomes, "match_id")
