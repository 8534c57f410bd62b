"""Linear regression of log price on location, property type, size, age and sale date.

Each fit aggregates the normal equations on the executors in a single pass. Feature hashing keeps
the model size fixed regardless of the number of cities, and handles unseen categories.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml import Model
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.dates import parse_date
from tallyhouse.housing.analysis import normalised_city
from tallyhouse.housing.cleaning import vacancy_code
from tallyhouse.plans.parallelism import coalesce_scan

TRAINING_CUTOFF = date(2022, 1, 1)

NUM_HASH_FEATURES = 1024
RIDGE_PENALTY = 1e-3

# Log-price residuals above this threshold are downweighted in the second fit, so nominal prices,
# such as one-dollar transfers, do not bias the predictions downwards.
HUBER_THRESHOLD = 0.25

# Bound on the absolute log price, so that exp() neither overflows nor underflows a double.
_MAX_EXPONENT = 700.0


def estimate_prices(
    sales: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
    category_slots: int = NUM_HASH_FEATURES,
) -> DataFrame:
    """Train on sales before `cutoff` and return a `predicted_price` for those on or after it.

    Only sales with a date and a positive price are used. An empty training set returns no rows.
    Predictions are finite and positive, and may fall outside the range of the training prices.
    Categorical features are hashed into `category_slots` buckets (up to about 4,000); each numeric
    feature has its own coefficient.
    """
    examples = _featurize(sales.where(F.col("sale_price") > 0), cutoff, category_slots)
    training = coalesce_scan(examples.where("is_training"))
    holdout = examples.where(~F.col("is_training"))
    if training.isEmpty():
        predictions = holdout.withColumn("prediction", F.col("label")).limit(0)
    else:
        predictions = _fit(training).transform(holdout)
    exponent = F.signum("prediction") * F.least(
        F.abs("prediction"), F.lit(_MAX_EXPONENT)
    )
    return predictions.select(
        "unique_id", "sale_price", F.exp(exponent).alias("predicted_price")
    )


def _fit(training: DataFrame) -> Model:
    regression = GeneralizedLinearRegression(
        regParam=RIDGE_PENALTY, weightCol="weight", aggregationDepth=3
    )
    initial_model = regression.fit(training.withColumn("weight", F.lit(1.0)))
    error = F.greatest(
        F.abs(F.col("label") - F.col("prediction")), F.lit(HUBER_THRESHOLD)
    )
    reweighted = initial_model.transform(training).withColumn(
        "weight", HUBER_THRESHOLD / error
    )
    return regression.fit(reweighted.drop("prediction"))


def _featurize(sales: DataFrame, cutoff: date, category_slots: int) -> DataFrame:
    """Build feature vectors, log-scaling numeric values to dampen outliers rather than drop them."""
    years_after_cutoff = F.datediff(parse_date("sale_date"), F.lit(cutoff)) / 365.25
    scaled_features = {
        "decades": F.asinh(years_after_cutoff / 10),
        "size": F.log("acreage"),
        "centuries_old": F.asinh(
            (cutoff.year - F.col("year_built").cast("double")) / 100
        ),
        "rooms": F.asinh(F.col("bedrooms") / 5),
    }
    numeric = {}
    for name, value in scaled_features.items():
        is_finite = F.abs(value) < math.inf
        numeric[name] = F.when(is_finite, value).otherwise(0.0)
        numeric[f"{name}_unknown"] = F.when(is_finite, 0.0).otherwise(1.0)
    categorical = {
        "city": normalised_city(),
        "district": F.col("tax_district"),
        "use": F.col("land_use"),
        "vacant": vacancy_code(),
    }
    examples = sales.select(
        "unique_id",
        "sale_price",
        F.log("sale_price").alias("label"),
        (years_after_cutoff < 0).alias("is_training"),
        *alias_columns(numeric | categorical),
    )
    hasher = FeatureHasher(
        numFeatures=category_slots, inputCols=[*categorical], outputCol="hashed"
    )
    assembler = VectorAssembler(inputCols=[*numeric, "hashed"], outputCol="features")
    return assembler.transform(hasher.transform(examples))
