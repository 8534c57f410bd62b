"""Size-limited sampling of training data, and an Adam optimiser for fitting small models."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import column
from tallyhouse.plans.scratch import temporary_table

# Approximate number of candidate texts to sample from per group and length class.
MAX_SAMPLE_CANDIDATES = 1000
MAX_GROUPS = 512


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limit: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return `text` and `label` for at most `limit` labelled ids, sampled by id hash.

    The corpus is not shuffled. Null ids, texts and labels are dropped. If an id has multiple
    labels or texts, the maximum is used.
    """
    valid_labels = labels.select(
        column(id_col).alias("id"), column(label_col).alias("label")
    ).dropna()
    sampled_labels = valid_labels.groupBy("id").agg(F.max("label").alias("label"))
    sampled_labels = sampled_labels.orderBy(F.xxhash64("id"), "id").limit(limit)
    texts = docs.select(
        column(id_col).alias("id"), column(text_col).alias("text")
    ).dropna()
    grouped = texts.join(F.broadcast(sampled_labels), "id").groupBy("id", "label")
    return grouped.agg(F.max("text").alias("text")).drop("id")


def collect_sample(examples: DataFrame, bytes_per_group: int) -> list[Row]:
    """Collect distinct rows up to a `text` byte budget per `group`, in deterministic order.

    Texts larger than an eighth of the budget come last. Texts are not truncated unless every text
    in a group exceeds the budget, in which case the first is cut to `bytes_per_group` characters.
    """
    row_hash = F.xxhash64(*examples.columns)
    bytes_used, rank_by_key = Counter(), {}
    for row in _collect_sample_candidates(
        examples.withColumn("key", row_hash), bytes_per_group
    ):
        if (
            row.group not in bytes_used
            or bytes_used[row.group] + row.bytes <= bytes_per_group
        ):
            bytes_used[row.group] += row.bytes
            rank_by_key[row.key] = len(rank_by_key)
    sampled = examples.withColumn("key", row_hash).where(
        F.col("key").isin(list(rank_by_key))
    )
    sampled = sampled.withColumn(
        "text", F.substring("text", 1, bytes_per_group)
    ).distinct()
    return sorted(sampled.collect(), key=lambda row: (row.group, rank_by_key[row.key]))


def _collect_sample_candidates(examples: DataFrame, bytes_per_group: int) -> list[Row]:
    """Collect the lowest-key rows, using a threshold to avoid sorting a group in a single task."""
    size = F.octet_length("text")
    length_class = (size > bytes_per_group / 8).cast("int") + (
        size > bytes_per_group
    ).cast("int")
    metadata = examples.select(
        length_class.alias("class"), "key", "group", size.alias("bytes")
    )
    with temporary_table(metadata, "sample-keys") as keys:
        fraction = (MAX_SAMPLE_CANDIDATES / F.approx_count_distinct("key")).alias(
            "share"
        )
        fractions = keys.groupBy("group", "class").agg(fraction)
        if fractions.select("group").distinct().count() > MAX_GROUPS:
            raise ValueError(f"The labels take more than {MAX_GROUPS} values.")
        with_fraction = keys.join(F.broadcast(fractions), ["group", "class"])
        candidates = with_fraction.where(F.col("key") / 2.0**64 + 0.5 < F.col("share"))
        return sorted(candidates.select(keys.columns).distinct().collect())


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    project: Callable[[np.ndarray], np.ndarray] = lambda params: params,
) -> np.ndarray:
    """Run full-batch Adam with learning rate decay. `project` maps each step to the feasible set."""
    params = initial_params
    moment1 = 0.0
    moment2 = 0.0
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-9)
        )
        params = project(params - rate * (1 - step / (steps + 1)) * direction)
    return params
