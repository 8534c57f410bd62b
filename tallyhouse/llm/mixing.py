"""Mix possibly overlapping sources to match target weights.

Spark aggregates word counts by membership pattern, the set of sources a document belongs to. A
minimum-cost flow assigns each pattern a word quota. The quota is filled with full epochs over the
pattern's documents, and the remainder is sampled in seeded hash order. The sample is stored as a
cutoff and a short list of hashes per pattern, so applying it does not shuffle the documents.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.functions.columns import unique_column_name
from tallyhouse.llm.expressions import WORD_PATTERN, column, text_or_empty, word_count
from tallyhouse.llm.flow import (
    SourceSet,
    Source,
    allocate_capped_shares,
    solve_min_cost_flow,
)
from tallyhouse.llm.staging import store
from tallyhouse.plans.scratch import checkpoint_iteration

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# The cutoff search resolves BITS_PER_PASS hash bits per pass until about FINALISTS rows remain.
BITS_PER_PASS = 10
FINALISTS = 256

_QUOTAS = (
    "pattern string, sources array<struct<source: string, size: bigint, target: double,"
    " routed: double>>, passes int, wanted bigint, bits int"
)


@dataclass(frozen=True)
class SamplingPlan:
    """A plan specifying how many times to sample each document.

    `routes` holds the word count allocated from each pattern to each source. A source's total is
    below its target only when overlapping sources compete for an insufficient supply of words.
    """

    targets: Mapping[Source, float]
    routes: Mapping[tuple[SourceSet, Source], float]
    _docs: DataFrame
    _ticket: Column
    _sized: DataFrame
    _cuts: DataFrame

    def manifest(self) -> DataFrame:
        """Return `id`, `size`, `copies`, `taken` (size * copies) and `sources` per input row.

        `sources` lists the row's sources, each with its `size`, its `target` and the word count
        `routed` to it from all documents with this pattern.
        """
        joined = self._sized.join(F.broadcast(self._cuts), "pattern")
        copies = _copy_count(
            F.col("draw"), F.struct(*self._cuts.columns), F.col("size") > 0
        )
        sampled_words = (copies * F.col("size")).alias("taken")
        return joined.select(
            "id", "size", copies.alias("copies"), sampled_words, "sources"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy and a zero-based `epoch`."""
        docs = self._docs
        cutoff_col = unique_column_name(self._docs, "_cut")
        cutoffs = self._cuts.select(
            F.struct(*self._cuts.drop("sources").columns).alias(cutoff_col)
        )
        joined = docs.join(
            F.broadcast(cutoffs),
            self._ticket["pattern"] == F.col(cutoff_col)["pattern"],
        )
        copies = _copy_count(
            self._ticket["draw"], F.col(cutoff_col), self._ticket["has_words"]
        )
        epochs = F.slice(F.sequence(F.lit(0), copies), 1, copies)
        return joined.withColumn("epoch", F.explode(epochs)).drop(cutoff_col)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    max_patterns: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> SamplingPlan:
    """Allocate `budget` times the corpus word count across sources and sample whole documents.

    `source_col` holds a name or an array of names; null or an empty array maps to the source None.
    `weights` is a source-to-weight mapping, or a callable that builds one from the sources sorted
    by code point with None last. Sources and documents are capped at `max_epochs` epochs, and any
    excess is redistributed by weight. Null texts and texts without words are never sampled. Rows
    with the same id and text count separately but are included or excluded together. The result
    is deterministic for a given seed, regardless of row order or partitioning.

    `max_patterns` bounds all collected and broadcast data; exceeding it raises a ValueError.
    """
    text = text_or_empty(text_col)
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), column(id_col), text), 11)
        / 2.0**53
    )
    pattern = _source_set_key(docs, source_col).alias("pattern")
    sampling_cols = [pattern, draw.alias("draw")]
    doc_sizes = docs.select(
        column(id_col).alias("id"), *sampling_cols, word_count(text).alias("size")
    )
    doc_sizes = store(doc_sizes, "sizes")

    totals = doc_sizes.groupBy("pattern").agg(
        F.sum("size").alias("words"), F.count("*").alias("rows")
    )
    patterns = totals.orderBy("pattern").limit(max_patterns + 1).collect()
    if len(patterns) > max_patterns:
        raise ValueError(
            f"The sources form more than {max_patterns} membership patterns."
        )
    supply = {tuple(json.loads(row.pattern)): row.words for row in patterns}
    source_sizes = Counter()
    for members, n_words in supply.items():
        source_sizes.update(dict.fromkeys(members, n_words))
    if callable(weights):
        weights = weights(
            sorted(source_sizes, key=lambda source: (source is None, source))
        )
    caps = {source: max_epochs * size for source, size in source_sizes.items()}
    targets = allocate_capped_shares(budget * sum(supply.values()), weights, caps)
    routes = solve_min_cost_flow(supply, targets, max_epochs)

    quotas = []
    for members, row in zip(supply, patterns):
        routed = {name: routes.get((members, name), 0.0) for name in members}
        sources = [
            (name, source_sizes[name], targets[name], routed[name]) for name in members
        ]
        full_epochs, remainder = divmod(round(sum(routed.values())), max(row.words, 1))
        bits = math.ceil(math.log2(max(row.rows / FINALISTS, 1))) if remainder else 0
        quotas.append((row.pattern, sources, full_epochs, remainder, bits))
    schema = StructType.fromDDL(_QUOTAS)
    quotas = pa.Table.from_struct_array(
        pa.array(quotas, pa.struct(to_arrow_schema(schema)))
    )
    cutoffs = _compute_sampling_cutoffs(
        doc_sizes, docs.sparkSession.createDataFrame(quotas, schema)
    )
    has_words = text.rlike(WORD_PATTERN).alias("has_words")
    return SamplingPlan(
        targets, routes, docs, F.struct(*sampling_cols, has_words), doc_sizes, cutoffs
    )


def cycling_weights(cycle: Sequence[float]) -> Weights:
    """Return a function that assigns the weights in `cycle` to the sorted sources round-robin."""
    return lambda sources: {
        name: cycle[i % len(cycle)] for i, name in enumerate(sources)
    }


def _source_set_key(docs: DataFrame, source_col: str) -> Column:
    names = column(source_col)
    if not isinstance(docs.select(names).schema[0].dataType, ArrayType):
        names = F.array(names)
    members = F.array_sort(F.array_distinct(names.cast("array<string>")))
    return F.when(F.size(members) > 0, F.to_json(members)).otherwise("[null]")


def _copy_count(draw: Column, cutoff: Column, has_words: Column) -> Column:
    in_partial_epoch = (
        draw < cutoff["cell"] / F.pow(2, cutoff["bits"])
    ) | F.array_contains(cutoff["chosen"], draw)
    return F.when(has_words, cutoff["passes"] + in_partial_epoch.cast("int")).otherwise(
        0
    )


def _compute_sampling_cutoffs(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find where each pattern's cumulative word count, ordered by `draw`, reaches `wanted`.

    The draw range is split into 2 ** `bits` buckets. The sample includes all documents before the
    boundary bucket `cell`, plus those `chosen` within it. Each pass uses a histogram to resolve
    more bits of the boundary bucket's index.
    """

    def bucket_at(depth: int) -> Column:
        return F.floor(F.col("draw") * F.pow(2, F.least("bits", F.lit(depth))))

    def get_candidates(cutoffs: DataFrame, depth: int) -> DataFrame:
        active_cutoffs = cutoffs.where(F.col("wanted") > 0).drop("sources")
        is_candidate = (bucket_at(depth) == F.col("cell")) & (F.col("size") > 0)
        return doc_sizes.join(F.broadcast(active_cutoffs), "pattern").where(
            is_candidate
        )

    cutoffs = store(
        quotas.withColumn("cell", F.lit(0).cast("bigint")).coalesce(1), "cuts"
    )
    depth, max_depth = 0, cutoffs.agg(F.max("bits")).first()[0] or 0
    while depth < max_depth:
        sub_bucket = bucket_at(depth + BITS_PER_PASS).alias("finer")
        by_bucket = get_candidates(cutoffs, depth).groupBy(
            "pattern", "wanted", sub_bucket
        )
        histogram = by_bucket.agg(F.sum("size").alias("size"))
        preceding_words = F.sum("size").over(
            Window.partitionBy("pattern").orderBy("finer")
        ) - F.col("size")
        remaining = histogram.withColumn("left", F.col("wanted") - preceding_words)
        boundary = remaining.where(F.col("left") >= 0).groupBy("pattern")
        boundary = boundary.agg(
            F.max("finer").alias("finer"), F.min("left").alias("left")
        )
        refined = cutoffs.join(boundary, "pattern", "left").withColumns(
            {
                "cell": F.coalesce("finer", "cell"),
                "wanted": F.coalesce("left", "wanted"),
            }
        )
        cutoffs, depth = (
            checkpoint_iteration(cutoffs, refined.drop("finer", "left"), "cuts"),
            depth + BITS_PER_PASS,
        )

    draw_sizes = (
        get_candidates(cutoffs, depth)
        .groupBy("pattern", "draw")
        .agg(F.sum("size").alias("size"))
    )
    candidates = F.sort_array(F.collect_list(F.struct("draw", "size"))).alias("chosen")
    with_candidates = cutoffs.join(
        draw_sizes.groupBy("pattern").agg(candidates), "pattern", "left"
    )
    selected_draws = F.coalesce(
        _select_boundary_draws(F.col("chosen"), F.col("wanted")), F.array()
    )
    return checkpoint_iteration(
        cutoffs, with_candidates.withColumn("chosen", selected_draws), "cuts"
    )


def _select_boundary_draws(candidates: Column, wanted: Column) -> Column:
    """Greedily select candidates that fit within `wanted` words and return their draws.

    The smallest unselected candidate is also included if it brings the total closer to `wanted`.
    """

    def add_if_fits(acc: Column, candidate: Column) -> Column:
        remaining = (acc["gap"] - candidate["size"]).alias("gap")
        updated = F.struct(
            remaining, F.array_append(acc["lots"], candidate).alias("lots")
        )
        return F.when(remaining >= 0, updated).otherwise(acc)

    def finalise_selection(acc: Column) -> Column:
        unselected = F.array_except(candidates, acc["lots"])
        smallest = F.array_min(
            F.transform(unselected, lambda x: F.struct(x["size"], x["draw"]))
        )
        draws = acc["lots"]["draw"]
        reduces_error = smallest["size"] < 2 * acc["gap"]
        return F.when(reduces_error, F.array_append(draws, smallest["draw"])).otherwise(
            draws
        )

    initial = F.struct(wanted.alias("gap"), F.slice(candidates, 1, 0).alias("lots"))
    return F.aggregate(candidates, initial, add_if_fits, finalise_selection)
