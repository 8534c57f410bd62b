"""Detect benchmark contamination using size-partitioned MinHash containment search.

An item's sketch is its k smallest shingle hashes. These are a random sample of its shingles, so the
fraction found in a document estimates containment regardless of document length.

Items are partitioned by size, following Zhu et al., "LSH Ensemble" (2016). Each partition uses the
smallest k and the most required hits that keep the false negative rate within a configured limit.
Its largest sketch hash is an upper bound: a document's sketch keeps only hashes within the bounds
of partitions whose items it is long enough to contain. Candidates are verified on exact shingles.

Only native DataFrame functions are used; no Python runs on the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import (
    column,
    evaluate_once,
    shingle_starts,
    shingles,
    terms,
    text_digest,
    text_or_empty,
)
from tallyhouse.llm.staging import annotate, apply_bloom_filter, store
from tallyhouse.operators.joins import lookup_join, with_group_stats
from tallyhouse.plans.scratch import release

# A shingle shared by more items than this, such as a question template, would make them all
# candidates for every document containing it, so it is sampled last. The resulting sketch is no
# longer a random sample, so its size must exceed the number of shingles that a leak may be missing.
TEMPLATE_ITEMS = 16

# Partition p contains the items with 2 ** p to 2 ** (p + 1) - 1 distinct shingles.
_PARTITIONS = 31
_ROUNDING = 1e-9
_LOWEST_HASH = -(2**63)


@dataclass(frozen=True)
class ContainmentRule:
    """A document leaks an item if it contains at least `threshold` of the item's distinct shingles.

    Shingles are `shingle_words` consecutive terms, ignoring case and punctuation. The false
    negative rate is at most `miss_rate` for a leak exactly at the threshold, and zero for a fully
    contained item. Items with fewer than `shingle_words` terms never match.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "The threshold, shingle length or miss rate is out of range."
            )

    def sketch_shape(self, partition: int) -> tuple[int, int]:
        """Return a partition's sketch size and required hits. Larger items require more hits."""
        min_size = 2**partition
        max_size = 2 ** (partition + 1) - 1
        hits = min(
            max(partition - 2, 1), math.ceil(self.threshold * min_size - _ROUNDING)
        )
        lossless_k = math.floor((1 - self.threshold) * max_size + _ROUNDING) + hits

        def miss_probability(k: int) -> float:
            p_hit, p_miss = self.threshold, 1 - self.threshold
            return sum(
                math.comb(k, n) * p_hit**n * p_miss ** (k - n) for n in range(hits)
            )

        valid_sizes = (
            k for k in range(hits, lossless_k) if miss_probability(k) <= self.miss_rate
        )
        return next(valid_sizes, lossless_k), hits


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Return one row per document row and leaked benchmark item.

    Each row has both ids, `shared_shingles`, `item_shingles` and their ratio, `containment`. Null
    and empty texts never match on either side. Null ids are preserved. Duplicate documents are
    reported once per row, while duplicate items are reported only once.
    """
    leaks = _find_leaks_by_text(docs, benchmark, rule, text_col, item_text_col)
    doc_keys = docs.select(
        column(id_col).alias("id"), text_digest(text_or_empty(text_col)).alias("key")
    )
    items = benchmark.select(
        column(item_id_col).alias("item_id"),
        text_digest(column(item_text_col)).alias("item"),
    )
    leaks_with_ids = lookup_join(
        lookup_join(doc_keys, leaks, ["key"]), items.distinct(), ["item"]
    )
    return leaks_with_ids.select(
        F.col("id").alias(id_col),
        F.col("item_id").alias(item_id_col),
        "shared_shingles",
        "item_shingles",
        (F.col("shared_shingles") / F.col("item_shingles")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    *,
    text_col: str = "text",
    item_text_col: str = "text",
) -> DataFrame:
    """Drop the documents that `find_leaks` would report, leaving all other rows unchanged."""
    leaks = _find_leaks_by_text(docs, benchmark, rule, text_col, item_text_col)
    annotated = annotate(
        docs, text_digest(text_or_empty(text_col)), leaks.select("key").distinct()
    )
    return annotated.where(annotated.found.isNull())


def _find_leaks_by_text(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule,
    text_col: str,
    item_text_col: str,
) -> DataFrame:
    """Return the distinct verified pairs of document digest (`key`) and item digest (`item`)."""
    texts = docs.select(text_or_empty(text_col).alias("text"))
    texts = texts.withColumn("key", text_digest(F.col("text")))
    items = benchmark.select(column(item_text_col).alias("text")).distinct()
    items = items.select(
        text_digest(F.col("text")).alias("item"),
        F.array_distinct(shingles(F.col("text"), rule.shingle_words)).alias("shingles"),
    )
    items = store(items, "items")
    sketches = store(_build_sketches(items, rule), "sketches")
    candidates = _find_candidate_pairs(texts, sketches, rule)
    leaks = _verified(texts, items, candidates, rule)
    release(items, sketches, candidates)
    return leaks


def _shingle_hash(words: Column, start: Column | int, rule: ContainmentRule) -> Column:
    return F.xxhash64(
        *[F.get(words, start + offset) for offset in range(rule.shingle_words)]
    )


def _build_sketches(items: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return one row per item and sketch `hash`, with its `partition` and `required_hits`."""
    size = F.col("size")
    hashed = items.select(
        "item", F.size("shingles").alias("size"), F.explode("shingles")
    )
    hashed = hashed.select(
        "item", size, _shingle_hash(F.split("col", " "), 0, rule).alias("hash")
    )
    template_agg = {"templated": F.count("*") > TEMPLATE_ITEMS}
    ranked = with_group_stats(hashed, ["hash"], template_agg, ["item"]).groupBy(
        "item", "size"
    )
    ranked = ranked.agg(
        F.sort_array(F.collect_list(F.struct("templated", "hash"))).alias("order")
    )

    partition = F.length(F.bin(size)) - 1
    shapes = zip(*map(rule.sketch_shape, range(_PARTITIONS)))
    sampled_k, hits = (
        F.get(F.lit(list(by_partition)), partition) for by_partition in shapes
    )
    lossless_k = F.floor((1 - rule.threshold) * size + _ROUNDING).cast("int") + hits
    sketch_size = F.when(F.array_max("order.templated"), lossless_k).otherwise(
        sampled_k
    )
    return ranked.select(
        "item",
        partition.alias("partition"),
        hits.alias("required_hits"),
        F.explode(F.slice("order.hash", 1, sketch_size)).alias("hash"),
    )


def _find_candidate_pairs(
    texts: DataFrame, sketches: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return (`key`, `item`) pairs with enough hits. Only hashes that may match are shuffled."""
    max_hashes = dict(sketches.groupBy("partition").agg(F.max("hash")).collect())
    max_item_size = (
        F.size("words") - rule.shingle_words + 1
    ) / rule.threshold + _ROUNDING
    bounds = [
        F.when(max_item_size >= 2**p, max_hash)
        for p, max_hash in sorted(max_hashes.items())
    ]
    # With a nullable bound, Spark would push a null check down to the scan and re-tokenize each
    # text for every size partition.
    upper_bound = F.coalesce(
        F.array_max(F.array(*bounds).cast("array<bigint>")), F.lit(_LOWEST_HASH)
    )

    tokenized = texts.select("key", terms(F.col("text")).alias("words")).withColumn(
        "ceiling", upper_bound
    )
    starts = shingle_starts(F.col("words"), rule.shingle_words)
    exploded = tokenized.withColumn("start", F.explode(starts))
    hashed = exploded.withColumn(
        "hash", _shingle_hash(F.col("words"), F.col("start"), rule)
    )
    doc_sketches = hashed.where(F.col("hash") <= F.col("ceiling")).select("key", "hash")
    probes = store(
        apply_bloom_filter(doc_sketches, sketches, "hash").distinct(), "probes"
    )

    hits = (
        lookup_join(probes, sketches, ["hash"])
        .groupBy("key", "item", "required_hits")
        .count()
    )
    candidates = hits.where(F.col("count") >= F.col("required_hits")).select(
        "key", "item"
    )
    candidates = store(candidates, "candidates")
    release(probes)
    return candidates


def _verified(
    texts: DataFrame, items: DataFrame, candidates: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Filter candidate pairs by exact containment, shingling each distinct candidate text once."""
    candidate_docs = lookup_join(
        apply_bloom_filter(texts, candidates, "key"), candidates, ["key"], "left_semi"
    )
    items_by_doc = lookup_join(candidates, items, ["item"]).groupBy("key")
    items_by_doc = items_by_doc.agg(
        F.collect_list(F.struct("item", "shingles")).alias("items")
    )

    def count_overlap(shared: Column) -> Column:
        return F.transform(
            "items",
            lambda item: F.struct(
                item["item"],
                F.size(F.array_intersect(shared, item["shingles"])).alias(
                    "shared_shingles"
                ),
                F.size(item["shingles"]).alias("item_shingles"),
            ),
        )

    doc_shingles = shingles(F.col("text"), rule.shingle_words)
    shared = F.array_intersect(doc_shingles, F.flatten("items.shingles"))
    pairs = (
        candidate_docs.distinct()
        .join(items_by_doc, "key")
        .select("key", F.inline(evaluate_once(shared, count_overlap)))
    )
    is_contained = F.col("shared_shingles") / F.col("item_shingles") >= rule.threshold
    return store(pairs.where(is_contained), "leaks")
