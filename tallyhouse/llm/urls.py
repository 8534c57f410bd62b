"""Judging URLs by rules, and where no rule fits by trust and distrust spread over the host graph.

Trust is a personalised PageRank from trusted hosts along the links (Gyongyi et al., 2004).
Distrust runs from blocked hosts against the links, to the hosts that point at them (Krishnan and
Raj, 2006).
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import column, text_or_empty
from tallyhouse.llm.staging import annotate, store
from tallyhouse.operators.joins import HotKeys, lookup_join, with_group_stats
from tallyhouse.plans.scratch import release

ALLOW, BLOCK = "allow", "block"

# Words that make a host a blocked seed when they stand between the dots and hyphens of its name.
SPAM_WORDS = ("bets", "betting", "casino", "pills", "porn", "viagra", "xxx")

# Shorter articles, such as error messages, can be equal on unrelated hosts.
MIN_ARTICLE_CHARS = 500

# An edge gives one arc for trust and one for distrust. This many fit in the memory of one task.
ARCS_PER_TASK = 500_000

_NODE = ["trusting", "host"]

_LINKED_HOST = (
    r"""(?i)<a\s[^<>]*?\bhref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)
_ARTICLE_TAG = r"(?i)<(?=/?article[\s/>])"


class Rule(NamedTuple):
    """A verdict for a lower-case host and its subdomains, on paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """What follows the first `://` up to a `/`, `?` or `#`, with A to Z lower-cased."""
    return _ascii_lower(F.regexp_extract(url, r"://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """What follows the host up to a `?` or `#`."""
    return F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)


def host_edges(
    pages: DataFrame,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """The distinct pairs of a `source` host that vouches for another host, the `target`.

    It does so by linking to it, or by republishing any `<article>` whose page with the smallest id
    is on the target. Pages without a host or without HTML add nothing.
    """
    html = text_or_empty(html_col)
    seen = pages.select(
        column(id_col).alias("id"),
        extract_host(text_or_empty(url_col)).alias("source"),
        F.array_distinct(F.regexp_extract_all(html, F.lit(_LINKED_HOST), 1)).alias(
            "linked"
        ),
        _article_hashes(html).alias("articles"),
    )
    seen = store(seen.where(F.col("source") != ""), "page-links")
    links = seen.select("source", F.explode("linked").alias("target"))
    first_page = F.min(F.struct(F.col("id").isNull(), "id", "source"))
    articles = seen.select("id", "source", F.explode("articles").alias("article"))
    copies = with_group_stats(
        articles, ["article"], {"target": first_page["source"]}, ["id"]
    )
    edges = links.union(copies.select("source", "target"))
    edges = edges.withColumn("target", _ascii_lower(F.col("target")))
    edges = store(
        edges.where(F.col("source") != F.col("target")).distinct(), "host-edges"
    )
    release(seen)
    return edges


def propagate_trust_scores(
    edges: DataFrame,
    seeds: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """The `trust` and `distrust` of each `host` that the seeds reach.

    `seeds` has those three columns, and `edges` has distinct `source` and `target`. Both scores
    solve `score = (1 - damping) * seed + damping * what the neighbours pass on`, where a host
    splits its score evenly and one without neighbours passes on nothing. In each pass every host
    sends all that has newly arrived, until all scores together lack at most `tolerance`.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "Propagation ends only with a damping below 1 and a positive tolerance."
        )
    arcs = edges.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (trusting, host, receiver)"
    ).dropna()
    arcs = with_group_stats(
        arcs, _NODE, {"share": damping / F.count("*")}, ["receiver"]
    )
    arcs = store(arcs, "arcs")

    planted = seeds.selectExpr(
        "host", "stack(2, true, trust, false, distrust) AS (trusting, seed)"
    )
    start = (1 - damping) * F.col("seed")
    planted = planted.where(start > 0).groupBy(*_NODE).agg(F.sum(start).alias("score"))
    planted = store(planted, "seeds")

    def unsettled(unsent: float) -> bool:
        """Amounts shrink by `damping` with each pass, which bounds what they can still add."""
        return unsent * damping / (1 - damping) > tolerance

    settle = (
        _propagate_in_memory if arcs.count() <= ARCS_PER_TASK else _propagate_with_joins
    )
    scores = settle(arcs, planted, unsettled)

    def total(trusting: bool) -> Column:
        return F.sum(
            F.when(F.col("trusting") == trusting, F.col("score")).otherwise(0.0)
        )

    by_host = scores.groupBy("host").agg(
        total(True).alias("trust"), total(False).alias("distrust")
    )
    by_host = store(by_host, "host-scores")
    release(arcs, planted, scores)
    return by_host


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    edges: DataFrame,
    *,
    spam_words: Sequence[str] = SPAM_WORDS,
    min_distrust: float = 0.02,
    distrust_ratio: float = 2.0,
    damping: float = 0.85,
    tolerance: float = 2e-5,
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and the host's `trust` and `distrust` to every row.

    The longest fitting rule decides, and of two equally long ones a block. Otherwise `rule` is
    null, and the host is blocked if its distrust reaches both `min_distrust` and `distrust_ratio`
    times its trust. A host seeds trust and distrust with the shares of its pages that rules allow
    and block; one whose name has a spam word seeds full distrust instead. `tolerance` bounds the
    error of all scores together, so keep it far below `min_distrust`.

    A null URL or one without `://` has an empty host and path, scores 0 and is allowed. Repeated
    rows stay, and each counts towards the shares.
    """
    url = text_or_empty(url_col)
    parsed = pages.withColumns({"host": extract_host(url), "path": extract_path(url)})
    fitting = _match_longest_rule(rules, F.col("host"), F.col("path"))

    spam = F.arrays_overlap(
        F.split("host", "[.-]"), F.lit(list(spam_words)).cast("array<string>")
    )
    shares = {
        name: F.count_if(F.col("verdict") == name) / F.count("*")
        for name in (ALLOW, BLOCK)
    }
    ruled = parsed.where(F.col("host") != "").select(
        "host", fitting["verdict"].alias("verdict")
    )
    seeds = ruled.groupBy("host").agg(
        F.when(spam, 0.0).otherwise(shares[ALLOW]).alias("trust"),
        F.when(spam, 1.0).otherwise(shares[BLOCK]).alias("distrust"),
    )
    scores = propagate_trust_scores(edges, seeds, damping=damping, tolerance=tolerance)

    scored = annotate(parsed, F.col("host"), scores.withColumnRenamed("host", "key"))
    trust, distrust = (
        F.coalesce(scored.found[name], F.lit(0.0)) for name in ("trust", "distrust")
    )
    distrusted = distrust >= F.greatest(F.lit(min_distrust), distrust_ratio * trust)
    verdict = F.coalesce(fitting["verdict"], F.when(distrusted, BLOCK).otherwise(ALLOW))
    return scored.with_columns(
        {
            "rule": fitting["rule"],
            "verdict": verdict,
            "trust": trust,
            "distrust": distrust,
        }
    )


def _article_hashes(html: Column) -> Column:
    """The distinct hashes of all articles that are long enough, nested and unclosed ones too."""

    def article(hashed: Column, chars: Column) -> Column:
        return F.struct(hashed.alias("hash"), chars.alias("chars"))

    def state(unclosed: Column, hashes: Column) -> Column:
        return F.struct(unclosed.alias("unclosed"), hashes.alias("hashes"))

    def hashes_with(seen: Column, ended: Column) -> Column:
        long_enough = F.filter(ended, lambda one: one["chars"] >= MIN_ARTICLE_CHARS)
        return F.concat(seen["hashes"], long_enough["hash"])

    def read(seen: Column, piece: Column) -> Column:
        """Take in a tag and what follows it. The innermost unclosed article comes first."""
        unclosed = seen["unclosed"]
        text = F.substr(piece, F.lit(len("article") + 1))

        def resume(outer: Column, place: Column) -> Column:
            hashed = F.xxhash64(outer["hash"], unclosed[0]["hash"], text)
            chars = outer["chars"] + unclosed[0]["chars"] + F.length(text)
            return F.when(place == 0, article(hashed, chars)).otherwise(outer)

        entered = F.concat(F.array(article(F.xxhash64(text), F.length(text))), unclosed)
        left = F.transform(F.slice(unclosed, 2, F.size(unclosed)), resume)
        closed = state(left, hashes_with(seen, F.slice(unclosed, 1, 1)))
        return F.when(piece.startswith("/"), closed).otherwise(
            state(entered, seen["hashes"])
        )

    pieces = F.filter(F.split(html, _ARTICLE_TAG), lambda _, place: place > 0)
    no_articles = F.array().cast("array<struct<hash: bigint, chars: int>>")
    start = state(no_articles, no_articles["hash"])
    hashes = F.aggregate(
        pieces, start, read, lambda seen: hashes_with(seen, seen["unclosed"])
    )
    return F.array_distinct(hashes)


def _propagate_with_joins(
    arcs: DataFrame, planted: DataFrame, unsettled: Callable[[float], bool]
) -> DataFrame:
    """Spread the planted scores over a graph of any size, with one join for each pass."""
    hubs = HotKeys(arcs, _NODE)
    scores = store(planted.withColumn("unsent", F.col("score")), "scores")
    while unsettled(scores.agg(F.sum("unsent")).first()[0] or 0.0):
        senders = scores.where(F.col("unsent") > 0).drop("score")
        amount = F.col("unsent") * F.col("share")
        sent = lookup_join(arcs, senders, _NODE, hot=hubs).withColumn(
            "host", F.col("receiver")
        )
        received = sent.select(*_NODE, amount.alias("score"), amount.alias("unsent"))
        held = scores.withColumn("unsent", F.lit(0.0))
        totals = [F.sum(name).alias(name) for name in ("score", "unsent")]
        earlier = scores
        scores = store(
            held.unionByName(received).groupBy(*_NODE).agg(*totals), "scores"
        )
        release(earlier)
    return scores


def _propagate_in_memory(
    arcs: DataFrame, planted: DataFrame, unsettled: Callable[[float], bool]
) -> DataFrame:
    """The same passes in memory, which spares a small graph dozens of jobs.

    A host's planted and received `score` come back in separate rows.
    """

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (held := list(batches)):
            return
        graph = pa.Table.from_batches(held)
        ends = pa.concat_arrays(
            graph["host"].chunks + graph["receiver"].chunks
        ).dictionary_encode()
        sender, receiver = (
            2 * ends.indices.to_numpy().reshape(2, -1) + graph["trusting"].to_numpy()
        )
        share = graph["share"].to_numpy()
        unsent, score = np.zeros((2, 2 * len(ends.dictionary)))
        unsent[sender] = graph["score"].fill_null(0.0).to_numpy()
        while unsettled(unsent.sum()):
            unsent = np.bincount(receiver, unsent[sender] * share, len(unsent))
            score += unsent
        reached = np.flatnonzero(score)
        hosts = ends.dictionary.take(reached // 2)
        yield pa.record_batch(
            [reached % 2 == 1, hosts, score[reached]], [*_NODE, "score"]
        )

    seeded = lookup_join(arcs, planted, _NODE, "left")
    received = seeded.repartition(1).mapInArrow(
        receive, seeded.select(*_NODE, "score").schema
    )
    return store(planted.unionByName(received), "scores")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """A struct of the deciding `rule` and its `verdict`, or null."""
    decided = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda one: (-len(one.host + one.path), one.verdict != BLOCK)
    ):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )
        outcome = F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias(
            "verdict"
        )
        decided = decided.when(fits, F.struct(*outcome))
    return decided
