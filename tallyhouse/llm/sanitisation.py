"""Detect and redact personal data, along with the terms that disclose it.

Pattern-matched identifiers are the protected entities. Following Sanchez and Batet,
"C-sanitized" (2016), a term's disclosure risk for an entity is their corpus-wide pointwise mutual
information (PMI) divided by the entity's information content. A risk of 1 means the term never
occurs without the entity, so it is as identifying as the identifier itself.

Only built-in DataFrame functions are used; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import (
    TERM_PATTERN,
    column,
    evaluate_once,
    exclusive_scan,
    terms,
    text_digest,
    text_or_empty,
)
from tallyhouse.llm.identifiers import find_identifier_spans, find_matches_with_offsets
from tallyhouse.llm.staging import (
    AnnotatedDocuments,
    annotate,
    apply_bloom_filter,
    store,
)
from tallyhouse.operators.joins import lookup_join, with_group_stats
from tallyhouse.plans.scratch import release

# Span kinds for sensitive terms, which are either removed or generalised to a category.
REMOVED_TERM_KIND = "term"
NAME, NUMBER, WORD = "name", "number", "word"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds that determine which terms are sensitive.

    A term is generalised when its disclosure risk reaches `generalise_at`, and removed when it
    reaches `remove_at`. It must co-occur with the entity in at least `min_texts` distinct texts,
    since a word seen only once has maximum risk for every entity in its text. The probability of
    co-occurring that often by chance must also be below 1 / corpus size.

    Near-duplicates are weak evidence too, so text counts are discounted by similarity. A term is
    sanitised in all documents if its effective sample size reaches `min_independent_texts`, and
    otherwise only in documents that contain an identifier.

    `protected_terms` lists additional entities, such as surnames, to remove from all documents.
    """

    generalise_at: float = 0.95
    remove_at: float = 0.99
    min_texts: int = 2
    min_independent_texts: float = 2.0
    protected_terms: Sequence[str] = ()


def find_personal_data(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    text_col: str = "text",
) -> DataFrame:
    """Add a `spans` column with the `kind`, `start` and `end` of each match, sorted by start.

    Offsets are in code points, and the end is exclusive. Identifiers have kind email, ip, card or
    phone. Sensitive terms have kind term if they are to be removed, otherwise name, number or word;
    terms that overlap an identifier are omitted. Null and empty texts have no spans. Frequencies
    are computed over all rows, including duplicates, and ids are ignored.
    """
    annotated = _annotate_sensitive_terms(docs, policy, text_col)
    return annotated.with_columns(
        {"spans": _build_spans(text_or_empty(text_col), annotated.found["hits"])}
    )


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    text_col: str = "text",
) -> DataFrame:
    """Replace each `find_personal_data` span with a placeholder such as `[EMAIL]` or `[NAME]`.

    Removed terms get no placeholder, and overlapping spans share one. All rows and columns are
    preserved, and null texts stay null.
    """
    annotated = _annotate_sensitive_terms(docs, policy, text_col)
    text = column(text_col)
    spans = _build_spans(text_or_empty(text_col), annotated.found["hits"])
    return annotated.with_columns(
        {text_col: evaluate_once(spans, lambda matches: _redact_spans(text, matches))}
    )


def revealing_terms(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    text_col: str = "text",
) -> DataFrame:
    """Return each sensitive `term`, its maximum `disclosure` and whether it applies `everywhere`."""
    texts = docs.select(text_or_empty(text_col).alias("text"))
    protected_terms = F.lit([term.lower() for term in policy.protected_terms]).cast(
        "array<string>"
    )
    cooccurrences = _count_cooccurrences(texts, policy, protected_terms)

    # Count terms across all documents, pre-filtering so that only co-occurring terms are shuffled.
    occurrences = texts.select(
        F.explode(F.array_distinct(terms(F.col("text")))).alias("term")
    )
    by_term = apply_bloom_filter(occurrences, cooccurrences, "term").groupBy("term")
    frequencies = store(by_term.agg(F.count("*").alias("term_rows")), "term-counts")

    corpus_rows = F.lit(docs.count())
    information_content = F.log(corpus_rows / F.col("entity_rows"))
    pmi = information_content + F.log(F.col("rows") / F.col("term_rows"))
    is_significant = F.col("texts") * pmi >= F.log(corpus_rows)
    significant_pairs = lookup_join(cooccurrences, frequencies, ["term"]).where(
        is_significant
    )
    scores = significant_pairs.select(
        "term",
        F.try_divide(pmi, information_content).alias("disclosure"),
        (F.col("independent_texts") >= policy.min_independent_texts).alias(
            "everywhere"
        ),
    )
    protected_scores = docs.sparkSession.range(1).select(
        F.explode(protected_terms), F.lit(1.0), F.lit(True)
    )
    risks_by_term = (
        scores.where(F.col("disclosure") >= policy.generalise_at)
        .union(protected_scores)
        .groupBy("term")
    )
    aggregates = F.max("disclosure").alias("disclosure"), F.bool_or("everywhere").alias(
        "everywhere"
    )
    sensitive_terms = store(risks_by_term.agg(*aggregates), "revealing-terms")
    release(cooccurrences, frequencies)
    return sensitive_terms


def _count_cooccurrences(
    texts: DataFrame, policy: DisclosurePolicy, protected_terms: Column
) -> DataFrame:
    """Count term-entity co-occurrences as `texts`, `rows` and `independent_texts`, with `entity_rows`."""
    text = F.col("text")
    entities = find_identifier_spans(text)["value"]
    if policy.protected_terms:
        entities = F.concat(entities, F.array_intersect(terms(text), protected_terms))
    # Explode a single-element array so the optimiser does not recompute the spans for the filter.
    extracted = texts.select(
        "text", F.explode(F.array(F.array_distinct(entities))).alias("entities")
    )
    entity_docs = (
        extracted.where(F.size("entities") > 0).groupBy("text", "entities").count()
    )
    entity_docs = entity_docs.select(
        F.xxhash64(text).alias("holder"),
        F.col("count").alias("copies"),
        "entities",
        F.array_distinct(terms(text)).alias("terms"),
    )
    entity_docs = store(entity_docs, "holders")

    # Entities that occur in exactly the same texts, as in a copied address list, share a group key
    # (`circle`). Terms are paired with groups, so such a list costs no more than a single entity.
    mentions = entity_docs.select(
        "holder", "copies", F.explode("entities").alias("entity")
    )
    entity_stats = {
        "circle": F.bit_xor("holder"),
        "entity_texts": F.count("*"),
        "entity_rows": F.sum("copies"),
    }
    entity_groups = with_group_stats(mentions, ["entity"], entity_stats, ["holder"])
    entity_groups = entity_groups.where(
        F.col("entity_texts") >= policy.min_texts
    ).select("holder", *entity_stats)
    pairs = entity_docs.join(entity_groups.distinct(), "holder").withColumn(
        "term", F.explode("terms")
    )
    pairs = pairs.groupBy(*entity_stats, "term")
    pairs = store(
        pairs.agg(F.count("*").alias("texts"), F.sum("copies").alias("rows")), "pairs"
    )

    # `likeness` is the fraction of a text's terms shared with another text in its entity group. It
    # discounts the text count, like the design effect in cluster sampling.
    other_text_count = F.col("texts") - 1.0
    similarity = F.try_divide(
        F.sum(F.col("texts") * other_text_count),
        F.sum("texts") * (F.max("entity_texts") - 1.0),
    )
    group_similarity = pairs.groupBy("circle").agg(
        F.coalesce(similarity, F.lit(1.0)).alias("likeness")
    )
    frequent_pairs = lookup_join(
        pairs.where(F.col("texts") >= policy.min_texts), group_similarity, ["circle"]
    )
    effective_count = (
        F.col("texts") / (1 + other_text_count * F.col("likeness"))
    ).alias("independent_texts")
    cooccurrences = frequent_pairs.select(
        "term", "texts", "rows", "entity_rows", effective_count
    )
    cooccurrences = store(cooccurrences, "cooccurrences")
    release(entity_docs, pairs)
    return cooccurrences


def _annotate_sensitive_terms(
    docs: DataFrame, policy: DisclosurePolicy, text_col: str
) -> AnnotatedDocuments:
    """Annotate each document with `hits`, the token positions of its sensitive terms."""
    sensitive_terms = revealing_terms(docs, policy, text_col)
    text = text_or_empty(text_col)
    keyed_texts = docs.select(text_digest(text).alias("key"), text.alias("text"))
    term_positions = keyed_texts.select(
        "key", F.posexplode(terms(F.col("text"))).alias("position", "term")
    )
    candidates = store(
        apply_bloom_filter(term_positions, sensitive_terms, "term").distinct(),
        "suspect-terms",
    )
    should_remove = (F.col("disclosure") >= policy.remove_at).alias("removed")
    by_text = lookup_join(candidates, sensitive_terms, ["term"]).groupBy("key")
    hits = F.collect_list(F.struct("position", should_remove, "everywhere")).alias(
        "hits"
    )
    hits = store(by_text.agg(hits), "term-hits")
    release(sensitive_terms, candidates)
    return annotate(docs, text_digest(text), hits)


def _build_spans(text: Column, hits: Column) -> Column:
    def make_term_span(word: Column, hit: Column) -> Column:
        kind = (
            F.when(hit["removed"], REMOVED_TERM_KIND)
            .when(word["value"].rlike(r"\p{N}"), NUMBER)
            .when(word["value"].rlike(r"^\p{Lu}"), NAME)
            .otherwise(WORD)
        )
        return _make_span(
            word["start"], F.lit(None), word["start"] + F.length(word["value"]), kind
        )

    def merge_spans(identifiers: Column, applicable_hits: Column) -> Column:
        term_spans = evaluate_once(
            find_matches_with_offsets(text, TERM_PATTERN),
            lambda words: F.transform(
                applicable_hits, lambda hit: make_term_span(words[hit["position"]], hit)
            ),
        )
        merged = evaluate_once(
            F.sort_array(F.concat(identifiers, term_spans)), _drop_covered_terms
        )
        return F.when(F.size(applicable_hits) > 0, merged).otherwise(identifiers)

    def add_term_spans(identifiers: Column) -> Column:
        applicable_hits = F.filter(
            hits, lambda hit: hit["everywhere"] | (F.size(identifiers) > 0)
        )
        return evaluate_once(
            applicable_hits, lambda term_hits: merge_spans(identifiers, term_hits)
        )

    identifier_spans = F.transform(
        find_identifier_spans(text),
        lambda span, rank: _make_span(span["start"], rank, span["end"], span["kind"]),
    )
    spans = evaluate_once(identifier_spans, add_term_spans)
    return F.transform(
        spans, lambda span: F.struct(span["kind"], span["start"], span["end"])
    )


def _make_span(start: Column, rank: Column, end: Column, kind: Column) -> Column:
    """Build a span struct that sorts by start. `rank` orders identifiers and is null for terms."""
    fields = {"start": start, "rank": rank.cast("int"), "end": end, "kind": kind}
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _drop_covered_terms(spans: Column) -> Column:
    def filter_spans(max_prior_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            next_start = F.coalesce(F.get(spans, index + 1)["start"], span["end"])
            is_disjoint = (span["start"] >= max_prior_ends[index]) & (
                span["end"] <= next_start
            )
            return span["rank"].isNotNull() | is_disjoint

        return F.filter(spans, should_keep)

    return evaluate_once(exclusive_scan(spans["end"], _greatest), filter_spans)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Redact spans by slicing a character array, since `substring` always scans from offset 0."""

    def redact(characters: Column, max_prior_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.concat_ws("", F.slice(characters, start + 1, end - start))

        def render_segment(span: Column, prior_end: Column) -> Column:
            placeholder = F.when(
                span["kind"] != REMOVED_TERM_KIND,
                F.format_string("[%s]", F.upper(span["kind"])),
            )
            return F.when(
                span["start"] >= prior_end,
                F.concat_ws("", slice_text(prior_end, span["start"]), placeholder),
            )

        suffix = slice_text(F.array_max(spans["end"]), F.size(characters))
        return F.concat_ws(
            "", F.zip_with(spans, max_prior_ends, render_segment), suffix
        )

    max_prior_ends = exclusive_scan(spans["end"], _greatest)
    redacted = evaluate_once(
        F.split(text, ""), lambda characters: redact(characters, max_prior_ends)
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _greatest(first: Column, second: Column) -> Column:
    return F.greatest(first, second)
