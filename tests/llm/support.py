"""Synthetic text, edge-case rows and brute-force reference helpers for the corpus tests."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    *(
        "id",
        "key",
        "node",
        "root",
        "count",
        "label",
        "pattern",
        "size",
        "hash",
        "term",
        "words",
    ),
    *("_key", "_KEY_", "_found", "_record", "_cut", "_slot", "_hot_salt", "a.b c"),
)


def generate_text(
    seed: Hashable, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate reproducible random words. Different seeds produce different texts."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(num_words)
    )


def replace_words(text: str, replacements: dict[int, str]) -> str:
    """Return the text with the words at the given indices replaced."""
    return " ".join(
        replacements.get(index, word) for index, word in enumerate(text.split(" "))
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingle_set(words: Sequence[str], width: int) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        if roots[src] != roots[dst]:
            low, high = sorted((roots[src], roots[dst]))
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def add_colliding_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})


def assert_colliding_columns_preserved(rows: Sequence) -> None:
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE İstanbul ΟΔΟΣ 😀 漢字 x\x1fy \x00 end",
    "12345 !!! ...",
    "x" * 200_000,
    "again " * 3_000,
    generate_text("very long", 200_000),
]

# The edge-case texts, plus a duplicate row, an ID shared by two texts, and null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 9000),
    *[(9100, generate_text("twice", 70))] * 2,
    (9101, generate_text("first", 70)),
    (9101, generate_text("second", 70)),
    (None, generate_text("unnamed", 70)),
    (None, None),
]
