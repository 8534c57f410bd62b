"""Locating e-mail addresses, IP addresses, card numbers and phone numbers with native functions."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import evaluate_once, exclusive_scan


class IdentifierType(NamedTuple):
    """A pattern, a check that its matches must pass, and the spelling that equal ones share."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _has_valid_octets(match: Column) -> Column:
    return ~match.rlike("[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]")


def _is_card(match: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def worth(digit: Column, place: Column) -> Column:
            doubled = F.translate(digit, "0123456789", "0246813579")
            return F.when(place % 2 == 1, doubled).otherwise(digit).cast("int")

        values = F.transform(F.split(F.reverse(digits), ""), worth)
        checks_out = (
            F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0
        )
        return F.length(digits).between(12, 19) & checks_out

    return evaluate_once(_extract_digits(match), passes_luhn)


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


# Look-behinds and possessive quantifiers change no match. They keep Java's matcher from taking
# quadratic time, or overflowing its stack, on a very long run of letters or digits.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        F.lower,
    ),
    IdentifierType(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets, F.lower
    ),
    IdentifierType("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, _extract_digits),
    IdentifierType("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, _extract_digits),
)


def find_matches_with_offsets(text: Column, pattern: str) -> Column:
    """The leftmost matches that do not overlap: each `value` with its `start` in code points."""

    def placed(value: Column, end: Column) -> Column:
        return F.struct((end - F.length(value)).alias("start"), value.alias("value"))

    def locate(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        steps = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = evaluate_once(
            steps, lambda own: F.zip_with(exclusive_scan(own, _add), own, _add)
        )
        return F.zip_with(
            values, F.when(F.size(values) > 0, ends).otherwise(F.array()), placed
        )

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate)


def find_identifier_spans(text: Column) -> Column:
    """The `start`, `end`, `kind` and canonical `value` of each identifier in a non-null text.

    Each kind is matched on its own, so spans of two kinds may overlap. A match that fails its check
    is dropped and not tried again. Spans are sorted by start and then in the order of `KINDS`.
    """

    def spans_of(rank: int, kind: IdentifierType) -> Column:
        def span(match: Column) -> Column:
            return F.struct(
                match["start"],
                F.lit(rank).alias("rank"),
                (match["start"] + F.length(match["value"])).alias("end"),
                F.lit(kind.name).alias("kind"),
                kind.canonical(match["value"]).alias("value"),
            )

        matches = find_matches_with_offsets(text, kind.pattern)
        return F.transform(
            F.filter(matches, lambda match: kind.is_valid(match["value"])), span
        )

    found = F.sort_array(
        F.concat(*[spans_of(rank, kind) for rank, kind in enumerate(IDENTIFIER_TYPES)])
    )
    spans = F.transform(found, lambda span: span.dropFields("rank"))
    return F.when(text.rlike("[0-9@]"), spans).otherwise(F.array())


def _add(first: Column, second: Column) -> Column:
    return first + second
