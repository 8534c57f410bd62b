"""Extract rows and fields from stored HTML pages.

Real pages are not well-formed XML, so Spark's XPath functions cannot parse them, and its regular
expressions cannot handle nested tags. Pages are therefore parsed in a Python UDF that returns
only the extracted strings. All downstream processing is native Spark.
"""

from __future__ import annotations

import html
import re
import sys
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tallyhouse.plans.parallelism import ensure_min_partitions

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTML elements that never have content or an end tag.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# List items, table rows and cells need no end tag. Maps a start tag to the open tags it closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# An element is closed implicitly only if it is the innermost open element in its scope.
TABLE_SCOPE = set("table tbody td tfoot th thead tr".split())
LIST_SCOPE = TABLE_SCOPE | set("""
    article aside blockquote details dl fieldset figure footer form header li main menu nav ol
    section ul
    """.split())

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)                                           # comment
           | [!?][^>]*+>?                                               # declaration
           | (script|style)[\s/>].*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)       # content that is no markup
           | (/?[a-z][^\s/>]*+)                                         # tag name
             ((?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>=]++|=)*+)>           # attributes
           | /?[a-z].*                                                  # tag cut off by the end
         )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Truncate to eight digits: that exceeds every code point, and `int` rejects very long strings.
_DECIMAL_ENTITY = re.compile("&#0*([0-9]{1,8})[0-9]*")
_SELF_CLOSING = {"/", " /", '"/', "'/"}


@dataclass(frozen=True)
class Selector:
    """Selects elements by tag and optional CSS class.

    A single class name matches any class token; multiple names must match the whole attribute.
    """

    tag: str
    css_class: str | None = None


@dataclass(frozen=True)
class Field:
    """A value to extract from a row. Each selector in `path` picks the first matching descendant.

    The value is the final element's `attribute` if one is given, otherwise its text content.
    With `trim_pieces`, each text node is trimmed before concatenation.
    """

    path: Sequence[Selector]
    attribute: str | None = None
    trim_pieces: bool = False


def extract_lists(
    pages: DataFrame, container: Selector, row: Selector, fields: Mapping[str, Field]
) -> DataFrame:
    """Parse each page's `html` and replace it with `rows`, an array with one struct per row.

    Rows are matched at any depth within the first element that matches `container`. `rows` is
    null if the HTML or container is missing, and a field is null if its element is missing.
    Malformed markup never raises an error.
    """
    row_schema = StructType([StructField(name, StringType()) for name in fields])

    def parse_rows(content: bytes | None) -> list[tuple] | None:
        page = _ParsedPage((content or b"").decode(errors="replace"))
        container_element = next(page.find(_ParsedPage.ROOT, container), None)
        if container_element is None:
            return None
        rows = page.find(container_element, row)
        return [
            tuple(page.value(element, field) for field in fields.values())
            for element in rows
        ]

    # Without Arrow a worker batches a hundred pages at a time instead of up to ten thousand.
    # Marking the UDF nondeterministic keeps Spark from re-evaluating it for a downstream filter.
    parse_udf = F.udf(
        parse_rows, ArrayType(row_schema), useArrow=False
    ).asNondeterministic()
    # Cast to binary so pages with invalid UTF-8 can still be passed to Python.
    binary_pages = pages.withColumn("html", F.col("html").cast("binary"))
    return (
        ensure_min_partitions(binary_pages)
        .withColumn("rows", parse_udf("html"))
        .drop("html")
    )


def explode_rows(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode `extract_lists` output into `keep_columns`, a 1-based `row_no` and the fields."""
    rows = df.select(*keep_columns, F.posexplode("rows"))
    return rows.select(*keep_columns, (F.col("pos") + 1).alias("row_no"), "col.*")


class _ParsedPage:
    """A page parsed into a flat list of tags, with elements identified by start tag index.

    An end tag closes the innermost open element with that name, along with any open descendants,
    and is ignored if there is none. Unclosed elements extend to the end of the page. A list item,
    table row or cell is also closed implicitly by the next one in the same list or table.
    """

    ROOT = -1

    def __init__(self, content: str) -> None:
        self._has_class = cache(_has_class)
        tokens = _MARKUP.split(content)
        self._text_before = tokens[0::4]
        self._attributes = tokens[3::4]
        self._tags = [name and name.lower() for name in tokens[2::4]]
        # The extra last entry is the end index of ROOT.
        self._ends = [len(self._tags)] * (len(self._tags) + 1)
        open_elements = []
        in_list_scope = []
        in_table_scope = []
        open_count = Counter()

        def close_element(tag: str, index: int) -> None:
            closed_tag = None
            while closed_tag != tag:
                element = open_elements.pop()
                closed_tag = self._tags[element]
                open_count[closed_tag] -= 1
                self._ends[element] = index
                if closed_tag in LIST_SCOPE:
                    in_list_scope.pop()
                if closed_tag in TABLE_SCOPE:
                    in_table_scope.pop()

        for index, tag in enumerate(self._tags):
            if tag in IMPLIED_END_TAGS:
                scope = in_table_scope if tag in TABLE_SCOPE else in_list_scope
                while scope and self._tags[scope[-1]] in IMPLIED_END_TAGS[tag]:
                    close_element(self._tags[scope[-1]], index)
            if (
                not tag
                or tag in VOID_TAGS
                or self._attributes[index][-2:] in _SELF_CLOSING
            ):
                self._ends[index] = index
            elif tag[0] != "/":
                open_elements.append(index)
                open_count[tag] += 1
                if tag in LIST_SCOPE:
                    in_list_scope.append(index)
                if tag in TABLE_SCOPE:
                    in_table_scope.append(index)
            elif open_count[tag[1:]]:
                close_element(tag[1:], index)

    def find(self, parent: int, selector: Selector) -> Iterator[int]:
        tag = selector.tag.lower()
        css_class = selector.css_class
        for element in range(parent + 1, self._ends[parent]):
            if self._tags[element] == tag and self._has_class(
                self._attributes[element], css_class
            ):
                yield element

    def value(self, element: int | None, field: Field) -> str | None:
        for selector in field.path:
            element = next(self.find(element, selector), None)
            if element is None:
                return None
        if field.attribute is not None:
            return _get_attribute(self._attributes[element], field.attribute)
        texts = map(
            _decode_entities, self._text_before[element + 1 : self._ends[element] + 1]
        )
        return "".join(map(str.strip, texts) if field.trim_pieces else texts)


def _has_class(attributes: str, wanted: str | None) -> bool:
    if wanted is None:
        return True
    classes = (_get_attribute(attributes, "class") or "").split()
    return wanted in classes or wanted.split() == classes


def _get_attribute(attributes: str, wanted: str) -> str | None:
    for name, *value in _ATTRIBUTE.findall(attributes):
        if name.lower() == wanted.lower():
            return _decode_entities("".join(value))
    return None


def _decode_entities(text: str) -> str:
    return html.unescape(_DECIMAL_ENTITY.sub(r"&#\1", text)) if "&" in text else text
