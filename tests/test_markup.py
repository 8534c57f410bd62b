"""Tests for HTML extraction from malformed markup. All pages are synthetic."""

from __future__ import annotations

import random
from html.parser import HTMLParser
from xml.etree import ElementTree

import pytest

from tallyhouse.operators.markup import VOID_TAGS, Field, Selector, extract_lists
from tallyhouse.plans.inspection import summarize_plan

LINK_FIELDS = {
    "text": Field([Selector("a")]),
    "href": Field([Selector("a")], attribute="href"),
}


@pytest.fixture
def extract(table):
    def extract_rows(
        pages, container=Selector("nav"), fields=LINK_FIELDS, row=Selector("li")
    ):
        pages_df = table("page int, html string", list(enumerate(pages)))
        parsed_pages = sorted(extract_lists(pages_df, container, row, fields).collect())
        return [
            page.rows and [tuple(row) for row in page.rows] for page in parsed_pages
        ]

    return extract_rows


def test_extracts_rows_from_edge_case_pages(extract):
    oversized_entity = "&#" + "1" * 5000 + ";"
    cases = {
        None: None,
        "no markup < at all": None,
        "<nav></nav>": [],
        "<NAV><LI><A HREF=/x> A &amp; <b>B</b></A></LI></NAV>": [(" A & B", "/x")],
        "<nav><li><a title='a > b' href=\"?x&amp;y\">t</a><li>": [
            ("t", "?x&y"),
            (None, None),
        ],
        "<nav><li><a href>a<!-- b -->c<script>'</a>'</script>d<br>e</a>f": [
            ("acde", "")
        ],
        "<script>'<nav><li>'</script><style><nav></style><!-- <nav> -->": None,
        "<nav><li><ul><li><a>in</a></li></ul><a>out</a></li></nav>": [("in", None)] * 2,
        "<div><nav><li></span><a>kept</div><li><a>outside</a>": [("kept", None)],
        "<nav><li><a>first</a></li></nav><nav><li><a>second</a>": [("first", None)],
        '<nav><li><a>cut<a href="off > here': [("cut", None)],
        "<nav><li><a/>empty": [("", None)],
        f"<nav><li><a>&lt;{oversized_entity}": [("<\ufffd", None)],
        f"<nav><li><a>A &amp; B &#{'0' * 5000}65;": [("A & B A", None)],
        "<nav><li>Home<li><a>B</a><li><b>C": [(None, None), ("B", None), (None, None)],
        "<li><nav><li><a>inner</a>": [("inner", None)],
        "<nav>" + "<b>" * 50_000 + "</i>" * 50_000 + "<li><a>deep": [("deep", None)],
    }
    assert dict(zip(cases, extract(cases))) == cases


def test_output_size_is_linear_for_unclosed_list_items(extract):
    page = "<nav><ul>" + "<li>entry" * 4000
    assert extract([page], fields={"text": Field([])}) == [[("entry",)] * 4000]


def test_extraction_streams_rows_with_bounded_read_ahead(spark):
    cores = spark.sparkContext.defaultParallelism
    page_expr = "concat('<nav><li>', repeat('x', 10000))"
    html_expr = f"if(id < 4000, {page_expr}, raise_error('read too far ahead')) AS html"
    pages_df = spark.range(5000 * cores, numPartitions=cores).selectExpr(
        "id", html_expr
    )
    extracted_df = extract_lists(
        pages_df, Selector("nav"), Selector("li"), {"text": Field([])}
    )
    assert extracted_df.first() == (0, [("x" * 10000,)])


def test_filter_on_extracted_rows_does_not_reparse_pages(table):
    pages_df = table("page int, html string", [(1, "<nav><li>")])
    extracted_df = extract_lists(pages_df, Selector("nav"), Selector("li"), LINK_FIELDS)
    assert summarize_plan(extracted_df.where("size(rows) > 0")).python_steps == 1


def test_table_rows_and_cells_close_implicitly_at_next_sibling(extract):
    cases = {
        "<table>" + "<tr><td>a<td>b" * 4000: [("ab", "a")] * 4000,
        "<table><tr><th>h<tr><td>a<th>h": [("h", None), ("ah", "a")],
        "<table><tr><td><ul><li><b>a<td>b<tr><td>c": [("ab", "a"), ("c", "c")],
        "<table><tr><td>a<table><tr><td>in</table>b<td>c": [
            ("ainbc", "ainb"),
            ("in", "in"),
        ],
    }
    fields = {"row": Field([]), "cell": Field([Selector("td")])}
    assert extract(cases, Selector("table"), fields, Selector("tr")) == list(
        cases.values()
    )


def test_single_class_matches_token_and_multiple_classes_match_full_attribute(extract):
    pages = [
        f'<nav class="{name}"></nav>' for name in ("a b", "b a", "a b c", "ab", "A")
    ]
    assert extract(pages, Selector("nav", "a")) == [[], [], [], None, None]
    assert extract(pages, Selector("nav", "a b")) == [[], None, None, None, None]


def test_trim_pieces_strips_each_text_node(extract):
    fields = {"text": Field([], trim_pieces=True)}
    assert extract(["<nav><li> 1. <!-- x --> <a> A  B </a>\n"], fields=fields) == [
        [("1.A  B",)]
    ]


class _ReferenceTreeParser(HTMLParser):
    """Brute-force reference parser that builds a tree using the standard library's tokenizer."""

    def __init__(self, page):
        super().__init__()
        self.path = [ElementTree.Element("page")]
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        scopes = [element.tag for element in self.path if element.tag in ("nav", "li")]
        if tag == "li" and scopes[-1:] == ["li"]:
            self.handle_endtag("li")
        element = ElementTree.SubElement(self.path[-1], tag, dict(attrs))
        if tag not in VOID_TAGS:
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag != "script":
            ElementTree.SubElement(self.path[-1], "text").text = data


def _brute_force_links(page):
    nav = _ReferenceTreeParser(page).path[0].find(".//nav")
    if nav is None:
        return None
    links = [item.find(".//a") for item in nav.iter("li")]
    return [
        (None, None) if a is None else ("".join(a.itertext()), a.get("href"))
        for a in links
    ]


def test_extraction_matches_reference_parser_on_random_markup(extract):
    tokens = [
        *[
            "<nav>",
            "</nav>",
            "<li>",
            "<LI class=x>",
            "</li>",
            "<b>",
            "</b>",
            "<br>",
            "</br>",
        ],
        *["<a>", "<a href='1>2'>", '<a  href = "&lt;">', "</A >", "<a/>"],
        *[
            "<!-- <li> -->",
            '<script>"<a>"</script>',
            "<!DOCTYPE x>",
            " x\n",
            "&amp;",
            "1 < 2",
            "é",
        ],
    ]
    rng = random.Random(3)
    pages = ["".join(rng.choices(tokens, k=40)) for _ in range(2000)]
    assert extract(pages) == [_brute_force_links(page) for page in pages]
