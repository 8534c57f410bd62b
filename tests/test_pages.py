"""Tests for exporting scraped rankings and tracking rank changes. All pages are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from tallyhouse.pages import charts, jobs
from tallyhouse.plans.inspection import summarize_plan
from tallyhouse.sources.stored import BatchId
from tests.support import assert_rows


def film(rank, name, rating="<strong>8.5</strong>"):
    return f"""<tr><td class="titleColumn"> {rank}. <a href="/t">{name}</a> <span>(1990)</span></td>
               <td class="ratingColumn imdbRating">{rating}</td></tr>"""


def build_listing_html(*films):
    return f'<table><tbody class="lister-list">{"".join(films)}</tbody></table>'


@pytest.fixture
def fetched(table):
    """Return a DataFrame factory for one URL's (page ID, fetch day, status, HTML) tuples."""

    def make_pages_df(*pages):
        rows = [
            (page_id, "u", datetime(2024, 1, day), *response)
            for page_id, day, *response in pages
        ]
        return table(charts.PAGES_SCHEMA, rows)

    return make_pages_df


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_export_skips_and_reports_invalid_rows_and_pages(
    spark, fetched, tmp_path, file_format
):
    html = build_listing_html(
        film(1, "Mr. Example"), film(2, "Unrated", ""), film(3, " A, &quot;B&quot;")
    )
    pages_df = fetched(
        (1, 1, 200, html), (2, 1, 503, html), (3, 1, None, None), (4, 1, 200, "<p>")
    )
    jobs.export_chart_records(pages_df, str(tmp_path), file_format)

    def read_output(name):
        return spark.read.load(
            str(tmp_path / name), file_format, header=True, escape='"'
        )

    assert read_output("records").columns == ["name", "rank", "year", "rating"]
    expected_records = [
        ("Mr. Example", "1", "1990", "8.5"),
        (' A, "B"', "3", "1990", "8.5"),
    ]
    assert_rows(read_output("records"), expected_records)
    expected_failures = [
        (1, 2, "missing rating"),
        (2, None, "http_error"),
        (3, None, "no_response"),
    ]
    failures_df = read_output("failures").selectExpr(
        "int(page_id)", "int(row_no)", "reason"
    )
    assert_rows(failures_df, [*expected_failures, (4, None, "no_list")])


def test_upsert_replaces_entire_ranking_only_with_newer_valid_page(
    spark, fetched, tmp_path
):
    def upsert_page(*page):
        batch = BatchId(str(page[0])), fetched(page)
        current_df = jobs.upsert_rankings(spark, [batch], str(tmp_path))
        return sorted(row.movie_name for row in current_df.collect())

    assert upsert_page(5, 2, 200, build_listing_html(film(1, "A"), film(2, "B"))) == [
        "A",
        "B",
    ]
    assert upsert_page(6, 1, 200, build_listing_html(film(1, "older"))) == ["A", "B"]
    assert upsert_page(7, 3, 200, build_listing_html(film(1, "unrated", ""))) == [
        "A",
        "B",
    ]
    assert upsert_page(
        8, 2, 200, build_listing_html(film(1, "same time, higher id"))
    ) == ["same time, higher id"]


def test_rank_changes_skip_failed_fetches_and_use_best_rank_per_film(fetched):
    old_html = build_listing_html(
        film(1, "A"), film(2, "B"), film(3, "C"), film(4, "E")
    )
    new_html = build_listing_html(
        film(9, "B"), film(1, "B"), film(2, "A"), film(3, "D"), film(4, "E")
    )
    pages_df = fetched(
        (9, 1, 200, old_html),
        (8, 2, 500, new_html),
        (7, 3, 200, new_html),
        (6, 4, 200, new_html),
    )
    changes_df = charts.rank_changes(charts.scrape(pages_df)).drop("movie_year", "url")
    expected = [
        (7, "A", 1, 2, "down"),
        (7, "B", 2, 1, "up"),
        (7, "C", 3, None, "left"),
        (7, "D", None, 3, "entered"),
    ]
    assert_rows(changes_df, expected)


def test_each_page_is_parsed_once(fetched):
    scraped_df = charts.scrape(fetched((1, 1, 200, build_listing_html())))
    assert summarize_plan(charts.page_audit(scraped_df)).python_steps == 1
    assert summarize_plan(charts.all_records(scraped_df)).python_steps == 1
