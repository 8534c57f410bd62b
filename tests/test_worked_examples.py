"""Check hand-computed results on small inputs with ties and nulls, and guaranteed sort orders."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.cricket import deliveries
from tallyhouse.cricket import queries as cricket
from tallyhouse.cricket.strength import estimate_team_strength
from tallyhouse.epidemic import analysis as epidemic
from tallyhouse.epidemic import queries as epidemic_queries
from tallyhouse.recipes import aggregates, rankings
from tallyhouse.snapshots import layout
from tallyhouse.sources.tables import parse_column_types
from tallyhouse.store import analysis as store
from tallyhouse.store import queries as store_queries
from tallyhouse.streaming import feeds
from tallyhouse.streaming.queries import SCHEMAS
from tallyhouse.streaming.runner import read_arrivals
from tests.support import assert_rows, rows

DAY, NEXT_DAY = date(2022, 3, 1), date(2022, 3, 2)


@pytest.fixture(scope="module")
def filled(table):
    """Return a factory for source tables that sets all unspecified columns to null."""

    def build_table(name, columns, values):
        records = [dict(zip(columns.split(), row, strict=True)) for row in values]
        column_types = parse_column_types(SCHEMAS[name])
        return table(
            SCHEMAS[name], [[row.get(col) for col in column_types] for row in records]
        )

    return build_table


@pytest.mark.parametrize(
    "query",
    [
        aggregates.venue_frequencies,
        store_queries.invoices_by_country,
        epidemic_queries.deaths_by_location,
        epidemic_queries.deaths_by_continent,
        cricket.match_counts_by_year,
    ],
)
def test_sorts_by_count_desc_then_label_asc_with_nulls_last(
    spark, sample_dir, awkward_dir, query
):
    def sort_key(row):
        label, count = row
        return count is None, -(count or 0), label is None, label

    for data_dir in (sample_dir, awkward_dir):
        actual = rows(query(spark, data_dir))
        assert actual and actual == sorted(actual, key=sort_key)


def test_tracks_are_sorted_by_genre_then_length(spark, filled, tmp_path):
    expected = [
        ("T5", "long", "Jazz", 9),
        ("T1", "tied, lower id", "Jazz", 5),
        ("T2", "tied, higher id", "Jazz", 5),
        ("T0", "no length", "Jazz", None),
        ("T3", "later genre", "Rock", 99),
        ("T4", "no genre", None, 999),
    ]
    reversed_df = filled(
        "store_tracks", "track_id track_name genre_name length_ms", expected[::-1]
    )
    reversed_df.write.parquet(str(tmp_path / "store_tracks.parquet"))
    actual = rankings.tracks_by_genre_and_length(spark, str(tmp_path)).collect()
    assert [row.track_name for row in actual] == [track[1] for track in expected]


@pytest.fixture(scope="module")
def shop(filled):
    def build_lines(*purchases):
        return [
            dict(track_id=track, unit_price=Decimal(1), quantity=n)
            for track, n in purchases
        ]

    invoices = [
        (1, 2, "PE", "Lima", "PE", Decimal(5), build_lines(("jazz", 5))),
        (
            2,
            1,
            "PE",
            "Cusco",
            "PE",
            Decimal(3),
            build_lines(("rock", 5), ("unknown", 9)),
        ),
        (3, 1, "PE", "Cusco", "PE", Decimal(2), build_lines(("jazz", None))),
        (4, 3, None, None, None, Decimal(5), None),
        (5, None, None, "Oslo", "NO", None, build_lines(("orphan", 99))),
    ]
    tracks = [
        ("jazz", 300, 8, "Bea", 2, "Jazz"),
        ("rock", 100, 7, "Abe", 1, "Rock"),
        ("unsold", None, 8, "Bea", 1, "Rock"),
        ("orphan", 200, None, None, 1, "Rock"),
    ]
    columns = "invoice_id customer_id country billing_city billing_country total invoice_lines"
    return filled("store_invoices", columns, invoices), filled(
        "store_tracks",
        "track_id length_ms artist_id artist_name genre_id genre_name",
        tracks,
    )


def test_customer_and_city_rankings_handle_ties(shop):
    invoices, _ = shop
    assert rows(store.invoices_by_country(invoices)) == [
        ("PE", 3),
        ("NO", 1),
        (None, 1),
    ]
    assert rows(store.best_city(invoices)) == [("Cusco", 5)]
    assert rows(store.best_customer(invoices)) == [(1, None, None, 5)]
    key_columns = ["billing_country", "customer_id"]
    assert_rows(
        store.top_customer(invoices).select(key_columns), [("PE", 1), (None, 3)]
    )
    assert_rows(
        store.top_customer_ties(invoices).select(key_columns), [("PE", 1), ("PE", 2)]
    )
    assert_rows(
        store.invoice_totals(invoices).drop("total"),
        enumerate([1, 4, 2, 3, 5], start=1),
    )


def test_artist_and_genre_rankings_handle_ties(shop):
    invoices, tracks = shop
    assert rows(store.top_artists(tracks)) == [(1, 7, "Abe", 1), (2, 8, "Bea", 1)]
    assert rows(store.long_tracks(tracks)) == [("jazz", None, 300)]
    assert rows(store.spend_on_top_artist(invoices, tracks)) == [
        (1, None, None, "Abe", 5)
    ]
    assert rows(store.top_genre(invoices, tracks)) == [("PE", 1, "Rock", 1)]
    assert rows(store.top_genre_ties(invoices, tracks)) == [("PE", 2, "Jazz", 2)]


def test_epidemic_rates_and_totals(filled):
    columns = "location_name report_date continent population total_cases new_cases total_deaths"
    reports = [
        ("B", DAY, "Asia", 2000.0, 0.0, 0.0, 5.0, "n/a"),
        ("A", NEXT_DAY, "Asia", 1000.0, 20.0, 10.0, 5.0, " 4 "),
        ("A", DAY, "Asia", 1000.0, 10.0, 10.0, 1.0, "1"),
        ("C", DAY, "Africa", None, 4.0, None, None, None),
        ("World", DAY, None, 9000.0, 100.0, 100.0, 50.0, "50"),
    ]
    deaths = filled("epi_deaths", f"{columns} new_deaths", reports)
    rates = epidemic.series_with_rates(deaths).select(
        "death_percent", "infected_percent"
    )
    assert rows(rates) == [(10, 1), (25, 2), (None, 0), (None, None), (50, None)]
    assert rows(epidemic.compute_peak_deaths_by_level(deaths, "location")) == [
        ("A", 5),
        ("B", 5),
        ("C", None),
    ]
    assert rows(epidemic.compute_peak_deaths_by_level(deaths, "continent")) == [
        ("Asia", 5),
        ("Africa", None),
    ]
    assert rows(epidemic.daily_totals(deaths)) == [
        (DAY, 10, 1, 10),
        (NEXT_DAY, 10, 4, 40),
    ]
    expected_peaks = [("A", 1000, 20, 2), ("B", 2000, 0, 0), ("C", None, 4, None)]
    assert rows(epidemic.peak_infection(deaths)) == expected_peaks

    dose_rows = [
        ("A", DAY, "1500"),
        ("A", NEXT_DAY, "0"),
        ("B", DAY, None),
        ("World", DAY, "7"),
    ]
    doses = filled(
        "epi_vaccinations", "location_name report_date new_vaccinations", dose_rows
    )
    expected = [(DAY, "1,000", "1,500", "1,500"), (NEXT_DAY, "1,000", "", "1,500")]
    totals = epidemic.vaccination_totals(deaths, doses)
    assert_rows(totals, [("Asia", "A", *values) for values in expected])


BALL_COLUMNS = (
    "match_id inning ball_no batsman bowler batsman_runs extra_runs player_dismissed"
)


def test_match_results_and_player_totals_deduplicate_deliveries(filled):
    ball_rows = [
        *[(1, 1, 1, "Ann", "Bo", 4, None, None)] * 2,
        (1, 1, 2, "Ann", "Bo", 0, 1, "Ann"),
        (1, 2, 1, "Bo", "Ann", 2, 0, None),
        *[(match_id, 1, 1, None, None, 1, 0, None) for match_id in (2, 3, 4)],
    ]
    balls = filled("cricket_deliveries", BALL_COLUMNS, ball_rows)
    results = [
        (1, "runs", 3.0, "Ann"),
        (2, "wickets", 1.0, "Cy"),
        (3, None, None, None),
    ]
    matches = filled(
        "cricket_matches", "match_id result_type result_margin player_of_match", results
    )
    assert_rows(
        deliveries.check_results(balls, matches),
        [
            (1, 4, 5, 2, "agrees"),
            (2, 1, 1, 0, "differs"),
            (3, 1, 1, 0, "no_result"),
            (4, 1, 1, 0, "unknown_match"),
        ],
    )
    expected = [
        ("Ann", 2, 4, 1, 1, 1, 4),
        ("Bo", 1, 2, 2, 0, 0, None),
        ("Cy", 0, 0, 0, 0, 1, None),
    ]
    assert_rows(deliveries.aggregate_player_totals(balls, matches), expected)


def test_team_strength_after_one_iteration(filled):
    match_rows = [("A", "B", "A"), ("B", "A", "A"), ("A", "B", None), ("A", "A", "A")]
    ratings = estimate_team_strength(
        filled("cricket_matches", "team1 team2 winner", match_rows), iterations=1
    )
    assert_rows(ratings, [("A", 2, 2, 1.5), ("B", 2, 0, 0.5)])


@pytest.fixture
def arriving(spark, filled, tmp_path):
    """Return a factory for streams that emit each list of rows as a separate micro-batch."""

    def build_stream(name, columns, *batches):
        for batch in batches:
            filled(name, columns, batch).coalesce(1).write.parquet(
                str(tmp_path / name), "append"
            )
        return read_arrivals(
            spark, str(tmp_path / name), SCHEMAS[name], max_bytes_per_batch=1
        )

    return build_stream


def test_live_scores_drop_duplicates_but_count_rescored_ball_twice(arriving, tmp_path):
    four = (1, 1, 1, 4, None, None)
    wide = (1, 1, 2, None, 1, "wides")
    columns = "match_id inning ball_no batsman_runs extra_runs extras_type"
    second_batch = [four, wide, (1, 1, 1, None, 4, None)]
    balls = arriving("cricket_deliveries", columns, [four, four], second_batch)
    assert rows(feeds.live_scores(balls, str(tmp_path)).catch_up()) == [
        (1, 1, 3, 2, 9, 0)
    ]


def test_reports_are_joined_within_one_week_inclusive(arriving, tmp_path):
    start = datetime(2022, 3, 2)
    cutoff = datetime(2022, 3, 9)
    late = datetime(2022, 3, 9, 0, 0, 1)
    columns = "location_name report_date reported_at"
    deaths = arriving("epi_deaths", columns, [("A", DAY, start)], [("A", DAY, start)])
    batches = [("a", DAY, start)], [("A", DAY, cutoff), ("A", DAY, late)]
    doses = arriving("epi_vaccinations", columns, *batches)
    feed = feeds.matched_reports(deaths, doses, str(tmp_path))
    assert rows(feed.catch_up()) == [("A", DAY, start, cutoff, None, None, None)]


def test_correction_moves_report_to_another_continent(arriving, tmp_path):
    columns = "location_name report_date reported_at continent new_cases new_deaths"
    original = ("A", DAY, datetime(2022, 3, 2), "Asia", 9.0, "2")
    corrected = ("A", DAY, datetime(2022, 3, 3), "Europe", 7.0, None)
    deaths = arriving("epi_deaths", columns, [original], [corrected, original])
    totals = feeds.continent_totals(deaths, str(tmp_path)).catch_up()
    assert rows(totals) == [("Europe", DAY, 1, 7.0, None)]


def test_late_order_adds_points_but_preserves_last_order_date(
    arriving, filled, tmp_path
):
    menu_rows = [(1, "sushi", 10), (2, "curry", 15), (3, "tea", None)]
    menu = filled("diner_menu", "product_id product_name price", menu_rows)
    first_batch = [("A", NEXT_DAY, 1), ("A", NEXT_DAY, 1), (None, DAY, 2)]
    late_batch = [("A", DAY, 2), ("B", None, 3), ("C", DAY, 99), (None, None, 1)]
    orders = arriving(
        "diner_orders", "customer_id order_date product_id", first_batch, late_batch
    )
    assert_rows(
        feeds.loyalty_balances(orders, menu, str(tmp_path)).catch_up(),
        [
            ("A", 3, 35, 550, NEXT_DAY),
            ("B", 1, None, None, None),
            (None, 2, 25, 350, DAY),
        ],
    )


def test_late_invoice_is_aggregated_by_invoice_month(arriving, filled, tmp_path):
    track_rows = [("t1", 1, "Rock"), ("t2", 2, None), ("t3", None, "Unfiled")]
    tracks = filled("store_tracks", "track_id genre_id genre_name", track_rows)
    price = Decimal("1.50")
    end_of_march = datetime(2022, 3, 31, 23, 59, 59)
    first_batch = [
        (1, end_of_march, [("t1", price, 2), ("t3", price, 1), ("unknown", price, 1)]),
        (2, datetime(2022, 4, 1), [("t1", price, 1), ("t2", None, 1)]),
    ]
    late_batch = [
        (3, end_of_march, [("t1", price, 1), ("t1", None, 5)]),
        (4, None, [("t1", price, 1)]),
    ]
    invoices = arriving(
        "store_invoices",
        "invoice_id invoice_date invoice_lines",
        first_batch,
        late_batch,
    )
    march, april = date(2022, 3, 1), date(2022, 4, 1)
    assert_rows(
        feeds.genre_revenue(invoices, tracks, str(tmp_path)).catch_up(),
        [
            (march, 1, "Rock", 3, 3 * price),
            (april, 1, "Rock", 1, price),
            (april, 2, None, 1, None),
        ],
    )


def test_film_history_counts_each_fetch_once_but_uses_ranks_from_all_its_pages(
    arriving, tmp_path
):
    # Synthetic HTML written for this test.
    html = """<tbody class="lister-list"><tr>
              <td class="titleColumn">{}. <a>Film</a> <span>(1990)</span></td>
              <td class="ratingColumn imdbRating"><strong>8.5</strong></td></tr></tbody>"""

    def build_page(page_id, day, rank, status=200):
        return page_id, "list", datetime(2024, 1, day), status, html.format(rank)

    second_batch = [
        build_page(2, 5, 2),
        build_page(3, 1, 7),
        build_page(4, 9, 1, status=503),
        build_page(5, 9, "unranked"),
    ]
    columns = "page_id url fetched_at http_status html"
    pages = arriving("chart_pages", columns, [build_page(1, 5, 3)], second_batch)
    first_and_last_seen = datetime(2024, 1, 1), datetime(2024, 1, 5)
    history = feeds.film_history(pages, str(tmp_path)).catch_up()
    assert rows(history) == [("list", "Film", "1990", 2, *first_and_last_seen, 2)]


def test_extract_balance_matches_identical_lines_one_to_one_across_batches(
    arriving, tmp_path
):
    def build_line(file_name, shop_id, period):
        return file_name, f"{period}\t\t{shop_id}"

    old, new = layout.OLD_FILE, layout.NEW_FILE
    first_batch = [
        build_line(old, "S1", "May"),
        build_line(old, "S1", "May"),
        build_line(new, "S2", "May"),
        (old, ""),
    ]
    second_batch = [
        build_line(new, "S1", "May"),
        build_line(new, "S1", "June"),
        *[build_line(old, "S2", "May")] * 3,
    ]
    archive = arriving(
        "file_lines",
        "file_name line_text",
        first_batch,
        [*second_batch, ("other", "x")],
    )
    balance = feeds.extract_balance(
        layout.select_extract_lines(archive), str(tmp_path)
    ).catch_up()
    assert_rows(balance, [("S1", 2, 2, 1, 1), ("S2", 3, 1, 2, 0)])
