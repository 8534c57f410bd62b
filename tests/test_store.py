"""Tests for the store report's saved results and artist recommendations."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tallyhouse.store import analysis, jobs, queries, recommend, sql
from tallyhouse.store.folding import SalesDatabase
from tallyhouse.store.tables import load_all
from tests.support import assert_matches_sql, assert_rows, fetch_sql_rows

SAVED_RESULT_SQL = {
    "senior_employee": sql.SENIOR_EMPLOYEE,
    "invoices_by_country": sql.INVOICES_BY_COUNTRY,
    "invoice_totals": sql.INVOICE_TOTALS,
    "best_city": sql.BEST_CITY,
    "best_customer": sql.BEST_CUSTOMER,
    "genre_buyers": sql.GENRE_BUYERS,
    "top_artists": sql.TOP_ARTISTS,
    "long_tracks": sql.LONG_TRACKS,
    "spend_on_top_artist": sql.SPEND_ON_TOP_ARTIST,
    "top_genre": sql.TOP_GENRE,
    "top_genre_ties": sql.TOP_GENRE_TIES,
    "top_customer": sql.TOP_CUSTOMER,
    "top_customer_ties": sql.TOP_CUSTOMER_TIES,
}


def test_report_saves_all_results_for_selected_genre(spark, awkward_dir, tmp_path):
    jobs.run_analysis(*load_all(spark, awkward_dir), str(tmp_path), genre="Jazz")
    assert {path.name for path in tmp_path.iterdir()} == set(SAVED_RESULT_SQL)
    for name, expected_sql in SAVED_RESULT_SQL.items():
        saved_df = spark.read.parquet(str(tmp_path / name))
        assert_matches_sql(
            saved_df, awkward_dir, expected_sql.replace("'Rock'", "'Jazz'")
        )
    positions = pq.read_table(tmp_path / "invoice_totals")["sort_position"].to_pylist()
    assert positions == sorted(positions)


def test_genre_buyers_and_long_tracks_are_sorted(spark, awkward_dir):
    invoices_df, tracks_df = load_all(spark, awkward_dir)
    emails = [
        row.email for row in analysis.genre_buyers(invoices_df, tracks_df).collect()
    ]
    assert None in emails and emails == sorted(
        emails, key=lambda email: (email is None, email)
    )
    lengths = [row.length_ms for row in analysis.long_tracks(tracks_df).collect()]
    assert lengths == sorted(lengths, reverse=True)


def _query_purchases(data_dir, comparison):
    return fetch_sql_rows(
        data_dir,
        f"""SELECT customer_id, artist_id, genre_id FROM {sql.SOLD_TRACKS}
            WHERE customer_id IS NOT NULL AND artist_id IS NOT NULL
              AND invoice_date {comparison} DATE '2024-01-01'""",
    )


def _artists_by_customer(purchases):
    artists = defaultdict(set)
    for customer, artist, _ in purchases:
        artists[customer].add(artist)
    return artists


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_recommendations_match_brute_force_scoring(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    history = _query_purchases(data_dir, "<")
    customer_artists = _artists_by_customer(history)
    buyer_counts = Counter(
        artist for artists in customer_artists.values() for artist in artists
    )
    sales = Counter(
        (artist, -1 if genre is None else genre) for _, artist, genre in history
    )
    main_genre = dict(sorted(sales, key=lambda pair: (sales[pair], pair[1])))
    genre_buyer_counts = Counter(
        main_genre[artist] for artist in buyer_counts.elements()
    )
    affinity = Counter(
        (customer, main_genre[artist]) for customer, artist, _ in history
    )

    def score(customer, artist):
        genre = main_genre[artist]
        prior = recommend.PRIOR_PURCHASES / buyer_counts.total()
        return (
            affinity[customer, genre] / genre_buyer_counts[genre] + prior
        ) * buyer_counts[artist]

    expected = [
        (customer, rank, artist)
        for customer, seen in customer_artists.items()
        for rank, (_, artist) in enumerate(
            sorted(
                (-score(customer, artist), artist)
                for artist in set(buyer_counts) - seen
            )[:5],
            start=1,
        )
    ]
    assert_rows(queries.artist_recommendations(spark, data_dir), expected)


def test_recommendations_beat_popularity_baseline_on_holdout(spark, large_dir):
    train, holdout = (
        _artists_by_customer(_query_purchases(large_dir, op)) for op in ("<", ">=")
    )
    buyer_counts = Counter(artist for artists in train.values() for artist in artists)
    popularity_ranking = sorted(
        buyer_counts, key=lambda artist: (-buyer_counts[artist], artist)
    )
    baseline_hits = sum(
        artist in holdout[customer]
        for customer, seen in train.items()
        for artist in [artist for artist in popularity_ranking if artist not in seen][
            :5
        ]
    )
    recommended = queries.artist_recommendations(spark, large_dir).collect()
    assert (
        sum(row.artist_id in holdout[row.customer_id] for row in recommended)
        >= 1.1 * baseline_hits
    )


def test_denormalises_eight_tables_into_invoices_and_tracks(table):
    invoices = [(1, 5, "NO"), (2, 6, None)]
    lines = [(1, 2, 10, None), (1, 1, 10, 3.0), (9, 1, 10, None), (None, 1, 10, None)]
    database = SalesDatabase(
        table("invoice_id int, customer_id int, billing_country string", invoices),
        table("invoice_id int, line_no int, track_id int, unit_price double", lines),
        table("customer_id int, country string, employee_id int", [(5, "PE", 7)]),
        table(
            "track_id int, album_id int, genre_id int, list_price double",
            [(10, 20, 30, 2.0)],
        ),
        albums=table("album_id int, artist_id int", [(20, 40)]),
        artists=table("artist_id int, artist_name string", [(40, "Bea"), (40, "Abe")]),
        genres=table("genre_id int, genre_name string", [(30, "Rock")]),
        employees=table("employee_id int, title string", [(7, "Agent")]),
    )
    columns = (
        "invoice_id",
        "customer_id",
        "billing_country",
        "support_rep.title",
        "invoice_lines",
    )
    priced_lines = [("10", 3, None), ("10", 2, None)]
    expected = [(1, 5, "NO", "Agent", priced_lines), (2, None, None, None, [])]
    assert sorted(database.folded_invoices().select(*columns).collect()) == expected
    assert_rows(
        database.folded_tracks(), [("10", None, None, 20, 40, "Abe", 30, "Rock")]
    )
    assert_rows(database.stray_lines(), lines[2:])
