"""Job entry points for the music store analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.sources.sinks import save_results
from tallyhouse.sources.tables import require_schema
from tallyhouse.store import analysis
from tallyhouse.store.folding import SalesDatabase
from tallyhouse.store.tables import INVOICES, SCHEMAS, TRACKS


def run_analysis(
    invoices: DataFrame,
    tracks: DataFrame,
    output_path: str,
    genre: str = analysis.FEATURED_GENRE,
) -> DataFrame:
    """Save all results to `output_path`; return each country's invoice count and top customer."""
    invoices = require_schema(invoices, SCHEMAS[INVOICES], INVOICES)
    tracks = require_schema(tracks, SCHEMAS[TRACKS], TRACKS)
    results = {
        "senior_employee": analysis.senior_employee(invoices),
        "invoices_by_country": analysis.invoices_by_country(invoices),
        "invoice_totals": lambda: analysis.invoice_totals(invoices).orderBy(
            "sort_position"
        ),
        "best_city": analysis.best_city(invoices),
        "best_customer": analysis.best_customer(invoices),
        "genre_buyers": lambda: analysis.genre_buyers(invoices, tracks, genre),
        "top_artists": analysis.top_artists(tracks, genre),
        "long_tracks": analysis.long_tracks(tracks),
        "spend_on_top_artist": lambda: analysis.spend_on_top_artist(invoices, tracks),
        "top_genre": analysis.top_genre(invoices, tracks),
        "top_genre_ties": analysis.top_genre_ties(invoices, tracks),
        "top_customer": analysis.top_customer(invoices),
        "top_customer_ties": analysis.top_customer_ties(invoices),
    }
    saved = save_results(results, output_path)
    invoice_counts = saved["invoices_by_country"]
    top_customers = saved["top_customer"]
    return null_safe_join(invoice_counts, top_customers, ["billing_country"], "left")


def denormalise_and_analyse(
    database: SalesDatabase, output_path: str, genre: str = analysis.FEATURED_GENRE
) -> DataFrame:
    """Save both denormalised tables, orphaned lines and all results; return the saved invoices."""
    tables = {
        INVOICES: database.folded_invoices,
        TRACKS: database.folded_tracks,
        "stray_lines": database.stray_lines,
    }
    saved = save_results(tables, output_path)
    run_analysis(saved[INVOICES], saved[TRACKS], output_path, genre)
    return saved[INVOICES]
