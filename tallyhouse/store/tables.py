"""Store table schemas. Invoices are denormalised to include customer, support rep and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import load_table

INVOICES = "store_invoices"
TRACKS = "store_tracks"

SCHEMAS = {
    INVOICES: """
        invoice_id bigint, invoice_date timestamp_ntz,
        customer_id bigint, first_name string, last_name string, email string, country string,
        billing_city string, billing_country string, total decimal(18,2),
        support_rep struct<title: string, last_name: string, first_name: string, levels: string>,
        invoice_lines array<struct<track_id: string, unit_price: decimal(18,2), quantity: int>>
    """,
    TRACKS: """
        track_id string, track_name string, length_ms bigint, album_id bigint,
        artist_id bigint, artist_name string, genre_id bigint, genre_name string
    """,
}

# Composite key for each entity, with the ID column first.
CUSTOMER_COLUMNS = ("customer_id", "first_name", "last_name")
ARTIST_COLUMNS = ("artist_id", "artist_name")
GENRE_COLUMNS = ("genre_id", "genre_name")


def load_all(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the invoices and tracks tables."""
    return load_table(spark, data_dir, INVOICES), load_table(spark, data_dir, TRACKS)
