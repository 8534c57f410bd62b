"""Denormalise a sales database into the invoice and track tables used by the analysis."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import quoted
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.store.tables import INVOICES, SCHEMAS, TRACKS

_MONEY = "decimal(18,2)"

# The columns read from each table, with the key column first.
COLUMNS = {
    "invoices": f"""invoice_id bigint, customer_id bigint, invoice_date timestamp_ntz,
        billing_city string, billing_country string, total {_MONEY}""",
    "lines": f"""invoice_id bigint, line_no bigint, track_id string, unit_price {_MONEY},
        quantity int""",
    "customers": """customer_id bigint, first_name string, last_name string, email string,
        country string, employee_id bigint""",
    "tracks": f"""track_id string, track_name string, length_ms bigint, album_id bigint,
        artist_id bigint, genre_id bigint, list_price {_MONEY}""",
    "albums": "album_id bigint, artist_id bigint",
    "artists": "artist_id bigint, artist_name string",
    "genres": "genre_id bigint, genre_name string",
    "employees": """employee_id bigint, title string, last_name string, first_name string,
        levels string""",
}


@dataclass(frozen=True)
class SalesDatabase:
    """Normalised source tables with the schemas in `COLUMNS`.

    Missing columns and values that cannot be cast become null. Monetary amounts are rounded to
    cents, half away from zero. Invoice, customer and track ids must be unique. The optional
    lookup tables are deduplicated by id, keeping the first row in sort order.
    """

    invoices: DataFrame
    lines: DataFrame
    customers: DataFrame
    tracks: DataFrame
    albums: DataFrame | None = None
    artists: DataFrame | None = None
    genres: DataFrame | None = None
    employees: DataFrame | None = None

    def folded_invoices(self) -> DataFrame:
        """Denormalise each invoice with its customer, support rep and ordered invoice lines.

        A missing billing country defaults to the customer's country, and a missing unit price to
        the track's list price. All customer columns are null if the customer is not found.
        """
        employees = self._lookup("employees")
        employees = employees.select(
            "employee_id", F.struct(*employees.columns[1:]).alias("support_rep")
        )
        customers = lookup_join(
            self._typed("customers"), employees, ["employee_id"], "left"
        )
        customers = customers.withColumn("known_id", F.col("customer_id"))
        invoices = lookup_join(
            self._typed("invoices"), customers, ["customer_id"], "left"
        )
        defaults = {
            "customer_id": F.col("known_id"),
            "billing_country": F.coalesce("billing_country", "country"),
            "invoice_lines": F.coalesce("invoice_lines", F.array()),
        }
        denormalised = invoices.join(
            self._lines_by_invoice(), "invoice_id", "left"
        ).withColumns(defaults)
        return denormalised.select(StructType.fromDDL(SCHEMAS[INVOICES]).names)

    def folded_tracks(self) -> DataFrame:
        """Denormalise each track with its genre and artist, falling back to the album's artist."""
        albums = self._lookup("albums").withColumnRenamed("artist_id", "album_artist")
        tracks = lookup_join(self._typed("tracks"), albums, ["album_id"], "left")
        tracks = tracks.withColumn("artist_id", F.coalesce("artist_id", "album_artist"))
        for table_name, join_key in (("artists", "artist_id"), ("genres", "genre_id")):
            tracks = lookup_join(tracks, self._lookup(table_name), [join_key], "left")
        return tracks.select(StructType.fromDDL(SCHEMAS[TRACKS]).names)

    def stray_lines(self) -> DataFrame:
        """Return orphaned lines (those with no matching invoice), unchanged."""
        invoice_ids = self._typed("invoices").select("invoice_id")
        lines = self._typed(
            "lines", F.struct(*map(quoted, self.lines.columns)).alias("given")
        )
        return lookup_join(lines, invoice_ids, ["invoice_id"], "left_anti").select(
            "given.*"
        )

    def _lines_by_invoice(self) -> DataFrame:
        prices = self._typed("tracks").select("track_id", "list_price")
        priced_lines = lookup_join(self._typed("lines"), prices, ["track_id"], "left")
        price = F.coalesce("unit_price", "list_price").alias("unit_price")
        order_by = (
            F.col("line_no"),
            F.col("track_id").try_cast("bigint"),
            F.col("quantity"),
        )
        nulls_last_keys = [
            key for column in order_by for key in (column.isNull(), column)
        ]
        line = F.struct(
            *nulls_last_keys, F.struct("track_id", price, "quantity").alias("line")
        )
        # Filter out orphaned lines first to avoid collecting them into arrays.
        invoice_ids = self._typed("invoices").select("invoice_id")
        by_invoice = priced_lines.join(invoice_ids, "invoice_id", "left_semi").groupBy(
            "invoice_id"
        )
        return by_invoice.agg(
            F.sort_array(F.collect_list(line))["line"].alias("invoice_lines")
        )

    def _typed(self, table_name: str, *extra_cols: Column) -> DataFrame:
        df = getattr(self, table_name)
        if df is None:
            df = self.invoices.sparkSession.range(0)
        schema = StructType.fromDDL(COLUMNS[table_name])
        with_all_cols = df.withColumns(
            {name: F.lit(None) for name in {*schema.names} - {*df.columns}}
        )
        return with_all_cols.select(
            *[F.col(field.name).try_cast(field.dataType) for field in schema],
            *extra_cols,
        )

    def _lookup(self, table_name: str) -> DataFrame:
        df = self._typed(table_name)
        return first_per_key(df, df.columns[:1], df.columns[1:])


def build_wholesale_database(
    orders: DataFrame,
    lineitem: DataFrame,
    customer: DataFrame,
    nation: DataFrame,
    part: DataFrame,
) -> SalesDatabase:
    """Map a wholesale star schema to a store: parts to tracks, brands to artists, types to genres."""
    countries = nation.groupBy(F.col("n_nationkey").alias("c_nationkey"))
    countries = countries.agg(F.min("n_name").alias("country"))
    tracks = part.select(
        F.col("p_partkey").alias("track_id"),
        F.col("p_name").alias("track_name"),
        F.col("p_retailprice").alias("list_price"),
        F.col("p_brand").alias("artist_name"),
        F.when(F.col("p_brand").isNotNull(), F.xxhash64("p_brand")).alias("artist_id"),
        F.col("p_type").alias("genre_name"),
        F.when(F.col("p_type").isNotNull(), F.xxhash64("p_type")).alias("genre_id"),
    )
    return SalesDatabase(
        invoices=orders.selectExpr(
            "o_orderkey AS invoice_id",
            "o_custkey AS customer_id",
            "o_orderdate AS invoice_date",
            "o_totalprice AS total",
        ),
        lines=lineitem.selectExpr(
            "l_orderkey AS invoice_id",
            "l_linenumber AS line_no",
            "l_partkey AS track_id",
            "l_quantity AS quantity",
        ),
        customers=lookup_join(customer, countries, ["c_nationkey"], "left").selectExpr(
            "c_custkey AS customer_id", "c_name AS last_name", "country"
        ),
        tracks=tracks,
        artists=tracks,
        genres=tracks,
    )
