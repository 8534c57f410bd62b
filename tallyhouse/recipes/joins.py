"""Recipes for joining tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import HotKeys, join_facts, join_as_of, lookup_join
from tallyhouse.operators.ranking import keep_group_max, top_entity
from tallyhouse.sources.tables import load_table


def priced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join orders to the menu to add each dish's name and price."""
    orders = load_table(spark, data_dir, "diner_orders")
    return lookup_join(
        orders, load_table(spark, data_dir, "diner_menu"), ["product_id"]
    )


PRICED_ORDERS_SQL = "SELECT * FROM diner_orders JOIN diner_menu USING (product_id)"


def cases_with_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join new cases to new vaccinations on a composite key of location and report date."""
    join_keys = ["location_name", "report_date"]
    cases = load_table(spark, data_dir, "epi_deaths").select(*join_keys, "new_cases")
    doses = load_table(spark, data_dir, "epi_vaccinations").select(
        *join_keys, "new_vaccinations"
    )
    return join_facts(cases, doses, join_keys)


CASES_WITH_VACCINATIONS_SQL = """
SELECT location_name, report_date, new_cases, new_vaccinations
FROM epi_deaths JOIN epi_vaccinations USING (location_name, report_date)
"""


def lines_by_nation_and_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines by customer nation and product brand, pre-aggregating between joins."""
    lineitem = load_table(spark, data_dir, "lineitem")

    def load_with_key(table: str, primary_key: str, foreign_key: str) -> DataFrame:
        return load_table(spark, data_dir, table).withColumnRenamed(
            primary_key, foreign_key
        )

    lines = lookup_join(
        lineitem, load_with_key("part", "p_partkey", "l_partkey"), ["l_partkey"]
    )
    orders = load_with_key("orders", "o_orderkey", "l_orderkey")
    return (
        lookup_join(
            lines, orders, ["l_orderkey"], hot=HotKeys(lineitem, ["l_orderkey"])
        )
        .groupBy("o_custkey", "p_brand")
        .count()
        .join(load_with_key("customer", "c_custkey", "o_custkey"), "o_custkey")
        .groupBy("c_nationkey", "p_brand")
        .agg(F.sum("count").alias("line_count"))
        .join(load_with_key("nation", "n_nationkey", "c_nationkey"), "c_nationkey")
        .select("c_nationkey", "n_name", "p_brand", "line_count")
    )


LINES_BY_NATION_AND_BRAND_SQL = """
SELECT c_nationkey, n_name, p_brand, count(*) AS line_count
FROM lineitem JOIN part ON l_partkey = p_partkey JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey GROUP BY 1, 2, 3
"""


def orders_with_join_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to members to add the join date, which is null for non-members."""
    orders = load_table(spark, data_dir, "diner_orders")
    members = load_table(spark, data_dir, "diner_members")
    return lookup_join(orders, members, ["customer_id"], "left")


ORDERS_WITH_JOIN_DATE_SQL = (
    "SELECT * FROM diner_orders LEFT JOIN diner_members USING (customer_id)"
)


def orders_since_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members' orders on or after their join date, using a non-equi join condition."""
    orders = load_table(spark, data_dir, "diner_orders").where(
        F.col("order_date").isNotNull()
    )
    members = load_table(spark, data_dir, "diner_members")
    join_condition = F.col("order_date") >= F.col("join_date")
    return lookup_join(orders, members, ["customer_id"], condition=join_condition)


ORDERS_SINCE_JOINING_SQL = f"{ORDERS_WITH_JOIN_DATE_SQL} WHERE order_date >= join_date"


def first_orders_as_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each member's earliest orders after their join date with an as-of join, keeping ties."""
    orders = load_table(spark, data_dir, "diner_orders")
    members = load_table(spark, data_dir, "diner_members")
    return join_as_of(
        orders, members, "customer_id", "order_date", "join_date", "after"
    )


FIRST_ORDERS_AS_MEMBER_SQL = f"""
{ORDERS_WITH_JOIN_DATE_SQL} WHERE order_date > join_date
QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY order_date) = 1
"""


def matches_with_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches with ball-by-ball data, using a semi join in place of an IN subquery."""
    match_ids = (
        load_table(spark, data_dir, "cricket_deliveries").select("match_id").distinct()
    )
    return load_table(spark, data_dir, "cricket_matches").join(
        match_ids, "match_id", "left_semi"
    )


MATCHES_WITH_DELIVERIES_SQL = """
SELECT * FROM cricket_matches WHERE match_id IN (SELECT match_id FROM cricket_deliveries)
"""


def longest_tracks_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's longest tracks, including ties, by joining on the group maximum."""
    tracks = load_table(spark, data_dir, "store_tracks").where(
        F.col("artist_id").isNotNull()
    )
    lengths = tracks.select("artist_id", "track_id", "length_ms")
    return keep_group_max(lengths, ["artist_id"], "length_ms", ["track_id"])


LONGEST_TRACKS_BY_ARTIST_SQL = """
SELECT artist_id, track_id, length_ms FROM store_tracks
JOIN (SELECT artist_id, max(length_ms) AS length_ms FROM store_tracks GROUP BY 1)
USING (artist_id, length_ms)
"""


def invoices_of_top_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices for the billing country with the highest total revenue."""
    invoices = load_table(spark, data_dir, "store_invoices")
    invoice_totals = invoices.select("billing_country", "invoice_id", "total")
    top_country = F.broadcast(top_entity(invoice_totals, ["billing_country"], "total"))
    return invoice_totals.join(top_country, "billing_country")


INVOICES_OF_TOP_COUNTRY_SQL = """
SELECT billing_country, invoice_id, total FROM store_invoices
WHERE billing_country = (
    SELECT billing_country FROM store_invoices WHERE billing_country IS NOT NULL
    GROUP BY 1 ORDER BY sum(total) DESC NULLS LAST, 1 LIMIT 1
)
"""
