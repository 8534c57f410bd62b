"""Top-selling product type analysis over a fully normalised store schema."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import HotKeys, lookup_join
from tallyhouse.operators.ranking import keep_max_totals


class StarSchema(NamedTuple):
    """The six input tables. Field names match the table names in the data directory."""

    lineitem: DataFrame
    orders: DataFrame
    customer: DataFrame
    nation: DataFrame
    region: DataFrame
    part: DataFrame


def top_type_by_nation(tables: StarSchema) -> DataFrame:
    """Return each nation's most purchased product types, including ties, with their buyer counts.

    Line items are pre-aggregated by customer and type. This shrinks the remaining joins and, since
    customer keys are unique, lets `buyers` use a plain count instead of a distinct count.
    """
    part_types = tables.part.select(
        F.col("p_partkey").alias("l_partkey"), "p_type"
    ).dropna()
    order_customers = tables.orders.select(
        F.col("o_orderkey").alias("l_orderkey"), F.col("o_custkey").alias("c_custkey")
    )
    lines = tables.lineitem.select("l_orderkey", "l_partkey").dropna()
    line_types = lookup_join(lines, part_types, ["l_partkey"])
    counts = (
        lookup_join(
            line_types,
            order_customers,
            ["l_orderkey"],
            hot=HotKeys(lines, ["l_orderkey"]),
        )
        .groupBy("c_custkey", "p_type")
        .agg(F.count("*").alias("lines"))
        .join(tables.customer, "c_custkey")
        .groupBy(F.col("c_nationkey").alias("nation_key"), "p_type")
        .agg(F.sum("lines").alias("purchases"), F.count("*").alias("buyers"))
    )
    return (
        keep_max_totals(counts, ["nation_key"], "purchases")
        .join(tables.nation, F.col("nation_key") == F.col("n_nationkey"))
        .join(tables.region, F.col("n_regionkey") == F.col("r_regionkey"))
        .select("n_nationkey", "p_type", "n_name", "r_name", "purchases", "buyers")
    )
