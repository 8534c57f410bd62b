"""Monthly customer activity and cohort metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.numbers import percent
from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.plans.parallelism import coalesce_scan


def active_customers(orders: DataFrame) -> DataFrame:
    """Count orders and estimate distinct customers and visits per `yyyy-MM` period and for `all`.

    A visit is one customer on one day. The estimates use HyperLogLog sketches to avoid shuffling
    orders, and the overall row merges the monthly sketches. Order counts are exact.
    """
    monthly_sketches = (
        coalesce_scan(orders)
        .where(all_not_null(["customer_id", "order_date"]))
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count("*").alias("order_count"),
            distinct_sketch("customer_id").alias("customers"),
            distinct_sketch("customer_id", "order_date").alias("visits"),
        )
    )
    overall = monthly_sketches.agg(
        F.lit("all").alias("period"),
        F.coalesce(F.sum("order_count"), F.lit(0)).alias("order_count"),
        F.hll_union_agg("customers").alias("customers"),
        F.hll_union_agg("visits").alias("visits"),
    )
    monthly = monthly_sketches.withColumn(
        "period", F.date_format("month", "yyyy-MM")
    ).drop("month")
    estimates = {name: F.hll_sketch_estimate(name) for name in ("customers", "visits")}
    return overall.unionByName(monthly).withColumns(estimates)


def member_cohorts(orders: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Compute member activity and spend by cohort (first join month) and month offset.

    Every dated member order counts towards visits, but only priced items add to spend. Orders are
    pre-aggregated to one row per customer and month, with visit days as a bitset, before the join
    with members.
    """
    by_member = members.where(all_not_null(["customer_id", "join_date"])).groupBy(
        "customer_id"
    )
    cohorts = by_member.agg(F.trunc(F.min("join_date"), "month").alias("cohort"))
    valid_orders = orders.where(all_not_null(["customer_id", "order_date"])).join(
        menu, "product_id", "left"
    )
    monthly = valid_orders.groupBy(
        "customer_id", F.trunc("order_date", "month").alias("month")
    ).agg(
        F.bit_count(F.bit_or(F.expr("shiftleft(1L, day(order_date))"))).alias("visits"),
        F.sum(F.zeroifnull("price")).alias("spent"),
    )
    month_offset = F.months_between("month", "cohort").cast("int").alias("month_offset")
    by_cohort_offset = monthly.join(cohorts, "customer_id").groupBy(
        "cohort", month_offset
    )
    activity = by_cohort_offset.agg(
        F.count("*").alias("active_members"),
        F.sum("visits").alias("visits"),
        F.sum("spent").alias("amount_spent"),
    )
    cohort_sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    return activity.join(cohort_sizes, "cohort").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        "month_offset",
        "cohort_size",
        "active_members",
        percent("active_members", "cohort_size").alias("active_percent"),
        "visits",
        "amount_spent",
    )
