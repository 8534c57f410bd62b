"""Price aggregations and parcel grouping over the sales table."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import after_first
from tallyhouse.housing import cleaning
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import null_safe_join, with_group_stats
from tallyhouse.operators.statistics import median_of_counts
from tallyhouse.plans.parallelism import coalesce_scan
from tallyhouse.plans.scratch import materialize

PRICE_PERCENTILES = (5, 25, 50, 75, 95)

# A KLL sketch of this size has a rank error of about 0.1%.
QUANTILE_SKETCH_SIZE = 2000


def normalised_city() -> Column:
    """Extract the trimmed, ASCII-uppercased city from `property_address`, or null if missing."""
    city = F.trim(after_first("property_address", ","))
    return F.nullif(
        F.translate(city, string.ascii_lowercase, string.ascii_uppercase), F.lit("")
    )


def aggregate_city_prices(sales: DataFrame) -> DataFrame:
    """Aggregate cleaned sales by city and year.

    Returns the sale count, vacant sale count, total price and exact median price.
    """
    group_cols = ["city", "sale_year"]
    keyed = cleaning.with_sale_key(sales).select(
        "unique_id", *cleaning.SALE_KEY, "sold_as_vacant"
    )
    price_counts = materialize(
        cleaning.deduplicate_sales(keyed)
        .withColumns(
            {"city": normalised_city(), "sale_year": F.year("sale_date_converted")}
        )
        .groupBy(*group_cols, "sale_price")
        .agg(
            F.count("*").alias("sales"),
            F.count_if(cleaning.vacancy_code() == "Y").alias("vacant"),
            F.sum("sale_price").alias("amount"),
        ),
        "price-counts",
    )
    totals = price_counts.groupBy(*group_cols).agg(
        F.sum("sales").alias("sale_count"),
        F.sum("vacant").alias("vacant_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_price"),
    )
    medians = median_of_counts(price_counts, group_cols, "sale_price", "sales")
    summary = null_safe_join(totals, medians, group_cols, "left")
    return summary.withColumnRenamed("median", "median_price")


def estimate_price_percentiles(
    sales: DataFrame, percentiles: Sequence[int] = PRICE_PERCENTILES
) -> DataFrame:
    """Estimate price percentiles per land use. Each estimate is an observed sale price.

    The sketch stores integer cents because a double cannot represent every price exactly.
    """
    cents = (F.col("sale_price") * 100).cast("bigint")
    sketch = F.kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE)
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    return (
        coalesce_scan(sales)
        .where(F.col("sale_price").isNotNull())
        .groupBy("land_use")
        .agg(F.count("*").alias("sale_count"), sketch.alias("sketch"))
        .select("*", F.posexplode(F.kll_sketch_get_quantile_bigint("sketch", ranks)))
        .select(
            "land_use",
            F.lit(list(percentiles))[F.col("pos")].alias("percentile"),
            "sale_count",
            (F.col("col").cast("decimal(20,0)") / 100)
            .cast("decimal(18,2)")
            .alias("price"),
        )
    )


def group_linked_parcels(sales: DataFrame) -> DataFrame:
    """Group parcels into connected components linked by shared addresses.

    The group id is the smallest parcel id in the component. Each parcel is linked only to the
    smallest parcel id at its address, so a common address yields a star graph instead of all pairs.
    """
    parcels = sales.where(F.col("parcel_id").isNotNull())
    addresses = parcels.where(F.col("property_address") != "").select(
        "parcel_id", "property_address"
    )
    hub_agg = {"hub": F.min("parcel_id")}
    edges = with_group_stats(
        addresses.distinct(), ["property_address"], hub_agg, ["parcel_id"]
    )
    components = connected_components(edges.select("parcel_id", "hub")).toDF(
        "parcel_id", "group_id"
    )
    members = components.union(components.select("group_id", "group_id").distinct())
    with_sizes = with_group_stats(
        members, ["group_id"], {"group_size": F.count("*")}, ["parcel_id"]
    )
    all_parcels = parcels.select("parcel_id").distinct()
    return all_parcels.join(with_sizes, "parcel_id", "left").select(
        "parcel_id",
        F.coalesce("group_id", "parcel_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
