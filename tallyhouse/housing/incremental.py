"""Incremental maintenance of a deduplicated sales table with filled addresses.

A later batch can lower a parcel's minimum address, which changes earlier fills and therefore which
rows are duplicates. Each stored sale keeps two partial aggregates: one for rows that arrived with
an address and one for rows that were filled. A merge explodes the sales of the affected parcels
into these partial aggregates, unions them with the incoming rows and re-aggregates. Historical raw
data is never rescanned.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.housing.cleaning import SALE_KEY, convert_sale_date, fill_addresses
from tallyhouse.plans.scratch import temporary_table
from tallyhouse.sources.stored import Batch, BatchId, StoredTable, apply_batches


def merge_batches(
    spark: SparkSession, batches: Iterable[Batch], path: str
) -> DataFrame:
    """Merge batches of raw sales into the table at `path`, and return one row per sale.

    Each row has the sale's lowest `unique_id` and its source row count, `copies`. The result is
    independent of batch boundaries and batch order.
    """
    table = StoredTable(spark, path, SALE_KEY, bucket_by=["parcel_id"])
    sales = apply_batches(table, batches, _merge_batch)
    return sales.select(
        F.least("addressed.unique_id", "filled.unique_id").alias("unique_id"),
        *SALE_KEY,
        (F.col("addressed.copies") + F.col("filled.copies")).alias("copies"),
    )


def _merge_batch(table: StoredTable, raw: DataFrame, batch: BatchId) -> None:
    incoming = convert_sale_date(raw).select(
        *SALE_KEY, "unique_id", F.lit(1).alias("copies")
    )
    if not table.exists():
        table.overwrite(_aggregate_sales(incoming), batch)
        return
    with temporary_table(
        table.read_matching(raw.select("parcel_id")), "touched-sales"
    ) as existing:
        table.replace(
            existing,
            _aggregate_sales(_explode_sales(existing).unionByName(incoming)),
            batch,
        )


def _aggregate_sales(partials: DataFrame) -> DataFrame:
    def agg_if(condition: Column) -> Column:
        return F.struct(
            F.min(F.when(condition, F.col("unique_id"))).alias("unique_id"),
            F.sum(F.when(condition, F.col("copies")).otherwise(0)).alias("copies"),
        )

    filled = fill_addresses(
        partials.withColumn("had_address", F.col("property_address").isNotNull())
    )
    return filled.groupBy(*SALE_KEY).agg(
        agg_if(F.col("had_address")).alias("addressed"),
        agg_if(~F.col("had_address")).alias("filled"),
    )


def _explode_sales(sales: DataFrame) -> DataFrame:
    partials = F.array(
        F.col("addressed").withField("property_address", F.col("property_address")),
        F.col("filled").withField("property_address", F.lit(None).cast("string")),
    )
    other_key_cols = [name for name in SALE_KEY if name != "property_address"]
    return sales.select(*other_key_cols, F.inline(partials)).where(F.col("copies") > 0)
