"""Jobs that write a cleaned sales table or update a stored table in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.housing import cleaning
from tallyhouse.plans.parallelism import run_concurrently
from tallyhouse.plans.scratch import temporary_table
from tallyhouse.sources.sinks import get_result_path, save_results
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import require_columns

# Maps each column that an in-place update may modify to its change flag.
CHANGE_FLAGS = {"property_address": "address_filled", "sold_as_vacant": "flag_recoded"}


def open_sales_table(spark: SparkSession, path: str) -> StoredTable:
    """Open a table keyed by `unique_id`, with a single bucket because its jobs do full scans."""
    return StoredTable(spark, path, ["unique_id"], buckets=1)


def clean_table(source: DataFrame, output_dir: str) -> DataFrame:
    """Clean `source`, write it to the stored table `output_dir/sales` and return that table.

    Also writes the `missing_addresses` (null counts before and after the fill) and
    `removed_duplicates` reports. The table commit is atomic, so readers never see a partial result.
    """
    sales = require_columns(source, cleaning.REQUIRED_COLUMNS, cleaning.SALES)
    table = open_sales_table(sales.sparkSession, get_result_path(output_dir, "sales"))
    with (
        temporary_table(cleaning.with_sale_key(sales), "filled-sales") as keyed,
        temporary_table(
            cleaning.rank_duplicate_sales(keyed), "numbered-sales"
        ) as ranked,
    ):
        null_counts = _count_missing_addresses(sales, "before fill").union(
            _count_missing_addresses(keyed, "after fill")
        )
        reports = {
            "missing_addresses": null_counts,
            "removed_duplicates": cleaning.filter_duplicate_sales(ranked),
        }
        cleaned = cleaning.finish_cleaning(
            ranked.where(F.col("rn") == 1).drop("rn", "kept_id")
        )
        run_concurrently(
            sales.sparkSession,
            [
                lambda: save_results(reports, output_dir),
                lambda: table.overwrite(cleaned),
            ],
        )
    return table.read()


def update_in_place(table: StoredTable, output_dir: str) -> DataFrame:
    """Fill addresses and recode the vacancy flag in a stored raw table, writing changed rows only.

    Saves `flags_before` and `still_without_address` under `output_dir`. Returns the post-update
    values of both columns for every row, with a change flag for each column.
    """
    before = table.read().withColumn("_before", F.struct(*CHANGE_FLAGS))
    updated = cleaning.recode_vacancy(cleaning.fill_addresses(before))
    table.merge(
        updated.where(F.struct(*CHANGE_FLAGS) != F.col("_before")).drop("_before")
    )
    after = table.read()
    reports = {
        "flags_before": before.select("sold_as_vacant").distinct(),
        "still_without_address": after.where(F.col("property_address").isNull()),
    }
    save_results(reports, output_dir)
    flags = [
        (~F.col(name).eqNullSafe(F.col("_before")[name])).alias(flag)
        for name, flag in CHANGE_FLAGS.items()
    ]
    joined = after.join(before.select("unique_id", "_before"), "unique_id")
    return joined.select("unique_id", "parcel_id", *CHANGE_FLAGS, *flags)


def _count_missing_addresses(sales: DataFrame, stage: str) -> DataFrame:
    null_count = F.count_if(F.col("property_address").isNull())
    return sales.agg(F.lit(stage).alias("stage"), null_count.alias("null_addresses"))
