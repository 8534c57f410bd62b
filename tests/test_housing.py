"""Tests for property sales cleaning, incremental merges, percentiles and the price model."""

from __future__ import annotations

import bisect
import math
import statistics
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.housing import (
    analysis,
    cleaning,
    incremental,
    jobs,
    pricing,
    queries,
    sql,
)
from tallyhouse.sources.stored import BatchId
from tallyhouse.sources.tables import SchemaError, load_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    largest_partition_share,
    rows,
    fetch_sql_rows,
)


@pytest.fixture
def sales(spark, awkward_dir):
    return load_table(spark, awkward_dir, cleaning.SALES)


def test_split_property_address_trims_only_when_requested(table):
    addresses_df = table(
        "property_address string", [("1 OAK ST, TOWN",), ("NO COMMA",)]
    )
    columns = ["property_street", "property_city"]
    expected = [("1 OAK ST", " TOWN"), ("NO COMMA", None)]
    assert_rows(cleaning.split_property_address(addresses_df).select(columns), expected)
    assert ("1 OAK ST", "TOWN") in rows(
        cleaning.split_property_address(addresses_df, True).select(columns)
    )


def test_owner_address_splits_from_right_on_commas_and_periods(table):
    expected = [
        ("TOWN, TN", None, "TOWN", " TN"),
        ("1 ST. JOHN RD, TOWN, TN", " JOHN RD", " TOWN", " TN"),
        ("a,b,c,d,e", None, None, None),
    ]
    owners_df = table("owner_address string", [row[:1] for row in expected])
    assert_rows(cleaning.split_owner_address(owners_df), expected)


def test_clean_table_writes_audit_and_keeps_data_on_failed_rerun(
    spark, sales, awkward_dir, tmp_path
):
    raw_df = sales.withColumnsRenamed(
        {"unique_id": "Unique_ID ", "sale_date": " SALE_DATE"}
    )
    jobs.clean_table(raw_df, str(tmp_path))
    duplicates_df = spark.read.parquet(str(tmp_path / "removed_duplicates"))
    assert_matches_sql(duplicates_df, awkward_dir, sql.DUPLICATE_ROWS)
    [(nulls_before, nulls_after)] = fetch_sql_rows(
        awkward_dir,
        f"""SELECT count(*) - count(property_address), count(*) - count(filled)
            FROM (SELECT property_address, {sql.FILLED_ADDRESS} AS filled FROM housing)""",
    )
    null_counts_df = spark.read.parquet(str(tmp_path / "missing_addresses"))
    assert_rows(
        null_counts_df, [("before fill", nulls_before), ("after fill", nulls_after)]
    )

    failing_df = sales.withColumn(
        "bedrooms", F.expr("if(unique_id < 0, raise_error('lost'), 1)")
    )
    with pytest.raises(PySparkException):
        jobs.clean_table(failing_df, str(tmp_path))
    stored_df = jobs.open_sales_table(spark, str(tmp_path / "sales")).read()
    assert_matches_sql(stored_df, awkward_dir, sql.CLEAN_TABLE)


def test_clean_table_raises_on_missing_required_column(sales, tmp_path):
    with pytest.raises(SchemaError, match="parcel_id is missing"):
        jobs.clean_table(sales.drop("parcel_id"), str(tmp_path))


def test_update_in_place_preserves_other_columns_and_is_idempotent(
    spark, sales, tmp_path
):
    sales_table = jobs.open_sales_table(spark, str(tmp_path / "sales"))
    sales_table.overwrite(sales)
    jobs.update_in_place(sales_table, str(tmp_path))
    flags_df = spark.read.parquet(str(tmp_path / "flags_before"))
    assert_rows(flags_df, set(rows(sales.select("sold_as_vacant"))))
    unfilled_df = spark.read.parquet(str(tmp_path / "still_without_address"))
    assert_rows(unfilled_df, rows(sales_table.read().where("property_address IS NULL")))
    assert_rows(
        sales_table.read().drop(*jobs.CHANGE_FLAGS),
        rows(sales.drop(*jobs.CHANGE_FLAGS)),
    )
    rerun_df = jobs.update_in_place(sales_table, str(tmp_path))
    assert rerun_df.where("address_filled OR flag_recoded").isEmpty()


def test_later_batch_recomputes_address_fill_and_deduplication(spark, table, tmp_path):
    def merge_batch(batch_name, *records):
        raw_df = table("unique_id bigint, property_address string", records).selectExpr(
            "*", "'p' AS parcel_id", "1 AS sale_price", "'deed' AS legal_reference"
        )
        batch = BatchId(batch_name), raw_df.withColumn(
            "sale_date", F.lit(datetime(2020, 1, 1, 12))
        )
        merged_df = incremental.merge_batches(spark, [batch], str(tmp_path))
        return merged_df.select("unique_id", "property_address", "copies")

    assert_rows(merge_batch("blank", (5, None)), [(5, None, 1)])
    assert_rows(merge_batch("fills and joins", (7, "b")), [(5, "b", 2)])
    assert_rows(
        merge_batch("refills and displaces", (2, "a")), [(2, "a", 2), (7, "b", 1)]
    )
    assert_rows(merge_batch("fills and joins", (7, "b")), [(2, "a", 2), (7, "b", 1)])


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir", "empty_dir"])
def test_percentiles_are_observed_prices_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    prices_sql = "SELECT land_use, list(sale_price ORDER BY sale_price) FROM housing"
    prices = dict(
        fetch_sql_rows(
            data_dir, f"{prices_sql} WHERE sale_price IS NOT NULL GROUP BY 1"
        )
    )
    estimates = rows(queries.price_percentiles(spark, data_dir))
    assert len(estimates) == len(prices) * len(analysis.PRICE_PERCENTILES)
    for land_use, percentile, count, price in estimates:
        group_prices = prices[land_use]
        min_rank = bisect.bisect_left(group_prices, price) + 1
        max_rank = bisect.bisect_right(group_prices, price)
        tolerance = 0.01 * count + 1
        assert count == len(group_prices) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_percentiles_preserve_decimal_precision(table):
    price = Decimal("9999999999999999.99")
    df = table("land_use string, sale_price decimal(18,2)", [("x", price)])
    assert_rows(analysis.estimate_price_percentiles(df, [50]), [("x", 50, 1, price)])


def test_price_model_beats_median_baseline_on_holdout(spark, large_dir):
    training_sql = "FROM housing WHERE sale_price > 0 AND sale_date < DATE '2022-01-01'"
    [(median,)] = fetch_sql_rows(
        large_dir, f"SELECT median(sale_price::DOUBLE) {training_sql}"
    )
    holdout_rows = queries.price_estimates(spark, large_dir).collect()

    def mean_abs_log_error(predict):
        ratios = [predict(row) / float(row.sale_price) for row in holdout_rows]
        return statistics.mean(abs(math.log(ratio)) for ratio in ratios)

    assert mean_abs_log_error(
        lambda row: row.predicted_price
    ) <= 0.65 * mean_abs_log_error(lambda row: median)


def test_price_model_scores_all_holdout_sales_without_target_leakage(sales):
    is_holdout = F.col("sale_date") >= F.lit("2022-01-01").cast("timestamp_ntz")
    estimates = dict(pricing.estimate_prices(sales).drop("sale_price").collect())
    assert len(estimates) == sales.where(is_holdout & (F.col("sale_price") > 0)).count()
    assert all(0 < estimate < math.inf for estimate in estimates.values())
    inflated_df = sales.withColumn(
        "sale_price", F.col("sale_price") * F.when(is_holdout, 9).otherwise(1)
    )
    rerun_estimates = dict(
        pricing.estimate_prices(inflated_df).drop("sale_price").collect()
    )
    assert rerun_estimates == pytest.approx(estimates)
    assert pricing.estimate_prices(sales.where(is_holdout)).isEmpty()


def test_price_model_extrapolates_beyond_training_range(spark, sales):
    columns = {
        "unique_id": F.col("id"),
        "sale_date": F.expr(
            "if(id < 40, timestamp_ntz'2021-06-01', timestamp_ntz'2022-06-01')"
        ),
        "bedrooms": F.expr("int(if(id < 40, 31 + id, 500))"),
        "sale_price": F.expr("cast(1000 * (31 + id) AS decimal(18,2))"),
    }
    synthetic_df = spark.range(41).withColumns(columns).to(sales.schema)
    [estimate] = pricing.estimate_prices(synthetic_df, category_slots=1).collect()
    assert estimate.predicted_price == pytest.approx(500_000, rel=0.1)


def test_address_proposals_for_hot_parcel_scale_linearly_without_skew(
    spark, as_if_large
):
    address_expr = (
        "CASE id % 4 WHEN 0 THEN 'first' WHEN 1 THEN 'second' END AS property_address"
    )
    ids_df = spark.range(40_000, numPartitions=32)
    parcel_df = ids_df.selectExpr("id AS unique_id", "'P' AS parcel_id", address_expr)
    proposals_df = cleaning.propose_addresses(parcel_df)
    counts_df = proposals_df.groupBy("proposed_address", "peers").count()
    assert_rows(counts_df, [("first", 10_000, 20_000), ("second", 10_000, 20_000)])
    assert largest_partition_share(proposals_df) < 0.2
