"""Property sales queries over a data directory. Any saved output goes to shared scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.housing import analysis, cleaning, incremental, jobs, pricing
from tallyhouse.operators.profiling import profile_columns
from tallyhouse.plans.scratch import materialize, scratch_folder
from tallyhouse.sources.stored import split_backfill_batches
from tallyhouse.sources.tables import load_table


def _load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, cleaning.SALES)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the sales end to end, store them and return the stored table."""
    return jobs.clean_table(
        _load_sales(spark, data_dir), scratch_folder(spark, "clean-sales")
    )


def cleaned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning steps as one lazy plan, without writing tables or reports."""
    keyed = cleaning.with_sale_key(_load_sales(spark, data_dir))
    return cleaning.finish_cleaning(cleaning.deduplicate_sales(keyed))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and distinct count of each raw column."""
    return profile_columns(_load_sales(spark, data_dir), distinct=True)


def sale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales with their timestamps truncated to dates."""
    return cleaning.convert_sale_date(_load_sales(spark, data_dir))


def property_address_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property address with its parsed street and city."""
    addresses = _load_sales(spark, data_dir).select("unique_id", "property_address")
    return cleaning.split_property_address(addresses)


def owner_address_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner address with its parsed street, city and state."""
    addresses = _load_sales(spark, data_dir).select("unique_id", "owner_address")
    return cleaning.split_owner_address(addresses)


def vacancy_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recoded vacancy flag for each sale."""
    return cleaning.recode_vacancy(_load_sales(spark, data_dir)).select(
        "unique_id", "sold_as_vacant"
    )


def address_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each null-address sale with each distinct address of its parcel."""
    return cleaning.propose_addresses(_load_sales(spark, data_dir))


def address_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each null-address sale with every other sale of its parcel."""
    return cleaning.find_address_candidates(_load_sales(spark, data_dir))


def update_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill addresses and recode flags in a stored copy of the sales, and report the changes."""
    scratch_dir = scratch_folder(spark, "updated-sales")
    table = jobs.open_sales_table(spark, f"{scratch_dir}/sales")
    table.overwrite(_load_sales(spark, data_dir))
    return jobs.update_in_place(table, scratch_dir)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicates that cleaning would drop, each with the id of the retained row."""
    keyed = cleaning.with_sale_key(_load_sales(spark, data_dir)).select(
        "unique_id", *cleaning.SALE_KEY
    )
    return cleaning.filter_duplicate_sales(
        cleaning.rank_duplicate_sales(materialize(keyed, "sale-keys"))
    )


def incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the deduplicated, address-filled sales table in batches, and return it."""
    batches = split_backfill_batches(_load_sales(spark, data_dir), ["unique_id"])
    return incremental.merge_batches(
        spark, batches, scratch_folder(spark, "merged-sales")
    )


def city_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sale counts, vacant sale counts and prices by city and year."""
    return analysis.aggregate_city_prices(_load_sales(spark, data_dir))


def price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per land use."""
    return analysis.estimate_price_percentiles(_load_sales(spark, data_dir))


def linked_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group parcels linked by shared addresses to find properties with multiple ids."""
    return analysis.group_linked_parcels(_load_sales(spark, data_dir))


def price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices from 2022 onwards with a model trained on earlier sales."""
    return pricing.estimate_prices(_load_sales(spark, data_dir))
