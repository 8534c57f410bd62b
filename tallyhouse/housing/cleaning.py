"""Cleaning transformations for raw property sales.

Each transformation takes and returns a DataFrame, passing unrelated columns through unchanged.
Only `unique_id` is required to be unique and non-null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import quoted
from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.text import (
    after_first,
    before_first,
    split_part_from_right,
    recode,
)
from tallyhouse.operators.editing import fill_nulls_from_group, number_duplicates
from tallyhouse.operators.joins import join_facts, self_join_on_key
from tallyhouse.operators.ranking import first_per_key

SALES = "housing"

REQUIRED_COLUMNS = (
    "unique_id",
    "parcel_id",
    "property_address",
    "sale_date",
    "sale_price",
    "legal_reference",
    "sold_as_vacant",
    "owner_address",
    "tax_district",
)

# Deduplication key: rows that match on these columns after the address fill are the same sale.
SALE_KEY = [
    "parcel_id",
    "property_address",
    "sale_price",
    "sale_date_converted",
    "legal_reference",
]

VACANCY_CODES = {"Yes": "Y", "No": "N"}


def convert_sale_date(sales: DataFrame) -> DataFrame:
    """Parse `sale_date` as a date and rename it to `sale_date_converted`."""
    parsed = sales.withColumn("sale_date", parse_date("sale_date"))
    return parsed.withColumnRenamed("sale_date", "sale_date_converted")


def fill_addresses(sales: DataFrame) -> DataFrame:
    """Fill null addresses with the minimum address recorded for the same parcel."""
    return fill_nulls_from_group(sales, "parcel_id", "property_address", "unique_id")


def find_address_candidates(sales: DataFrame) -> DataFrame:
    """Preview the fill by pairing each null-address sale with every other sale of its parcel."""
    addresses = sales.select("unique_id", "parcel_id", "property_address")
    pairs = self_join_on_key(
        addresses, "parcel_id", "unique_id", F.col("property_address").isNull()
    )
    return pairs.select(
        "row.unique_id",
        F.col("peer.unique_id").alias("peer_id"),
        "row.parcel_id",
        F.col("peer.property_address").alias("proposed_address"),
    )


def propose_addresses(sales: DataFrame) -> DataFrame:
    """Pair each null-address sale with each distinct address of its parcel.

    `peers` counts the parcel's sales with that address. Unlike `find_address_candidates`, the
    output grows with a parcel's distinct addresses rather than quadratically with its sales.
    """
    address = F.col("property_address")
    grouped = sales.where(address.isNotNull()).groupBy(
        "parcel_id", address.alias("proposed_address")
    )
    missing_address = sales.where(address.isNull()).select("unique_id", "parcel_id")
    return join_facts(
        missing_address, grouped.agg(F.count("*").alias("peers")), ["parcel_id"]
    )


def split_property_address(sales: DataFrame, trim: bool = False) -> DataFrame:
    """Add street and city columns by splitting `property_address` on its first comma."""
    parts = {
        "property_street": before_first("property_address", ","),
        "property_city": after_first("property_address", ","),
    }
    return _with_address_parts(sales, parts, trim)


def split_owner_address(sales: DataFrame, trim: bool = False) -> DataFrame:
    """Add the owner's street, city and state from the last three comma- or dot-delimited parts."""
    dot_delimited = F.translate("owner_address", ",", ".")
    positions = {"owner_street": 3, "owner_city": 2, "owner_state": 1}
    parts = {
        name: split_part_from_right(dot_delimited, ".", pos)
        for name, pos in positions.items()
    }
    return _with_address_parts(sales, parts, trim)


def vacancy_code() -> Column:
    """Return `sold_as_vacant` with `Yes` and `No` mapped to `Y` and `N`."""
    return recode("sold_as_vacant", VACANCY_CODES)


def recode_vacancy(sales: DataFrame) -> DataFrame:
    """Replace `sold_as_vacant` with its `vacancy_code`."""
    return sales.withColumn("sold_as_vacant", vacancy_code())


def with_sale_key(sales: DataFrame) -> DataFrame:
    """Convert dates and fill addresses so that duplicate sales match on `SALE_KEY`."""
    return fill_addresses(convert_sale_date(sales))


def deduplicate_sales(keyed: DataFrame) -> DataFrame:
    """Keep the row with the lowest id for each sale. Expects the output of `with_sale_key`."""
    return first_per_key(keyed, SALE_KEY, ["unique_id"])


def rank_duplicate_sales(keyed: DataFrame) -> DataFrame:
    """Add the row number (`rn`) and the lowest id (`kept_id`) within each `SALE_KEY` group."""
    return number_duplicates(keyed, SALE_KEY, "unique_id")


def filter_duplicate_sales(ranked: DataFrame) -> DataFrame:
    """Return the rows from `rank_duplicate_sales` that `deduplicate_sales` would drop."""
    return ranked.where(F.col("rn") > 1).select("unique_id", "kept_id", "rn", *SALE_KEY)


def finish_cleaning(keyed: DataFrame) -> DataFrame:
    """Split both addresses, recode the vacancy flag and drop the columns no longer needed."""
    cleaned = (
        keyed.drop("tax_district")
        .transform(recode_vacancy)
        .transform(split_property_address)
        .transform(split_owner_address)
        .drop("property_address", "owner_address")
    )
    leading_cols = [
        "unique_id",
        "parcel_id",
        "sale_date_converted",
        "sale_price",
        "legal_reference",
        "sold_as_vacant",
        *[name for name in cleaned.columns if name not in keyed.columns],
    ]
    return cleaned.select(
        *leading_cols, *map(quoted, cleaned.drop(*leading_cols).columns)
    )


def _with_address_parts(
    sales: DataFrame, parts: dict[str, Column], trim: bool
) -> DataFrame:
    return sales.withColumns(
        {name: F.trim(part) if trim else part for name, part in parts.items()}
    )
