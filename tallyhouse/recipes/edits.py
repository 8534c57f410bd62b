"""DataFrame equivalents of SQL ALTER, UPDATE and DELETE. Each returns a new DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import recode
from tallyhouse.housing.sql import FILLED_ADDRESS
from tallyhouse.operators import editing
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.sources.tables import load_table


def with_building_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a typed column with each building's age at the time of sale."""
    age = F.year("sale_date").cast("bigint") - F.col("year_built")
    return editing.add_column(
        load_table(spark, data_dir, "housing"), "age_at_sale", "bigint", age
    )


WITH_BUILDING_AGE_SQL = (
    "SELECT *, year(sale_date) - year_built AS age_at_sale FROM housing"
)


def winners_listed_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap the teams where `team2` won, evaluating both updates against the original row."""
    updates = {"team1": F.col("team2"), "team2": F.col("team1")}
    matches = load_table(spark, data_dir, "cricket_matches")
    return editing.update_columns(
        matches, updates, where=F.col("winner") == F.col("team2")
    )


WINNERS_LISTED_FIRST_SQL = """
SELECT * REPLACE (CASE WHEN winner = team2 THEN team2 ELSE team1 END AS team1,
                  CASE WHEN winner = team2 THEN team1 ELSE team2 END AS team2)
FROM cricket_matches
"""


def sales_without_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the address and tax district columns from the sales table."""
    sales = load_table(spark, data_dir, "housing")
    return sales.drop("owner_address", "property_address", "tax_district")


SALES_WITHOUT_ADDRESSES_SQL = """
SELECT * EXCLUDE (owner_address, property_address, tax_district) FROM housing
"""


def toss_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map toss decisions to descriptive labels, leaving unmapped values unchanged."""
    choice = recode("toss_decision", {"bat": "batted first", "field": "bowled first"})
    matches = load_table(spark, data_dir, "cricket_matches")
    return matches.select("match_id", choice.alias("toss_choice"))


TOSS_CHOICES_SQL = """
SELECT match_id, CASE lower(rtrim(toss_decision, ' ')) WHEN 'bat' THEN 'batted first'
                 WHEN 'field' THEN 'bowled first' ELSE toss_decision END AS toss_choice
FROM cricket_matches
"""


def labelled_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label abandoned matches by filling nulls with per-column defaults."""
    labels = {"winner": "No winner", "result_type": "No result"}
    return (
        load_table(spark, data_dir, "cricket_matches")
        .select("match_id", *labels)
        .fillna(labels)
    )


LABELLED_RESULTS_SQL = """
SELECT match_id, coalesce(winner, 'No winner') AS winner,
       coalesce(result_type, 'No result') AS result_type
FROM cricket_matches
"""


def filled_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null property addresses from other sales of the same parcel."""
    sales = load_table(spark, data_dir, "housing")
    addresses = sales.select("unique_id", "parcel_id", "property_address")
    return editing.fill_nulls_from_group(
        addresses, "parcel_id", "property_address", "unique_id"
    )


FILLED_ADDRESSES_SQL = f"""
SELECT unique_id, parcel_id, {FILLED_ADDRESS} AS property_address FROM housing
"""


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate tracks by artist and title, excluding the first occurrence."""
    key_cols = ["artist_id", "track_name"]
    tracks = load_table(spark, data_dir, "store_tracks").select("track_id", *key_cols)
    return editing.find_duplicates(tracks, key_cols, "track_id")


DUPLICATE_TITLES_SQL = """
SELECT track_id, artist_id, track_name, min(track_id) OVER title AS kept_id,
       row_number() OVER title AS rn
FROM store_tracks WINDOW title AS (PARTITION BY artist_id, track_name ORDER BY track_id)
QUALIFY rn > 1
"""


def deduplicated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate tracks by artist and title, keeping the lowest track ID."""
    tracks = load_table(spark, data_dir, "store_tracks")
    return first_per_key(tracks, ["artist_id", "track_name"], ["track_id"])


DEDUPLICATED_TITLES_SQL = """
SELECT * FROM store_tracks
QUALIFY row_number() OVER (PARTITION BY artist_id, track_name ORDER BY track_id) = 1
"""
