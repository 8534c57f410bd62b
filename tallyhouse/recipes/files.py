"""Recipes for reading and writing tables and files. All output goes to shared scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cricket import sql as cricket_sql
from tallyhouse.cricket.jobs import MATCH_FILE, MATCH_HEADER
from tallyhouse.epidemic.sql import parse_integer_sql
from tallyhouse.plans.scratch import materialize, scratch_folder
from tallyhouse.snapshots import sql as snapshots_sql
from tallyhouse.snapshots.layout import NEW_FILE, parse_rows
from tallyhouse.sources import sinks
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.delimited import read_csv
from tallyhouse.sources.lines import read_numbered_lines, restored_files, scan_lines
from tallyhouse.sources.tables import load_table


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows and columns of the track catalogue."""
    return load_table(spark, data_dir, "store_tracks")


CATALOGUE_SQL = "SELECT * FROM store_tracks"


def typed_match_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw match CSV, casting ID, date and margin and handling multiple null markers."""
    types = {"id": "bigint", "date": "date", "result_margin": "double"}
    with restored_files(load_table(spark, data_dir, "file_lines"), MATCH_FILE) as [
        path
    ]:
        return read_csv(
            spark, path, types, header=MATCH_HEADER, multi_line=False
        ).records


TYPED_MATCH_EXPORT_SQL = f"""
SELECT {parse_integer_sql("f[1]", "BIGINT")} AS id, f[2] AS city,
       {cricket_sql.parse_iso_date_sql("trim(f[3], ' ')")} AS date, f[4] AS player_of_match,
       f[5] AS venue, f[6] AS team1, f[7] AS team2, f[8] AS toss_winner, f[9] AS toss_decision,
       f[10] AS winner, f[11] AS result, try_cast(f[12] AS DOUBLE) AS result_margin
FROM ({cricket_sql.CSV_RECORDS})
"""


def repaired_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw new extract, padding or truncating each row to 31 string fields."""
    with restored_files(load_table(spark, data_dir, "file_lines"), NEW_FILE) as [path]:
        return materialize(
            parse_rows(scan_lines(spark, path).select("line_text")), "extract"
        )


REPAIRED_EXTRACT_SQL = f"""
SELECT * EXCLUDE (file_name, line_no) FROM ({snapshots_sql.ROWS}) WHERE file_name = 'new.DETAIL'
"""


def loaded_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast vaccination counts from strings and load them into a table with an explicit schema.

    Missing counts load as null. Rows that fail to parse go to `rejected_doses` with a reason.
    """
    reports = load_table(spark, data_dir, "epi_vaccinations")
    namespace = Namespace(
        spark, "tallyhouse_epidemic", scratch_folder(spark, "epidemic-tables")
    )
    namespace.create_table(
        "doses", "location_name string, report_date date, new_vaccinations long"
    )
    rejected_rows = namespace.append_readable("doses", reports)
    namespace.create_table("rejected_doses", rejected_rows.schema.toNullable().toDDL())
    namespace.append("rejected_doses", rejected_rows)
    return namespace.read("doses")


LOADED_VACCINATIONS_SQL = f"""
SELECT location_name, report_date, doses AS new_vaccinations
FROM (SELECT *, {parse_integer_sql("new_vaccinations", "BIGINT")} AS doses FROM epi_vaccinations)
WHERE doses IS NOT NULL OR new_vaccinations IS NULL
"""


def addresses_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip addresses through CSV, preserving commas, quotes and spaces; '' becomes null."""
    sales = load_table(spark, data_dir, "housing")
    addresses = sales.select("unique_id", "property_address", "owner_address")
    path = scratch_folder(spark, "addresses")
    sinks.write_csv(addresses, path)
    return spark.read.csv(
        path, addresses.schema, header=True, escape='"', multiLine=True
    )


ADDRESSES_CSV_ROUND_TRIP_SQL = """
SELECT unique_id, nullif(property_address, '') AS property_address,
       nullif(owner_address, '') AS owner_address
FROM housing
"""


def sorted_scorecard_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export deliveries to TSV in playing order and read the lines back."""
    cols = ["match_id", "inning", "over_no", "ball_no", "batsman_runs", "extra_runs"]
    path = scratch_folder(spark, "scorecard")
    sinks.write_sorted_tsv(
        load_table(spark, data_dir, "cricket_deliveries"), path, cols, cols
    )
    return read_numbered_lines(spark, path)


SORTED_SCORECARD_LINES_SQL = """
SELECT row_number() OVER (ORDER BY match_id, inning, over_no, ball_no,
                                   batsman_runs NULLS FIRST, extra_runs NULLS FIRST) AS line_no,
       concat_ws(chr(9), match_id, inning, over_no, ball_no, concat(batsman_runs),
                 concat(extra_runs)) AS line_text
FROM cricket_deliveries
"""


def exported_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export tracks to Parquet with user-friendly column names and read them back."""
    tracks = load_table(spark, data_dir, "store_tracks")
    path = scratch_folder(spark, "playlist")
    records = tracks.select("track_name", "artist_name", "genre_name")
    sinks.export_records(records, path, ["title", "artist", "genre"], "parquet")
    return spark.read.parquet(path)


EXPORTED_PLAYLIST_SQL = """
SELECT track_name AS title, artist_name AS artist, genre_name AS genre FROM store_tracks
"""
