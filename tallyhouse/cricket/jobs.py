"""Jobs that ingest raw match or delivery files and save their results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cricket import deliveries as by_ball
from tallyhouse.cricket import matches as by_match
from tallyhouse.cricket.tables import DELIVERIES, MATCHES, SCHEMAS
from tallyhouse.functions.dates import parse_iso_date
from tallyhouse.functions.text import regexp_full_match
from tallyhouse.operators.merging import merge_with_origin, initialize_with_origin
from tallyhouse.operators.profiling import table_shapes
from tallyhouse.operators.ranking import last_per_key, top_k_rows
from tallyhouse.plans.parallelism import run_concurrently
from tallyhouse.plans.scratch import temporary_table
from tallyhouse.sources import delimited
from tallyhouse.sources.lines import assign_row_numbers, scan_lines
from tallyhouse.sources.sinks import (
    ResultSource,
    get_result_path,
    save_results,
    write_parquet,
)
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import parse_column_types, require_schema

MATCH_FILE = "matches.csv"

# Match export header. Its fields map to the match table's columns by position.
MATCH_HEADER = (
    "id,city,date,player_of_match,venue,team1,team2,"
    "toss_winner,toss_decision,winner,result,result_margin"
).split(",")
HEADER_PREFIX = "id,"


def explore_matches(spark: SparkSession, csv_path: str, output_dir: str) -> DataFrame:
    """Analyse a match export, save all table and chart data, and return the frequency tables.

    Lines that are not valid 12-field CSV records are saved as `rejected_lines`.
    """
    with temporary_table(
        _parse_export_lines(scan_lines(spark, csv_path)), "match-records"
    ) as records:
        types = parse_column_types(SCHEMAS[MATCHES])
        numbered_df = assign_row_numbers(records)
        results = {
            "rejected_lines": delimited.rejected(numbered_df),
            "first_records": top_k_rows(
                delimited.cast_records(numbered_df, types), ["line_no"], 5
            ),
            **_build_match_reports(
                delimited.cast_records(records, types).drop("line_no")
            ),
        }
        return save_results(results, output_dir)["frequencies"]


def load_exports(
    spark: SparkSession, csv_paths: Sequence[str], output_dir: str
) -> DataFrame:
    """Union match exports that differ in column order or count, and return the `matches` table.

    Columns are resolved by name, and quoted fields may span lines. Extra columns and each record's
    `source_file` are preserved. Also saves a `files` report, the `explore_matches` results, and a
    `quarantine` table of records that are malformed or have a non-numeric id or margin.
    """
    types = parse_column_types(SCHEMAS[MATCHES])
    parsed = delimited.read_csv_by_header(
        spark, csv_paths, dict(zip(MATCH_HEADER, types.values()))
    )
    extra_cols = parsed.records.columns[len(types) :]
    extra_cols = [
        f"{name}_extra" if name.lower() in types else name for name in extra_cols
    ]
    tables = {
        "matches": parsed.records.toDF(*types, *extra_cols),
        "quarantine": parsed.rejected,
    }
    combined_df = save_results(tables | {"files": parsed.files}, output_dir)["matches"]
    matches = combined_df.select(*types)
    first_records = top_k_rows(matches, ["match_id"], 5)
    save_results(
        {"first_records": first_records, **_build_match_reports(matches)}, output_dir
    )
    return combined_df


def profile_match_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Infer the schema of a match export, save its typed `records`, and return the profile.

    Column names come from the file's first 12-field header, falling back to `MATCH_HEADER`.
    """
    header = (
        delimited.read_header(lines, HEADER_PREFIX, len(MATCH_HEADER)) or MATCH_HEADER
    )
    profile_path = get_result_path(output_dir, "profile")
    with temporary_table(
        _parse_export_lines(lines, header), "match-records"
    ) as records:
        profile = write_parquet(delimited.profile_csv(records, header), profile_path)
        typed_df = delimited.cast_records(
            records, delimited.collect_inferred_types(profile)
        ).drop("line_no")
        save_results(
            {"records": typed_df, "rejected_lines": delimited.rejected(records)},
            output_dir,
        )
    return profile


def open_match_table(matches: DataFrame, path: str) -> StoredTable:
    """Open the match table at `path`, initialising it from `matches` if it does not exist."""
    table = StoredTable(matches.sparkSession, path, ["match_id"])
    initialize_with_origin(table, require_schema(matches, SCHEMAS[MATCHES], MATCHES))
    return table


def upsert_matches(table: StoredTable, lines: DataFrame, output_dir: str) -> DataFrame:
    """Validate and upsert the lines of a match export, and return the updated table.

    The last valid record per id replaces that match's entire row. Invalid lines are saved under
    `output_dir` as `quarantine`, with a reject reason. The upsert is idempotent.
    """
    validated_df = _parse_export_lines(lines).withColumn(
        "reject_reason", F.coalesce("reject_reason", _validation_error())
    )
    with temporary_table(validated_df, "match-records") as records:
        matches = delimited.cast_records(records, parse_column_types(SCHEMAS[MATCHES]))
        latest_df = last_per_key(matches, ["match_id"], ["line_no"]).drop("line_no")
        write_tasks = [
            lambda: save_results(
                {"quarantine": delimited.rejected(records)}, output_dir
            ),
            lambda: merge_with_origin(table, latest_df, "updated"),
        ]
        run_concurrently(lines.sparkSession, write_tasks)
    return table.read()


def clean_deliveries(
    spark: SparkSession,
    source: DataFrame | str,
    output_dir: str,
    match_id: int | None = None,
) -> DataFrame:
    """Fill nulls in deliveries with default labels, save the table and summaries, and return it.

    `source` is a DataFrame or the path of a CSV file with a header, in which only `NA` is parsed
    as null. If given, `match_id` filters the innings breakdown to that match.
    """
    results = {}
    if isinstance(source, str):
        types = parse_column_types(SCHEMAS[DELIVERIES])
        parsed = delimited.read_csv(spark, source, types, null_tokens=("NA",))
        source, results["rejected_lines"], results["misfit_lines"] = parsed
    deliveries = require_schema(source, SCHEMAS[DELIVERIES], DELIVERIES)
    results |= {
        "deliveries": by_ball.fill_labels(deliveries),
        "shape": table_shapes({DELIVERIES: deliveries}),
        "null_counts": by_ball.profile_nulls(deliveries),
        "without_bowling_team": by_ball.without_bowling_team(deliveries),
        "frequencies": by_ball.frequencies(deliveries),
        "counts_by_match": by_ball.counts_by_match(deliveries),
        "innings_breakdown": by_ball.innings_breakdown(deliveries, match_id),
    }
    return save_results(results, output_dir)["deliveries"]


def _build_match_reports(matches: DataFrame) -> dict[str, ResultSource]:
    return {
        "shape": table_shapes({MATCHES: matches}),
        "frequencies": by_match.frequencies(matches),
        "top_players": by_match.top_players(matches),
        "margin_histogram": by_match.margin_histogram(matches),
        "winner_shares": lambda: by_match.winner_shares(matches),
        "toss_advantage": by_match.toss_advantage(matches),
    }


def _parse_export_lines(
    lines: DataFrame, header: Sequence[str] = MATCH_HEADER
) -> DataFrame:
    """Parse CSV lines, blanking headers of any layout to skip them but preserve line numbers."""
    line_text = F.col("line_text")
    record_text = F.when(line_text.startswith(HEADER_PREFIX), "").otherwise(line_text)
    return delimited.split_csv(lines.withColumn("line_text", record_text), header)


def _validation_error() -> Column:
    match_id, match_date, margin = (
        F.get("fields", MATCH_HEADER.index(name))
        for name in ("id", "date", "result_margin")
    )
    return (
        F.when(match_id.isNull(), "id is missing")
        .when(~regexp_full_match(match_id, "[0-9]{1,18}"), "id is not a whole number")
        .when(
            match_date.isNotNull() & parse_iso_date(match_date).isNull(),
            "date is not a real yyyy-MM-dd date",
        )
        .when(
            ~regexp_full_match(margin, r"[0-9]+(?:\.[0-9]+)?"),
            "result_margin is not a number",
        )
    )
