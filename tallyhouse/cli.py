"""Tallyhouse CLI. Tables are Parquet paths; extracts and CSV exports are raw files or directories.

Each command is a function whose positional parameters become arguments and whose keyword-only
parameters become options.
"""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import publishing
from tallyhouse.cricket import jobs as cricket
from tallyhouse.epidemic import audit, history
from tallyhouse.epidemic import jobs as epidemic
from tallyhouse.housing import incremental
from tallyhouse.housing import jobs as housing
from tallyhouse.loyalty import jobs as loyalty
from tallyhouse.loyalty.analysis import BONUS_DISH
from tallyhouse.pages import jobs as pages
from tallyhouse.plans.scratch import remove_scratch
from tallyhouse.session import build_session
from tallyhouse.snapshots import jobs as snapshots
from tallyhouse.snapshots.resumable import ResumableComparison
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.lines import read_numbered_lines, scan_lines
from tallyhouse.sources.sinks import save_results
from tallyhouse.sources.stored import Batch, BatchId
from tallyhouse.store import jobs as store
from tallyhouse.store.analysis import FEATURED_GENRE
from tallyhouse.store.folding import SalesDatabase


def compare_extracts(
    spark: SparkSession,
    old: str,
    new: str,
    output: str,
    *,
    extra: Sequence[str] = (),
    mismatches_only: bool = False,
) -> None:
    """Compare two raw extracts and write a CSV report."""
    mode = (
        snapshots.ReportMode.MISMATCHES
        if mismatches_only
        else snapshots.ReportMode.FULL
    )
    snapshots.compare_extracts(spark, old, new, output, extra, mode)


def start_comparison(
    spark: SparkSession,
    old: str,
    new: str,
    folder: str,
    *,
    extra: Sequence[str] = (),
    parts: int = 16,
) -> None:
    """Initialise a resumable comparison; use resume-comparison to run it."""
    lines = snapshots.read_extracts(spark, old, new)
    ResumableComparison(spark, folder).start(lines, extra, parts)


def resume_comparison(
    spark: SparkSession, folder: str, *, max_parts: int | None = None
) -> None:
    """Process the pending partitions of a resumable comparison."""
    completed, total = ResumableComparison(spark, folder).resume(max_parts)
    print(f"{completed} of {total} parts are compared.")


def audit_extract(spark: SparkSession, extract: str, output: str) -> None:
    """Check a raw extract for inconsistent field counts, blank barcodes and duplicate keys."""
    lines = read_numbered_lines(spark, extract).withColumn("file_name", F.lit(extract))
    snapshots.audit_extracts(lines, output).show(truncate=False, vertical=True)


def sort_extract(spark: SparkSession, extract: str, output: str) -> None:
    """Repair and sort a raw extract, then write the result."""
    snapshots.export_sorted(scan_lines(spark, extract), output)


def merge_extract(spark: SparkSession, extract: str, master: str) -> None:
    """Merge a raw extract into a master table, creating the table on the first load."""
    snapshots.merge_into_master(read_numbered_lines(spark, extract), master)


def clean_sales(spark: SparkSession, source: str, target: str) -> None:
    """Clean a property sales table."""
    housing.clean_table(spark.read.parquet(source), target)


def merge_sales(spark: SparkSession, table: str, batches: Sequence[str]) -> None:
    """Merge raw property sales batches into a table, filling missing values and deduplicating."""
    incremental.merge_batches(spark, _read_batches(spark, batches), table)


def export_charts(
    spark: SparkSession, source: str, output: str, *, file_format: str = "parquet"
) -> None:
    """Scrape stored ranking pages into CSV or Parquet records."""
    pages.export_chart_records(spark.read.parquet(source), output, file_format)


def upsert_rankings(spark: SparkSession, table: str, batches: Sequence[str]) -> None:
    """Upsert batches of fetched pages into the current rankings table."""
    pages.upsert_rankings(spark, _read_batches(spark, batches), table)


def load_loyalty(
    spark: SparkSession,
    orders: str,
    menu: str,
    members: str,
    namespace: str,
    folder: str,
) -> None:
    """Load the orders, menu and members tables into a catalog namespace."""
    tables = map(spark.read.parquet, (orders, menu, members))
    loyalty.create_and_load_tables(*tables, Namespace(spark, namespace, folder)).show()


def loyalty_report(
    spark: SparkSession,
    orders: str,
    menu: str,
    members: str,
    output: str,
    *,
    bonus_dish: str = BONUS_DISH,
) -> None:
    """Run the loyalty analysis and save all results."""
    loyalty.run_analysis(
        *map(spark.read.parquet, (orders, menu, members)), output, bonus_dish
    )


def store_report(
    spark: SparkSession,
    invoices: str,
    tracks: str,
    output: str,
    *,
    genre: str = FEATURED_GENRE,
) -> None:
    """Run the store analysis and save all results."""
    store.run_analysis(*map(spark.read.parquet, (invoices, tracks)), output, genre)


def fold_store(
    spark: SparkSession,
    invoices: str,
    lines: str,
    customers: str,
    tracks: str,
    output: str,
    *,
    albums: str | None = None,
    artists: str | None = None,
    genres: str | None = None,
    employees: str | None = None,
    genre: str = FEATURED_GENRE,
) -> None:
    """Denormalise the sales tables into the two store tables, then run and save the analysis."""
    paths = invoices, lines, customers, tracks, albums, artists, genres, employees
    database = SalesDatabase(
        *[spark.read.parquet(path) if path else None for path in paths]
    )
    store.denormalise_and_analyse(database, output, genre)


def publish_answers(
    spark: SparkSession,
    orders: str,
    menu: str,
    members: str,
    deaths: str,
    vaccinations: str,
    invoices: str,
    output: str,
) -> None:
    """Save the loyalty, vaccination and top-customer results, sorted for presentation."""
    paths = orders, menu, members, deaths, vaccinations, invoices
    publishing.publish_answers(*map(spark.read.parquet, paths), output)


def epidemic_report(
    spark: SparkSession,
    deaths: str,
    vaccinations: str,
    output: str,
    *,
    location: str | None = None,
) -> None:
    """Run the exploratory epidemic analysis and save all results."""
    epidemic.run_exploration(
        *map(spark.read.parquet, (deaths, vaccinations)), output, location
    )


def upsert_reports(spark: SparkSession, table: str, batches: Sequence[str]) -> None:
    """Upsert batches of epidemic reports into the current reports table."""
    epidemic.upsert_reports(spark, _read_batches(spark, batches), table)


def audit_feeds(
    spark: SparkSession, deaths: str, vaccinations: str, output: str
) -> None:
    """Check both epidemic feeds for duplicates, gaps and anomalous values."""
    audit.audit_feeds(*map(spark.read.parquet, (deaths, vaccinations)), output)


def merge_report_history(
    spark: SparkSession, table: str, batches: Sequence[str]
) -> None:
    """Merge batches of epidemic reports into the version history table."""
    history.merge_versions(spark, _read_batches(spark, batches), table)


def reports_in_force(spark: SparkSession, table: str, time: str, output: str) -> None:
    """Save a snapshot of a report history table as of an ISO timestamp."""
    versions = epidemic.open_reports_table(spark, table, large_keys=True).read()
    snapshot_df = history.reports_in_force(versions, datetime.fromisoformat(time))
    save_results({"reports_in_force": snapshot_df}, output)


def load_match_exports(spark: SparkSession, output: str, csvs: Sequence[str]) -> None:
    """Union match exports with different schemas by column name and save the reports."""
    cricket.load_exports(spark, csvs, output)


def match_report(spark: SparkSession, csv: str, output: str) -> None:
    """Analyse a raw match export and save the data for all report tables and charts."""
    cricket.explore_matches(spark, csv, output)


def upsert_matches(
    spark: SparkSession, csv: str, matches: str, table: str, output: str
) -> None:
    """Upsert a raw match export into a stored copy of the matches, quarantining invalid lines."""
    target_table = cricket.open_match_table(spark.read.parquet(matches), table)
    cricket.upsert_matches(target_table, read_numbered_lines(spark, csv), output)


def clean_deliveries(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    csv: bool = False,
    match_id: int | None = None,
) -> None:
    """Fill nulls in ball-by-ball data with default labels and save it with its summaries."""
    cricket.clean_deliveries(
        spark, source if csv else spark.read.parquet(source), output, match_id
    )


def query(
    spark: SparkSession, name: str, data_dir: str, *, output: str | None = None
) -> None:
    """Run a query such as store.queries.best_city over a data folder; show or save the result."""
    result: DataFrame = pkgutil.resolve_name(f"tallyhouse.{name}")(spark, data_dir)
    if output is None:
        result.show()
    else:
        save_results({name: result}, output)


COMMANDS: tuple[Callable[..., None], ...] = (
    compare_extracts,
    start_comparison,
    resume_comparison,
    audit_extract,
    sort_extract,
    merge_extract,
    clean_sales,
    merge_sales,
    export_charts,
    upsert_rankings,
    load_loyalty,
    loyalty_report,
    store_report,
    fold_store,
    publish_answers,
    epidemic_report,
    upsert_reports,
    audit_feeds,
    merge_report_history,
    reports_in_force,
    load_match_exports,
    match_report,
    upsert_matches,
    clean_deliveries,
    query,
)

# argparse options by type annotation. Any other parameter is parsed as a single string.
_ARGPARSE_OPTIONS_BY_TYPE = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "int | None": {"type": int},
    "Sequence[str]": {"nargs": "+"},
}


def parse_command(argv: Sequence[str] | None = None) -> Callable[[SparkSession], None]:
    """Parse and validate the arguments before starting Spark, and return the command to run."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            options = _ARGPARSE_OPTIONS_BY_TYPE.get(parameter.annotation, {})
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(flag, default=parameter.default, **options)
            else:
                subparser.add_argument(parameter.name, **options)
    args = vars(parser.parse_args(argv))
    selected_command = args.pop("command")
    return lambda spark: selected_command(spark, **args)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a new session, and delete its scratch tables afterwards."""
    run_command = parse_command(argv)
    spark = build_session()
    try:
        run_command(spark)
    finally:
        remove_scratch(spark)


def _read_batches(spark: SparkSession, paths: Sequence[str]) -> Iterator[Batch]:
    """Read Parquet batches, using each path as the batch id so that reapplying it is a no-op."""
    return ((BatchId(path.rstrip("/")), spark.read.parquet(path)) for path in paths)
