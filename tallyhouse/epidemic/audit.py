"""Data quality checks to run on the case and vaccination feeds before analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.epidemic.tables import DEATHS, REPORT_KEY, SCHEMAS, VACCINATIONS
from tallyhouse.functions.numbers import parse_integer
from tallyhouse.plans.scratch import temporary_table
from tallyhouse.sources.sinks import save_results
from tallyhouse.sources.tables import require_schema


def audit_feeds(
    deaths: DataFrame, vaccinations: DataFrame, output_dir: str
) -> DataFrame:
    """Write `summary`, `suspect_reports` and `unmatched_days`, and return the summary.

    For each feed and location, the summary splits the row count into report days, corrections and
    duplicates. It also reports missing days, the longest gap, days absent from the other feed, and
    how many current reports have an unparseable count or a total below the last non-null value.
    """
    with temporary_table(
        _build_daily_checks(deaths, vaccinations), "report-days"
    ) as daily_checks:
        summary = daily_checks.groupBy("table_name", "location_name").agg(
            F.count("*").alias("report_days"),
            F.sum(F.col("versions") - 1).alias("corrections"),
            F.sum(F.col("rows") - F.col("versions")).alias("copies"),
            F.sum("gap").alias("missing_days"),
            F.max("gap").alias("longest_gap"),
            F.count_if("unmatched").alias("unmatched_days"),
            F.count_if("unreadable").alias("unreadable_counts"),
            F.count_if("falling").alias("falling_totals"),
        )
        flag_labels = {"unreadable": "unreadable count", "falling": "falling total"}
        reason = F.concat_ws(
            ", ", *[F.when(F.col(flag), label) for flag, label in flag_labels.items()]
        )
        annotated = daily_checks.select(
            "table_name", *REPORT_KEY, "current.*", reason.alias("reason")
        )
        results = {
            "summary": summary,
            "suspect_reports": annotated.where(F.col("reason") != ""),
            "unmatched_days": daily_checks.where("unmatched").select(
                "table_name", *REPORT_KEY
            ),
        }
        return save_results(results, output_dir)["summary"]


def _build_daily_checks(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Build one row of checks per feed, location and date, so the date range bounds window size."""
    cases, doses = (
        require_schema(feed, SCHEMAS[name], name).withColumn("table_name", F.lit(name))
        for name, feed in ((DEATHS, deaths), (VACCINATIONS, vaccinations))
    )
    reports = cases.unionByName(doses, allowMissingColumns=True)
    group_cols = ["table_name", *REPORT_KEY]
    versions = reports.groupBy(*reports.columns).count()
    daily_reports = versions.groupBy(*group_cols).agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("versions"),
        F.max_by(F.struct(*reports.drop(*group_cols).columns), "reported_at").alias(
            "current"
        ),
    )
    date_window = Window.partitionBy("location_name", "table_name").orderBy(
        "report_date"
    )
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    current = F.col("current")

    def is_unparseable(name: str, data_type: str) -> Column:
        return (
            current[name].isNotNull() & parse_integer(current[name], data_type).isNull()
        )

    def has_decreased(name: str) -> Column:
        return current[name] < F.last(current[name], ignorenulls=True).over(
            preceding_window
        )

    gap = F.datediff("report_date", F.lag("report_date").over(date_window)) - 1
    return daily_reports.repartition("location_name").withColumns(
        {
            "gap": F.zeroifnull(gap).cast("bigint"),
            "unmatched": F.count("*").over(Window.partitionBy(*REPORT_KEY)) == 1,
            "unreadable": is_unparseable("new_deaths", "int")
            | is_unparseable("new_vaccinations", "long"),
            "falling": has_decreased("total_cases") | has_decreased("total_deaths"),
        }
    )
