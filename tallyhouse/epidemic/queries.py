"""Epidemic queries over a data directory. Any output is written to shared scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.epidemic import analysis, audit, history, jobs
from tallyhouse.epidemic.tables import DEATHS, load_all
from tallyhouse.plans.scratch import scratch_folder
from tallyhouse.sources.stored import split_backfill_batches
from tallyhouse.sources.tables import load_table


def report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all analysis results and return the daily series with death and infection rates."""
    output_dir = scratch_folder(spark, "epidemic-report")
    return jobs.run_exploration(*load_all(spark, data_dir), output_dir)


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases, deaths and population by location and date."""
    return analysis.series_with_rates(load_table(spark, data_dir, DEATHS)).select(
        analysis.SERIES_COLUMNS
    )


def death_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deaths as a percentage of cases for each report."""
    return analysis.compute_death_rate(load_table(spark, data_dir, DEATHS))


def infection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases as a percentage of population for each country-level report."""
    return analysis.compute_infection_rate(load_table(spark, data_dir, DEATHS))


def peak_infection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's maximum case count and infection rate."""
    return analysis.peak_infection(load_table(spark, data_dir, DEATHS))


def peak_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum death count per country and per continent."""
    return analysis.peak_deaths(load_table(spark, data_dir, DEATHS))


def deaths_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries sorted by their maximum death count."""
    return analysis.compute_peak_deaths_by_level(
        load_table(spark, data_dir, DEATHS), "location"
    )


def deaths_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return continents sorted by their maximum single-country death count."""
    return analysis.compute_peak_deaths_by_level(
        load_table(spark, data_dir, DEATHS), "continent"
    )


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily new cases and deaths summed across all countries."""
    return analysis.daily_totals(load_table(spark, data_dir, DEATHS))


def join_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join case and vaccination reports on location and date."""
    return analysis.join_vaccinations(*load_all(spark, data_dir))


def vaccination_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and total vaccinations per country as formatted strings."""
    return analysis.vaccination_totals(*load_all(spark, data_dir))


def vaccination_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's cumulative vaccinations relative to its population."""
    return analysis.compute_vaccination_progress(*load_all(spark, data_dir))


def report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the current reports table in batches and return it."""
    batches = split_backfill_batches(
        load_table(spark, data_dir, DEATHS), ["reported_at"]
    )
    return jobs.upsert_reports(spark, batches, scratch_folder(spark, "current-reports"))


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the report version history from out-of-order batches."""
    batches = split_backfill_batches(
        load_table(spark, data_dir, DEATHS), ["reported_at"]
    )
    return history.merge_versions(
        spark, batches, scratch_folder(spark, "report-history")
    )


def feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit both feeds for duplicates, corrections, gaps and suspect values per location."""
    return audit.audit_feeds(
        *load_all(spark, data_dir), scratch_folder(spark, "feed-audit")
    )
