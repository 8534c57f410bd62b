"""Transformations for exploratory analysis of the epidemic data.

Rows with a null continent are multi-country aggregates and are excluded where they would be
double-counted. Duplicate and superseded reports are included unless a function specifies
current reports. Zero denominators and unparseable counts produce null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.epidemic.tables import REPORT_KEY
from tallyhouse.functions.numbers import format_thousands, parse_integer, percent
from tallyhouse.operators.joins import join_facts, with_group_stats
from tallyhouse.operators.ranking import descending_order, last_per_key
from tallyhouse.operators.windows import running_sum, with_running_aggregates
from tallyhouse.plans.parallelism import sort_skewed

SERIES_COLUMNS = [*REPORT_KEY, "total_cases", "new_cases", "total_deaths", "population"]

# Grouping column for each geographic level.
AREA_LEVELS = {"location": "location_name", "continent": "continent"}


def filter_countries(deaths: DataFrame) -> DataFrame:
    """Keep country-level reports, excluding multi-country aggregates."""
    return deaths.where(F.col("continent").isNotNull())


def filter_by_location(reports: DataFrame, location: str | None) -> DataFrame:
    """Filter reports to `location`, or return all reports if it is None."""
    return (
        reports
        if location is None
        else reports.where(F.col("location_name") == location)
    )


def current_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each location and date."""
    return last_per_key(reports, REPORT_KEY, ["reported_at"])


def series_with_rates(deaths: DataFrame) -> DataFrame:
    """Return the sorted time series with case fatality and infection rates as percentages."""
    infection_rate = F.when(
        F.col("continent").isNotNull(), percent("total_cases", "population")
    )
    series = deaths.select(
        *SERIES_COLUMNS,
        percent("total_deaths", "total_cases").alias("death_percent"),
        infection_rate.alias("infected_percent"),
    )
    return sort_skewed(series, REPORT_KEY)


def compute_death_rate(deaths: DataFrame) -> DataFrame:
    """Compute deaths as a percentage of cases for each report."""
    return series_with_rates(deaths).drop("new_cases", "infected_percent")


def compute_infection_rate(deaths: DataFrame) -> DataFrame:
    """Compute cases as a percentage of population for each country-level report."""
    rates = series_with_rates(filter_countries(deaths))
    return rates.select(*REPORT_KEY, "total_cases", "population", "infected_percent")


def peak_infection(deaths: DataFrame) -> DataFrame:
    """Return the maximum case count and infection rate per country and reported population."""
    return (
        filter_countries(deaths)
        .groupBy("location_name", "population")
        .agg(
            F.max("total_cases").alias("highest_infection_count"),
            F.max(percent("total_cases", "population")).alias("percent_infected"),
        )
        .orderBy(*descending_order("percent_infected", "location_name"))
    )


def peak_deaths(deaths: DataFrame) -> DataFrame:
    """Return the maximum `total_deaths` in any single report, per country and per continent."""
    area_structs = [
        F.struct(F.lit(level).alias("area_level"), F.col(name).alias("area_name"))
        for level, name in AREA_LEVELS.items()
    ]
    by_area = filter_countries(deaths).select(
        F.inline(F.array(*area_structs)), "total_deaths"
    )
    return _aggregate_max_deaths(by_area, "area_level", "area_name")


def compute_peak_deaths_by_level(deaths: DataFrame, level: str) -> DataFrame:
    """Compute `peak_deaths` for one geographic level, sorted by descending death count."""
    area_col = AREA_LEVELS[level]
    peaks = _aggregate_max_deaths(filter_countries(deaths), area_col)
    return peaks.orderBy(*descending_order("total_death_count", area_col))


def daily_totals(deaths: DataFrame) -> DataFrame:
    """Sum new cases and deaths across countries by date, with deaths as a percentage of cases."""
    totals = (
        filter_countries(deaths).groupBy("report_date").agg(*_case_and_death_sums())
    )
    rate = percent("total_deaths", "total_cases")
    return totals.withColumn("death_percentage", rate).orderBy("report_date")


def aggregate_continent_daily_totals(deaths: DataFrame) -> DataFrame:
    """Count reports and sum new cases and deaths by continent and date."""
    grouped = filter_countries(deaths).groupBy("continent", "report_date")
    return grouped.agg(F.count("*").alias("locations"), *_case_and_death_sums())


def join_vaccinations(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Join case reports to vaccination reports on location and date (many-to-many)."""
    return join_facts(
        deaths.withColumnRenamed("reported_at", "deaths_reported_at"),
        vaccinations.withColumnRenamed("reported_at", "vaccinations_reported_at"),
        REPORT_KEY,
    )


def vaccination_totals(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Return each country's population and daily and total vaccinations, formatted for display."""
    non_null_reports = vaccinations.where(F.col("new_vaccinations").isNotNull())
    doses = non_null_reports.withColumn(
        "new_vaccinations", parse_integer("new_vaccinations")
    )
    total_aggs = {
        "total_vaccination": F.sum(F.col("new_vaccinations").cast("decimal(20,0)"))
    }
    joined = join_vaccinations(filter_countries(deaths), doses)
    metric_cols = ["population", "new_vaccinations", "total_vaccination"]
    return with_group_stats(
        joined, ["location_name"], total_aggs, ["report_date"]
    ).select(
        "continent",
        *REPORT_KEY,
        *[format_thousands(name).alias(name) for name in metric_cols],
    )


def compute_vaccination_progress(
    deaths: DataFrame, vaccinations: DataFrame
) -> DataFrame:
    """Compute cumulative vaccinations by country, total and per 100 people, from current reports."""
    populations = current_reports(
        deaths.select(*REPORT_KEY, "continent", "population", "reported_at")
    )
    joined = filter_countries(populations).join(
        current_reports(vaccinations), REPORT_KEY
    )
    daily_doses = joined.select(
        *REPORT_KEY,
        parse_integer("new_vaccinations").alias("new_vaccinations"),
        "population",
    )
    running_aggs = {
        "running_vaccinations": running_sum(F.coalesce("new_vaccinations", F.lit(0)))
    }
    progress = with_running_aggregates(
        daily_doses, ["location_name"], ["report_date"], running_aggs
    )
    per_hundred = percent("running_vaccinations", "population")
    return progress.withColumn("per_hundred", per_hundred).drop("population")


def _aggregate_max_deaths(reports: DataFrame, *group_cols: str) -> DataFrame:
    return reports.groupBy(*group_cols).agg(
        F.max("total_deaths").alias("total_death_count")
    )


def _case_and_death_sums() -> list[Column]:
    return [
        F.sum("new_cases").alias("total_cases"),
        F.sum(parse_integer("new_deaths", "int")).alias("total_deaths"),
    ]
