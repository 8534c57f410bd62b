"""DuckDB reference queries used by the tests to validate the epidemic Spark jobs."""

from tallyhouse.epidemic.history import TRACKED_COLUMNS


def parse_integer_sql(expr: str, sql_type: str) -> str:
    """Build SQL that parses an optionally signed integer and returns null for invalid input."""
    return f"""CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *')
               THEN try_cast(trim({expr}) AS {sql_type}) END"""


def format_thousands_sql(expr: str) -> str:
    """Build SQL that rounds to an integer and adds thousands separators, leaving zero blank."""
    return f"""CASE WHEN round({expr}) = 0 THEN ''
               ELSE format('{{:,}}', round({expr})::HUGEINT) END"""


_DOSES = parse_integer_sql("new_vaccinations", "BIGINT")

NEW_TOTALS = f"""
sum(new_cases) AS total_cases, sum({parse_integer_sql("new_deaths", "INTEGER")})::BIGINT AS total_deaths
"""

_QUALIFY_LATEST = """
QUALIFY row_number() OVER (PARTITION BY location_name, report_date ORDER BY reported_at DESC) = 1
"""

SERIES = """
SELECT location_name, report_date, total_cases, new_cases, total_deaths, population FROM epi_deaths
"""

SERIES_WITH_RATES = """
SELECT location_name, report_date, total_cases, new_cases, total_deaths, population,
       total_deaths / nullif(total_cases, 0) * 100 AS death_percent,
       CASE WHEN continent IS NOT NULL THEN total_cases / nullif(population, 0) * 100 END
           AS infected_percent
FROM epi_deaths
"""

DEATH_RATE = (
    f"SELECT * EXCLUDE (new_cases, infected_percent) FROM ({SERIES_WITH_RATES})"
)

INFECTION_RATE = """
SELECT location_name, report_date, total_cases, population,
       total_cases / nullif(population, 0) * 100 AS infected_percent
FROM epi_deaths WHERE continent IS NOT NULL
"""

PEAK_INFECTION = """
SELECT location_name, population, max(total_cases) AS highest_infection_count,
       max(total_cases / nullif(population, 0)) * 100 AS percent_infected
FROM epi_deaths WHERE continent IS NOT NULL GROUP BY 1, 2
"""

DEATHS_BY_LOCATION = """
SELECT location_name, max(total_deaths) AS total_death_count
FROM epi_deaths WHERE continent IS NOT NULL GROUP BY 1
"""

DEATHS_BY_CONTINENT = """
SELECT continent, max(total_deaths) AS total_death_count
FROM epi_deaths WHERE continent IS NOT NULL GROUP BY 1
"""

PEAK_DEATHS = f"""
SELECT 'location' AS area_level, location_name AS area_name, total_death_count
FROM ({DEATHS_BY_LOCATION})
UNION ALL SELECT 'continent', * FROM ({DEATHS_BY_CONTINENT})
"""

DAILY_TOTALS = f"""
SELECT *, total_deaths / nullif(total_cases, 0) * 100 AS death_percentage
FROM (SELECT report_date, {NEW_TOTALS} FROM epi_deaths WHERE continent IS NOT NULL GROUP BY 1)
"""

JOINED_REPORTS = """
SELECT d.* EXCLUDE (reported_at), d.reported_at AS deaths_reported_at,
       new_vaccinations, v.reported_at AS vaccinations_reported_at
FROM epi_deaths d JOIN epi_vaccinations v USING (location_name, report_date)
"""

VACCINATION_TOTALS = f"""
SELECT continent, location_name, report_date, {format_thousands_sql("population")} AS population,
       {format_thousands_sql("doses")} AS new_vaccinations,
       {format_thousands_sql("overall")} AS total_vaccination
FROM (
    SELECT *, {_DOSES} AS doses, sum({_DOSES}) OVER (PARTITION BY location_name) AS overall
    FROM ({JOINED_REPORTS}) WHERE continent IS NOT NULL AND new_vaccinations IS NOT NULL
)
"""

CURRENT_REPORTS = f"SELECT * FROM epi_deaths {_QUALIFY_LATEST}"

VACCINATION_PROGRESS = f"""
SELECT location_name, report_date, doses AS new_vaccinations, running_vaccinations,
       running_vaccinations / nullif(population, 0) * 100 AS per_hundred
FROM (
    SELECT location_name, report_date, population, {_DOSES} AS doses,
           coalesce(sum({_DOSES}) OVER (PARTITION BY location_name ORDER BY report_date), 0)::BIGINT
               AS running_vaccinations
    FROM ({CURRENT_REPORTS}) d
    JOIN (SELECT * FROM epi_vaccinations {_QUALIFY_LATEST}) v USING (location_name, report_date)
    WHERE continent IS NOT NULL
)
"""

_CHANGED_COLUMNS = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER versions, '{name}', NULL)"
    for name in TRACKED_COLUMNS
)

REPORT_HISTORY = f"""
SELECT location_name, report_date, row_number() OVER versions AS version_no,
       reported_at AS valid_from, lead(reported_at) OVER versions AS valid_to, {", ".join(TRACKED_COLUMNS)},
       if(version_no > 1, concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns
FROM (SELECT DISTINCT * FROM epi_deaths)
WINDOW versions AS (PARTITION BY location_name, report_date ORDER BY reported_at)
"""


def _decreased_sql(total_col: str) -> str:
    return f"{total_col} < lag({total_col} IGNORE NULLS) OVER series"


def _audit_sql(
    table: str, other_table: str, count_col: str, count_type: str, decreased_expr: str
) -> str:
    return f"""
    SELECT '{table}' AS table_name, location_name, report_days,
           versions - report_days AS corrections,
           all_rows - versions AS copies, span - report_days AS missing_days,
           coalesce(max(gap), 0) AS longest_gap, count(*) FILTER (unmatched) AS unmatched_days,
           count(*) FILTER (unreadable) AS unreadable_counts,
           count(*) FILTER (falling) AS falling_totals
    FROM (
        SELECT location_name, report_date - lag(report_date) OVER series - 1 AS gap,
               (location_name, report_date)
                   NOT IN (SELECT (location_name, report_date) FROM {other_table}) AS unmatched,
               {count_col} IS NOT NULL AND {parse_integer_sql(count_col, count_type)} IS NULL AS unreadable,
               {decreased_expr} AS falling
        FROM (SELECT * FROM {table} {_QUALIFY_LATEST})
        WINDOW series AS (PARTITION BY location_name ORDER BY report_date)
    )
    JOIN (
        SELECT location_name, count(*) AS all_rows, count(DISTINCT report_date) AS report_days,
               count(DISTINCT (report_date, reported_at)) AS versions,
               max(report_date) - min(report_date) + 1 AS span
        FROM {table} GROUP BY 1
    ) USING (location_name)
    GROUP BY ALL
    """


_TOTALS_DECREASED = (
    f"{_decreased_sql('total_cases')} OR {_decreased_sql('total_deaths')}"
)

FEED_AUDIT = f"""
{_audit_sql("epi_deaths", "epi_vaccinations", "new_deaths", "INTEGER", _TOTALS_DECREASED)} UNION ALL
{_audit_sql("epi_vaccinations", "epi_deaths", "new_vaccinations", "BIGINT", "false")}
"""
