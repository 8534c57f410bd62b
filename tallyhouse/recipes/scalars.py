"""Recipes for scalar arithmetic, date and string functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cricket.sql import parse_iso_date_sql
from tallyhouse.epidemic.sql import parse_integer_sql, format_thousands_sql
from tallyhouse.functions import dates, numbers, text
from tallyhouse.functions.columns import alias_columns
from tallyhouse.snapshots import sql as snapshots_sql
from tallyhouse.snapshots.layout import KEY_COLUMNS, select_extract_lines, parse_rows
from tallyhouse.sources.tables import load_table
from tallyhouse.store import sql as store_sql
from tallyhouse.store.analysis import MONEY, invoice_lines


def _select_from_sales(
    spark: SparkSession, data_dir: str, **exprs: Column
) -> DataFrame:
    return load_table(spark, data_dir, "housing").select(
        "unique_id", *alias_columns(exprs)
    )


def _select_from_reports(
    spark: SparkSession, data_dir: str, **exprs: Column
) -> DataFrame:
    reports = load_table(spark, data_dir, "epi_deaths")
    return reports.select("location_name", "report_date", *alias_columns(exprs))


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit price times quantity for each invoice line as an exact decimal."""
    lines = invoice_lines(load_table(spark, data_dir, "store_invoices"), "invoice_id")
    return lines.select("invoice_id", "track_id", F.col("amount").cast(MONEY))


LINE_AMOUNTS_SQL = f"""
SELECT invoice_id, track_id, amount::DECIMAL(28, 2) AS amount FROM ({store_sql.LINES})
"""


def case_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new cases as a percentage of total cases, or null if the total is zero."""
    return _select_from_reports(
        spark, data_dir, new_percent=numbers.percent("new_cases", "total_cases")
    )


CASE_GROWTH_SQL = """
SELECT location_name, report_date, new_cases / nullif(total_cases, 0) * 100 AS new_percent
FROM epi_deaths
"""


def death_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse daily death counts as integers, returning null for invalid values."""
    return _select_from_reports(
        spark, data_dir, deaths=numbers.parse_integer("new_deaths", "int")
    )


DEATH_COUNTS_SQL = f"""
SELECT location_name, report_date, {parse_integer_sql("new_deaths", "INTEGER")} AS deaths FROM epi_deaths
"""


def publication_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each report's publication timestamp to a date."""
    return _select_from_reports(
        spark, data_dir, published_on=dates.parse_date("reported_at")
    )


PUBLICATION_DAYS_SQL = """
SELECT location_name, report_date, reported_at::DATE AS published_on FROM epi_deaths
"""


def joining_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ISO week number of each member's join date."""
    members = load_table(spark, data_dir, "diner_members")
    return members.withColumn("join_week", F.weekofyear("join_date"))


JOINING_WEEKS_SQL = (
    "SELECT *, weekofyear(join_date)::INTEGER AS join_week FROM diner_members"
)


def match_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year from each match's date string, or null if the date is invalid."""
    year = F.year(dates.parse_iso_date("match_date")).alias("match_year")
    return load_table(spark, data_dir, "cricket_matches").select("match_id", year)


MATCH_YEARS_SQL = f"""
SELECT match_id, year({parse_iso_date_sql("match_date")})::INTEGER AS match_year FROM cricket_matches
"""


def mailing_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owner address, falling back to the property address when it is null."""
    address = F.coalesce("owner_address", "property_address")
    return _select_from_sales(spark, data_dir, mailing_address=address)


MAILING_ADDRESSES_SQL = """
SELECT unique_id, coalesce(owner_address, property_address) AS mailing_address FROM housing
"""


def price_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix each sale price with a dollar sign, skipping nulls in the concatenation."""
    return _select_from_sales(
        spark, data_dir, price_label=numbers.currency_label("sale_price")
    )


PRICE_LABELS_SQL = (
    "SELECT unique_id, concat('$', sale_price) AS price_label FROM housing"
)


def formatted_case_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each report's case total with thousands separators."""
    return _select_from_reports(
        spark, data_dir, cases=numbers.format_thousands("total_cases")
    )


FORMATTED_CASE_TOTALS_SQL = f"""
SELECT location_name, report_date, {format_thousands_sql("total_cases")} AS cases FROM epi_deaths
"""


def formatted_track_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format track lengths in seconds to two decimal places, using half-even rounding."""
    seconds = numbers.format_fixed(F.col("length_ms") / 1000).alias("seconds")
    return load_table(spark, data_dir, "store_tracks").select("track_id", seconds)


FORMATTED_TRACK_LENGTHS_SQL = """
SELECT track_id, printf('%.2f', round_even(length_ms / 10, 0) / 100 + 0.0) AS seconds
FROM store_tracks
"""


def deed_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut by one-based position: the book and entry of a deed such as `D1901-00008292`."""
    book = F.substring("legal_reference", 2, 4)
    entry = F.substr("legal_reference", F.lit(7))
    return _select_from_sales(spark, data_dir, deed_book=book, deed_entry=entry)


DEED_PARTS_SQL = """
SELECT unique_id, substr(legal_reference, 2, 4) AS deed_book,
       substr(legal_reference, 7) AS deed_entry
FROM housing
"""


def comma_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of the first comma in each address, or 0 if there is none."""
    return _select_from_sales(
        spark, data_dir, comma_at=F.instr("property_address", ",")
    )


COMMA_POSITIONS_SQL = """
SELECT unique_id, instr(property_address, ',')::INTEGER AS comma_at FROM housing
"""


def address_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each address, excluding trailing spaces."""
    return _select_from_sales(
        spark, data_dir, address_length=text.rtrimmed_length("property_address")
    )


ADDRESS_LENGTHS_SQL = """
SELECT unique_id, length(rtrim(property_address, ' '))::INTEGER AS address_length FROM housing
"""


def dotted_owner_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace commas with dots in owner addresses, using literal string replacement."""
    return _select_from_sales(
        spark, data_dir, dotted=F.replace("owner_address", F.lit(","), F.lit("."))
    )


DOTTED_OWNER_ADDRESSES_SQL = """
SELECT unique_id, replace(owner_address, ',', '.') AS dotted FROM housing
"""


def email_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the domain from each invoice's email, or null if it has more than one `@`."""
    domain = text.split_part_from_right("email", "@", 1, max_parts=2).alias(
        "email_domain"
    )
    return load_table(spark, data_dir, "store_invoices").select("invoice_id", domain)


EMAIL_DOMAINS_SQL = """
SELECT invoice_id, CASE WHEN email NOT LIKE '%@%@%'
                   THEN nullif(string_split(email, '@')[-1], '') END AS email_domain
FROM store_invoices
"""


def house_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the house number as the substring before the first space in each address."""
    return _select_from_sales(
        spark, data_dir, house_number=text.before_first("property_address", " ")
    )


HOUSE_NUMBERS_SQL = """
SELECT unique_id, split_part(property_address, ' ', 1) AS house_number FROM housing
"""


def trimmed_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing commas, dots and spaces from each address."""
    return _select_from_sales(
        spark, data_dir, tidied=text.strip_chars("property_address", " ,.")
    )


TRIMMED_ADDRESSES_SQL = (
    "SELECT unique_id, trim(property_address, ' ,.') AS tidied FROM housing"
)


def line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate shop code and barcode into a display key for each line of both extracts."""
    rows = parse_rows(
        select_extract_lines(load_table(spark, data_dir, "file_lines")), KEY_COLUMNS
    )
    return rows.select(
        "file_name", "line_no", text.composite_key(*KEY_COLUMNS).alias("diff_key")
    )


LINE_KEYS_SQL = f"""
SELECT file_name, line_no, shop_code || '_' || barcode AS diff_key FROM ({snapshots_sql.ROWS})
"""
