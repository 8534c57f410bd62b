"""Scrape ranked film lists and track rank changes between fetches.

`scrape` returns one row per page with an array of records, bounded by the page size. The other
functions use that output, so each page is parsed once and its HTML is never shuffled by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import cast_if_matches
from tallyhouse.functions.text import before_first, strip_chars
from tallyhouse.operators.markup import Field, Selector, extract_lists
from tallyhouse.operators.windows import with_row_number
from tallyhouse.plans.scratch import materialize

PAGES = "chart_pages"
PAGES_SCHEMA = (
    "page_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string"
)

# Selectors for a chart page's list container, rows and cells.
LIST = Selector("tbody", "lister-list")
ROW = Selector("tr")
TITLE_CELL = Selector("td", "titleColumn")
RATING_CELL = Selector("td", "ratingColumn imdbRating")

ROW_FIELDS = {
    "name": Field([TITLE_CELL, Selector("a")]),
    "title_text": Field([TITLE_CELL], trim_pieces=True),
    "year": Field([TITLE_CELL, Selector("span")]),
    "rating": Field([RATING_CELL, Selector("strong")]),
}

RECORD_COLUMNS = ["movie_name", "movie_rank", "movie_year", "movie_rating"]
FILM_KEY = ["movie_name", "movie_year"]

FIRST_ERROR_STATUS = 400


def scrape(pages: DataFrame) -> DataFrame:
    """Return one row per page with its `status` and a possibly empty `records` array.

    Each record has `row_no`, the four string fields in `RECORD_COLUMNS`, and `failed`, which is
    true if the name, year or rating element is missing. Error pages are never parsed.
    """
    has_response = F.col("http_status").isNotNull() & F.col("html").isNotNull()
    is_success = F.col("http_status") < FIRST_ERROR_STATUS
    fetches_df = pages.select(
        "page_id",
        "url",
        "fetched_at",
        F.when(~has_response, "no_response")
        .when(~is_success, "http_error")
        .alias("fetch_problem"),
        F.when(is_success, F.col("html")).alias("html"),
    )
    records = F.coalesce(F.transform("rows", _record), F.array())
    list_status = (
        F.when(F.col("rows").isNull(), "no_list")
        .when(F.size("rows") == 0, "empty_list")
        .when(F.array_contains("records.failed", True), "partial")
        .otherwise("ok")
    )
    return (
        extract_lists(fetches_df, LIST, ROW, ROW_FIELDS)
        .withColumn("records", records)
        .withColumn("status", F.coalesce("fetch_problem", list_status))
        .drop("rows", "fetch_problem")
    )


def all_records(scraped_df: DataFrame) -> DataFrame:
    """Explode scraped pages into one row per record, including failed records."""
    return scraped_df.select("page_id", F.inline("records"))


def valid_records() -> Column:
    """Return the successfully parsed records of a scraped page."""
    return F.filter("records", lambda record: ~record.failed)


def film_ranks() -> Column:
    """Map each film on a scraped page to its best rank, using valid records with a numeric rank."""

    def to_map_entry(record: Column) -> Column:
        film = F.struct(*[record[name].alias(name) for name in FILM_KEY])
        rank = cast_if_matches(record.movie_rank, "[0-9]{1,9}", "int")
        return F.struct(film.alias("film"), rank.alias("rank"))

    def deduplicate_by_film(entries: Column) -> Column:
        return F.filter(
            entries, lambda e, i: ~e.film.eqNullSafe(F.get(entries, i - 1).film)
        )

    ranked_entries = F.filter(
        F.transform(valid_records(), to_map_entry), lambda e: e.rank.isNotNull()
    )
    # Passing the sorted array through `transform` evaluates it once, not once per element.
    best_entries = F.transform(
        F.array(F.sort_array(ranked_entries)), deduplicate_by_film
    )[0]
    return F.map_from_entries(best_entries)


def page_audit(scraped_df: DataFrame) -> DataFrame:
    """Return each page's status with its total and failed record counts."""
    record_count = F.size("records").cast("bigint")
    return scraped_df.select(
        "page_id",
        "url",
        "status",
        record_count.alias("record_count"),
        (record_count - F.size(valid_records())).alias("failed_count"),
    )


def failures(scraped_df: DataFrame) -> DataFrame:
    """Return a `reason` for each failed row and each page without rows (null `row_no`)."""
    empty_pages = scraped_df.where(F.size("records") == 0)
    page_failures = empty_pages.select(
        "page_id", "url", F.col("status").alias("reason")
    )
    missing_fields = [
        F.when(F.col(f"movie_{field}").isNull(), field)
        for field in ("name", "year", "rating")
    ]
    row_reason = F.concat(F.lit("missing "), F.concat_ws(", ", *missing_fields))
    failed_records = scraped_df.select("page_id", "url", F.inline("records")).where(
        "failed"
    )
    row_failures = failed_records.select(
        "page_id", "url", "row_no", row_reason.alias("reason")
    )
    return row_failures.unionByName(page_failures, allowMissingColumns=True)


def rank_changes(scraped_df: DataFrame) -> DataFrame:
    """Return films that entered, left or changed rank between consecutive valid fetches of a URL.

    Fetches are numbered per URL and self-joined on that number, which avoids skew from frequently
    fetched URLs. The two rankings are then compared within a single row.
    """
    rankings_df = scraped_df.select(
        "page_id", "url", "fetched_at", film_ranks().alias("ranks")
    )
    valid_df = materialize(
        rankings_df.withColumn("films", F.size("ranks")), "rankings"
    ).where("films > 0")
    fetches_df = with_row_number(
        valid_df, ["url"], ["fetched_at", "page_id"], "fetch_no"
    )
    previous_df = fetches_df.select(
        "url",
        (F.col("fetch_no") + 1).alias("fetch_no"),
        F.col("ranks").alias("old_ranks"),
    )
    rank_pairs = F.map_zip_with(
        "old_ranks",
        "ranks",
        lambda _, old, new: F.struct(old.alias("old"), new.alias("new")),
    )
    old_rank = F.col("value.old")
    new_rank = F.col("value.new")
    movement = (
        F.when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(new_rank < old_rank, "up")
        .otherwise("down")
    )
    return (
        fetches_df.join(previous_df, ["url", "fetch_no"])
        .select("page_id", "url", F.explode(rank_pairs))
        .where(~old_rank.eqNullSafe(new_rank))
        .select(
            "page_id",
            "key.*",
            "url",
            old_rank.alias("old_rank"),
            new_rank.alias("new_rank"),
            movement.alias("movement"),
        )
    )


def _record(row: Column, index: Column) -> Column:
    name = row["name"]
    year = row["year"]
    rating = row["rating"]
    return F.struct(
        (index + 1).alias("row_no"),
        name.alias("movie_name"),
        before_first(row["title_text"], ".").alias("movie_rank"),
        strip_chars(year, "()").alias("movie_year"),
        rating.alias("movie_rating"),
        (name.isNull() | year.isNull() | rating.isNull()).alias("failed"),
    )
