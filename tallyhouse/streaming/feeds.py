"""Streaming table definitions. Each function takes streams and a folder, and returns a `Feed`.

Late rows are never dropped, so there are no watermarks, and the final tables do not depend on
micro-batch boundaries. Simple running totals use Spark's state store. Results that later rows can
retract, or that depend on previously seen rows, use a second stored table instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cricket.deliveries import aggregate_innings_scores
from tallyhouse.epidemic.analysis import aggregate_continent_daily_totals
from tallyhouse.epidemic.jobs import merge_reports, open_reports_table
from tallyhouse.epidemic.tables import REPORT_KEY
from tallyhouse.loyalty.analysis import BONUS_DISH, points_earned, purchases
from tallyhouse.operators.joins import join_facts
from tallyhouse.operators.merging import (
    merge_aggregates,
    first_sightings,
    filter_newer_records,
)
from tallyhouse.pages import charts
from tallyhouse.plans.scratch import temporary_table
from tallyhouse.snapshots.compare import count_rows_by_side
from tallyhouse.snapshots.layout import MANDATORY_COLUMNS
from tallyhouse.sources.sinks import get_result_path
from tallyhouse.sources.stored import BatchId, StoredTable
from tallyhouse.store.analysis import monthly_genre_sales
from tallyhouse.store.tables import GENRE_COLUMNS
from tallyhouse.streaming.runner import Feed, maintain_table

MAX_PUBLICATION_GAP = timedelta(hours=168)


def loyalty_balances(
    orders: DataFrame, menu: DataFrame, folder: str, bonus_dish: str = BONUS_DISH
) -> Feed:
    """Maintain each customer's purchases, spend, points and last order date using a static menu."""
    by_customer = purchases(orders, menu).groupBy("customer_id")
    balances = by_customer.agg(
        F.count("*").alias("purchases"),
        F.sum("price").alias("amount_spent"),
        F.sum(points_earned(bonus_dish)).alias("total_points"),
        F.max("order_date").alias("last_order_date"),
    )
    return maintain_table(balances, folder, ["customer_id"], follow_shuffle=True)


def live_scores(deliveries: DataFrame, folder: str) -> Feed:
    """Maintain innings scores from a ball-by-ball stream that may contain duplicates.

    Rows are deduplicated against a ledger that stores only row hashes, bucketed by match.
    """

    def merge_deliveries(
        scores: StoredTable, batch_df: DataFrame, batch_id: BatchId
    ) -> None:
        ledger = _open_ledger_table(
            batch_df, folder, ["match_id", "digest"], bucket_by=["match_id"]
        )
        hashed = batch_df.distinct().withColumn(
            "digest", F.unhex(F.md5(F.to_json(F.struct("*"))))
        )
        with first_sightings(ledger, hashed, batch_id) as flagged:
            deltas = aggregate_innings_scores(flagged.where("is_new"))
            merge_aggregates(
                scores,
                deltas,
                dict.fromkeys(deltas.drop(*scores.keys).columns, F.sum),
                batch_id,
            )

    return maintain_table(deliveries, folder, ["match_id", "inning"], merge_deliveries)


def genre_revenue(invoices: DataFrame, tracks: DataFrame, folder: str) -> Feed:
    """Maintain line counts and revenue per month and genre using a static track catalogue.

    Each micro-batch is aggregated as a batch job and merged into the table. A streaming join could
    not pre-aggregate lines by track, so a popular track would cause skew in a single task.
    """

    def merge_sales(table: StoredTable, batch_df: DataFrame, batch_id: BatchId) -> None:
        with temporary_table(
            monthly_genre_sales(batch_df, tracks), "genre-sales"
        ) as sales:
            merge_aggregates(
                table, sales, {"purchases": F.sum, "revenue": F.sum}, batch_id
            )

    return maintain_table(
        invoices, folder, ["month_start", *GENRE_COLUMNS], merge_sales
    )


def continent_totals(deaths: DataFrame, folder: str) -> Feed:
    """Maintain cases and deaths per continent and day, using each location's latest report.

    Dates affected by a batch are recomputed from the latest reports. Subtracting superseded
    reports instead would accumulate floating-point error.
    """

    def recompute_totals(
        totals: StoredTable, batch_df: DataFrame, batch_id: BatchId
    ) -> None:
        reports = open_reports_table(
            batch_df.sparkSession, get_result_path(folder, "reports")
        )
        merge_reports(reports, batch_df, batch_id)
        affected_dates = batch_df.select("report_date")
        recomputed = aggregate_continent_daily_totals(
            reports.read_matching(affected_dates)
        )
        if totals.exists():
            totals.replace(totals.read_matching(affected_dates), recomputed, batch_id)
        else:
            totals.overwrite(recomputed, batch_id)

    keys = ["continent", "report_date"]
    return maintain_table(
        deaths, folder, keys, recompute_totals, bucket_by=["report_date"]
    )


def matched_reports(
    deaths: DataFrame,
    vaccinations: DataFrame,
    folder: str,
    max_gap: timedelta = MAX_PUBLICATION_GAP,
) -> Feed:
    """Join case and vaccination reports on location and date if published within `max_gap`.

    A ledger stores each distinct report from both streams with the batch that ingested it. A
    matched pair is appended by the batch in which its second report arrives.
    """
    timestamp_cols = ["deaths_reported_at", "vaccinations_reported_at"]
    metric_cols = ["population", "new_cases", "new_vaccinations"]

    def tag_source(reports: DataFrame, source: str) -> DataFrame:
        source_cols = [name for name in metric_cols if name in reports.columns]
        return reports.select(
            F.lit(source).alias("feed"), *REPORT_KEY, "reported_at", *source_cols
        )

    def select_source(reports: DataFrame, source: str, *source_cols: str) -> DataFrame:
        renamed = [
            F.col(name).alias(f"{source}_{name}") for name in ("reported_at", "batch")
        ]
        return reports.where(F.col("feed") == source).select(
            *REPORT_KEY, *renamed, *source_cols
        )

    def append_pairs(
        pairs: StoredTable, batch_df: DataFrame, batch_id: BatchId
    ) -> None:
        ledger = _open_ledger_table(
            batch_df, folder, ["feed", *REPORT_KEY, "reported_at"], ["report_date"]
        )
        if not ledger.has_applied(batch_id):
            new_reports = filter_newer_records(ledger, batch_df, ["reported_at"])
            ledger.merge(
                new_reports.withColumn("batch", F.lit(batch_id.number).cast("bigint")),
                batch_id,
            )
        if pairs.has_applied(batch_id):
            return
        with temporary_table(
            ledger.read_matching(batch_df.select(*REPORT_KEY)), "days"
        ) as reports:
            cases = select_source(reports, "deaths", "population", "new_cases")
            doses = select_source(reports, "vaccinations", "new_vaccinations")
            within_gap = F.abs(
                F.col(timestamp_cols[0]) - F.col(timestamp_cols[1])
            ) <= F.lit(max_gap)
            is_new = F.greatest("deaths_batch", "vaccinations_batch") == batch_id.number
            matched = join_facts(cases, doses, REPORT_KEY).where(within_gap & is_new)
            pairs.merge(matched.select(*pairs.keys, *metric_cols), batch_id)

    combined = tag_source(deaths, "deaths").unionByName(
        tag_source(vaccinations, "vaccinations"), True
    )
    return maintain_table(
        combined, folder, [*REPORT_KEY, *timestamp_cols], append_pairs, ["report_date"]
    )


def film_history(pages: DataFrame, folder: str) -> Feed:
    """Maintain each film's best rank, first and last seen times and fetch count per list.

    Pages with the same fetch time count as one fetch but may have different ranks, so the
    deduplication ledger applies only to the fetch count.
    """
    keys = ["url", *charts.FILM_KEY]
    merge_funcs = {
        "best_rank": F.min,
        "first_seen": F.min,
        "last_seen": F.max,
        "fetches": F.sum,
    }

    def merge_ranks(
        history: StoredTable, batch_df: DataFrame, batch_id: BatchId
    ) -> None:
        ledger = _open_ledger_table(
            batch_df, folder, [*keys, "fetched_at"], ["url", "fetched_at"]
        )
        best_ranks = batch_df.groupBy(*ledger.keys).agg(F.min("value").alias("rank"))
        with first_sightings(ledger, best_ranks, batch_id) as flagged:
            batch_stats = flagged.groupBy(*keys).agg(
                F.min("rank").alias("best_rank"),
                F.min("fetched_at").alias("first_seen"),
                F.max("fetched_at").alias("last_seen"),
                F.count_if("is_new").alias("fetches"),
            )
            merge_aggregates(history, batch_stats, merge_funcs, batch_id)

    ranks = charts.scrape(pages).select(
        "url", "fetched_at", F.explode(charts.film_ranks())
    )
    return maintain_table(ranks.select("*", "key.*"), folder, keys, merge_ranks)


def extract_balance(lines: DataFrame, folder: str) -> Feed:
    """Maintain total and unmatched row counts per shop for the old and new extracts.

    A ledger stores each distinct row's surplus (old count minus new count). Each batch updates a
    shop's counts by the change in the affected surpluses. The shop table is committed before the
    ledger, so a batch retried after a failure between the commits sees the ledger unchanged.
    """

    def merge_counts(
        shops: StoredTable, batch_df: DataFrame, batch_id: BatchId
    ) -> None:
        ledger = _open_ledger_table(batch_df, folder, MANDATORY_COLUMNS)
        entries = _join_ledger_surplus(count_rows_by_side(batch_df), ledger)
        with temporary_table(entries, "ledger-entries") as affected:
            before = F.col("surplus")
            after = before + F.col("old_count") - F.col("new_count")
            deltas = affected.groupBy("shop_code").agg(
                F.sum("old_count").alias("old_rows"),
                F.sum("new_count").alias("new_rows"),
                F.sum(_clamp_non_negative(after) - _clamp_non_negative(before)).alias(
                    "only_old"
                ),
                F.sum(_clamp_non_negative(-after) - _clamp_non_negative(-before)).alias(
                    "only_new"
                ),
            )
            merge_aggregates(
                shops, deltas, dict.fromkeys(deltas.columns[1:], F.sum), batch_id
            )
            if not ledger.has_applied(batch_id):
                ledger.merge(
                    affected.select(*ledger.keys, after.alias("surplus")), batch_id
                )

    return maintain_table(lines, folder, ["shop_code"], merge_counts)


def _open_ledger_table(
    batch_df: DataFrame,
    folder: str,
    keys: Sequence[str],
    bucket_by: Sequence[str] | None = None,
) -> StoredTable:
    return StoredTable(
        batch_df.sparkSession,
        get_result_path(folder, "ledger"),
        keys,
        bucket_by=bucket_by,
    )


def _join_ledger_surplus(counts: DataFrame, ledger: StoredTable) -> DataFrame:
    if not ledger.exists():
        return counts.withColumn("surplus", F.lit(0))
    existing = ledger.read_matching(counts.select(*ledger.keys))
    return counts.join(existing, ledger.keys, "left").fillna({"surplus": 0})


def _clamp_non_negative(value: Column) -> Column:
    return F.greatest(value, F.lit(0))
