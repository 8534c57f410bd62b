"""Publish user-facing reports as sorted files."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.epidemic import analysis as epidemic
from tallyhouse.epidemic import sql as epidemic_sql
from tallyhouse.epidemic import tables as epidemic_tables
from tallyhouse.loyalty import analysis as loyalty
from tallyhouse.loyalty import sql as loyalty_sql
from tallyhouse.loyalty import tables as loyalty_tables
from tallyhouse.plans.parallelism import run_concurrently, sort_skewed
from tallyhouse.plans.scratch import scratch_folder, temporary_table
from tallyhouse.sources.lines import assign_row_numbers
from tallyhouse.sources.sinks import get_result_path, write_parquet
from tallyhouse.sources.tables import load_table
from tallyhouse.store import analysis as store
from tallyhouse.store import sql as store_sql
from tallyhouse.store.tables import INVOICES

# Sort keys for each published report, ascending with nulls last.
SORT_KEYS = {
    "loyalty_report": ["customer_id"],
    "loyalty_pre_join_totals": ["customer_id"],
    "loyalty_promo_points": ["customer_id"],
    "loyalty_member_ranking": ["customer_id", "order_date", "product_name"],
    "epi_vaccination_totals": ["continent", "location_name", "report_date"],
    "store_top_customer_ties": ["billing_country"],
}

_SORT_COLUMNS = ("sort_1", "sort_2", "sort_3")


def publish_answers(
    orders: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    deaths: DataFrame,
    vaccinations: DataFrame,
    invoices: DataFrame,
    output_dir: str,
) -> dict[str, DataFrame]:
    """Write each report in `SORT_KEYS` as files that are globally sorted in file name order."""

    def publish_report(name: str, report_df: DataFrame) -> DataFrame:
        # A global sort reads its input twice, first to sample the range boundaries.
        with temporary_table(report_df, "unsorted") as unsorted_df:
            sorted_df = sort_skewed(
                unsorted_df, list(map(F.asc_nulls_last, SORT_KEYS[name]))
            )
            return write_parquet(sorted_df, get_result_path(output_dir, name))

    with temporary_table(
        loyalty.aggregate_orders(orders), "order-tally"
    ) as order_counts:
        member_days = loyalty.member_days(order_counts, menu, members)
        reports = {
            "loyalty_report": loyalty.customer_summary(order_counts, menu),
            "loyalty_pre_join_totals": loyalty.pre_join_totals(member_days),
            "loyalty_promo_points": loyalty.new_year_promotion_points(member_days),
            "loyalty_member_ranking": loyalty.member_ranking(
                order_counts, menu, members
            ),
            "epi_vaccination_totals": epidemic.vaccination_totals(deaths, vaccinations),
            "store_top_customer_ties": store.top_customer_ties(invoices),
        }
        writes = [partial(publish_report, *report) for report in reports.items()]
        return dict(zip(reports, run_concurrently(orders.sparkSession, writes)))


def published_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports, then read back each row's position in the files and its sort keys."""

    def read_sort_positions(name: str, published_df: DataFrame) -> DataFrame:
        file_name = F.col("_metadata.file_name")
        row_index = F.col("_metadata.row_index")
        values = [*map(F.col, SORT_KEYS[name]), F.lit(None), F.lit(None)]
        positioned_df = published_df.select(
            F.lit(name).alias("answer_name"),
            F.struct(file_name.alias("split"), row_index.alias("row")).alias(
                "sort_position"
            ),
            *[
                value.cast("string").alias(alias)
                for alias, value in zip(_SORT_COLUMNS, values)
            ],
        )
        return assign_row_numbers(positioned_df, "sort_position")

    published = publish_answers(
        *loyalty_tables.load_all(spark, data_dir),
        *epidemic_tables.load_all(spark, data_dir),
        load_table(spark, data_dir, INVOICES),
        scratch_folder(spark, "published"),
    )
    reads = [partial(read_sort_positions, *report) for report in published.items()]
    return reduce(DataFrame.union, run_concurrently(spark, reads))


def _order_sql(name: str, report_sql: str) -> str:
    sort_keys = SORT_KEYS[name]
    values = zip(_SORT_COLUMNS, [*sort_keys, "NULL", "NULL"])
    return f"""
    SELECT '{name}' AS answer_name,
           row_number() OVER (ORDER BY {", ".join(sort_keys)}) AS sort_position,
           {", ".join(f"{value}::VARCHAR AS {alias}" for alias, value in values)}
    FROM ({report_sql})
    """


PUBLISHED_ORDER_SQL = " UNION ALL ".join(
    [
        _order_sql("loyalty_report", loyalty_sql.CUSTOMER_SUMMARY),
        _order_sql("loyalty_pre_join_totals", loyalty_sql.PRE_JOIN_TOTALS),
        _order_sql("loyalty_promo_points", loyalty_sql.NEW_YEAR_PROMOTION_POINTS),
        _order_sql("loyalty_member_ranking", loyalty_sql.MEMBER_RANKING),
        _order_sql("epi_vaccination_totals", epidemic_sql.VACCINATION_TOTALS),
        _order_sql("store_top_customer_ties", store_sql.TOP_CUSTOMER_TIES),
    ]
)
