"""Jobs that load the restaurant's tables and run the full loyalty analysis."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.loyalty import analysis
from tallyhouse.loyalty.tables import MEMBERS, MENU, ORDERS, SCHEMAS
from tallyhouse.operators.profiling import profile_columns
from tallyhouse.plans.parallelism import run_concurrently
from tallyhouse.plans.scratch import temporary_table
from tallyhouse.sources.catalog import Namespace, cast_to_schema
from tallyhouse.sources.sinks import save_results
from tallyhouse.sources.tables import require_schema


def create_and_load_tables(
    orders: DataFrame, menu: DataFrame, members: DataFrame, namespace: Namespace
) -> DataFrame:
    """Recreate and load the orders, menu and members tables, and profile the stored data.

    Input values may be strings. All three inputs are validated before any table is modified, so a
    validation failure leaves the existing tables unchanged.
    """
    inputs = {ORDERS: orders, MENU: menu, MEMBERS: members}
    typed_dfs = {
        name: cast_to_schema(df, SCHEMAS[name], name) for name, df in inputs.items()
    }

    def load_and_profile(name: str) -> DataFrame:
        namespace.create_table(name, SCHEMAS[name])
        namespace.append(name, typed_dfs[name])
        return _profile_loaded_table(namespace.read(name), name)

    profiles = run_concurrently(
        orders.sparkSession, [partial(load_and_profile, name) for name in typed_dfs]
    )
    return reduce(DataFrame.union, profiles)


def run_analysis(
    orders: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    output: str,
    bonus_dish: str = analysis.BONUS_DISH,
) -> DataFrame:
    """Save all analysis results under `output` and return the per-customer summary.

    Orders are scanned once into a pre-aggregated table that feeds every result. The six results
    that depend on visit order share one materialized `CustomerTimeline`.
    """
    orders = require_schema(orders, SCHEMAS[ORDERS], ORDERS)
    menu = require_schema(menu, SCHEMAS[MENU], MENU)
    members = require_schema(members, SCHEMAS[MEMBERS], MEMBERS)
    with temporary_table(
        analysis.aggregate_orders(orders), "order-tally"
    ) as order_counts:
        totals = {
            "member_days": analysis.member_days(
                order_counts, menu, members, bonus_dish
            ),
            "customer_summary": analysis.customer_summary(
                order_counts, menu, bonus_dish
            ),
            "favourite_items": analysis.favourite_items(order_counts, menu),
            "top_item": analysis.top_item(order_counts, menu),
        }
        timeline = analysis.CustomerTimeline.of(order_counts, menu, members)
        write_jobs = [
            partial(_save_totals, totals, output),
            partial(_save_visits, timeline, output),
        ]
        saved, _ = run_concurrently(orders.sparkSession, write_jobs)
    return saved["customer_summary"]


def _save_totals(totals: dict[str, DataFrame], output: str) -> dict[str, DataFrame]:
    saved = save_results(totals, output)
    member_results = {
        "pre_join_totals": analysis.pre_join_totals(saved["member_days"]),
        "new_year_promotion_points": analysis.new_year_promotion_points(
            saved["member_days"]
        ),
        "first_week_promotion_points": analysis.first_week_promotion_points(
            saved["member_days"]
        ),
    }
    return saved | save_results(member_results, output)


def _save_visits(timeline: analysis.CustomerTimeline, output: str) -> None:
    with temporary_table(timeline.rows, "timeline") as timeline_df:
        materialized = analysis.CustomerTimeline(timeline_df)
        result_builders = {
            "member_ranking": materialized.member_ranking,
            "member_flag": materialized.member_flag,
            "purchase_sequence": materialized.purchase_sequence,
            "first_items": materialized.first_items,
            "first_after_join": materialized.first_after_join,
            "last_before_join": materialized.last_before_join,
        }
        save_results(result_builders, output)


def _profile_loaded_table(df: DataFrame, table_name: str) -> DataFrame:
    min_max_aggs = {
        "min_text": lambda column: F.min(column).cast("string"),
        "max_text": lambda column: F.max(column).cast("string"),
    }
    return profile_columns(df, distinct=True, extra=min_max_aggs).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        *min_max_aggs,
    )
