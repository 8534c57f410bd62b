"""Loyalty queries over a data directory. Any output is written to shared scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.loyalty import activity, analysis, jobs
from tallyhouse.loyalty.tables import ORDERS, load_all, load_orders_and_menu
from tallyhouse.plans.scratch import scratch_folder
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.sinks import write_parquet
from tallyhouse.sources.tables import load_table


def load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders, menu and members tables and profile each stored column."""
    namespace = Namespace(
        spark, "tallyhouse_loyalty", scratch_folder(spark, "loyalty-tables")
    )
    return jobs.create_and_load_tables(*load_all(spark, data_dir), namespace)


def report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all analysis results and return each customer's visit days, spend and points."""
    return jobs.run_analysis(
        *load_all(spark, data_dir), scratch_folder(spark, "loyalty-report")
    )


def total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total spend."""
    return analysis.total_spend(*load_orders_and_menu(spark, data_dir))


def visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct order dates per customer."""
    return analysis.visit_days(load_table(spark, data_dir, ORDERS))


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's points, excluding promotions."""
    return analysis.total_points(*load_orders_and_menu(spark, data_dir))


def first_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items each customer purchased on their first day."""
    return analysis.first_items(*load_orders_and_menu(spark, data_dir))


def purchase_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every purchase with the customer's visit number."""
    return analysis.purchase_sequence(*load_orders_and_menu(spark, data_dir))


def top_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most purchased item."""
    return analysis.top_item(*load_orders_and_menu(spark, data_dir))


def favourite_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most purchased items."""
    return analysis.favourite_items(*load_orders_and_menu(spark, data_dir))


def first_after_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's purchases on their first visit after joining."""
    return analysis.first_after_join(*load_all(spark, data_dir))


def last_before_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's purchases on their last visit before joining."""
    return analysis.last_before_join(*load_all(spark, data_dir))


def pre_join_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's item count and spend before joining."""
    return analysis.pre_join_totals(analysis.member_days(*load_all(spark, data_dir)))


def new_year_promotion_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member points, with double points on all items for those who joined in ISO week 1."""
    return analysis.new_year_promotion_points(
        analysis.member_days(*load_all(spark, data_dir))
    )


def first_week_promotion_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member points through January, with double points on all items in their first week."""
    return analysis.first_week_promotion_points(
        analysis.member_days(*load_all(spark, data_dir))
    )


def member_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order, flagged if a member placed it."""
    return analysis.member_flag(*load_all(spark, data_dir))


def member_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the denormalized table of flagged and ranked orders."""
    ranked = analysis.member_ranking(*load_all(spark, data_dir))
    return write_parquet(ranked, scratch_folder(spark, "member-ranking"))


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and visits per month and overall."""
    return activity.active_customers(load_table(spark, data_dir, ORDERS))


def member_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly activity for each join-month cohort, before and after joining."""
    return activity.member_cohorts(*load_all(spark, data_dir))
