"""The restaurant's tables. None has a primary key: duplicate orders are separate purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import load_table

ORDERS = "diner_orders"
MENU = "diner_menu"
MEMBERS = "diner_members"

SCHEMAS = {
    ORDERS: "customer_id string, order_date date, product_id bigint",
    MENU: "product_id bigint, product_name string, price int",
    MEMBERS: "customer_id string, join_date date",
}


def load_orders_and_menu(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the orders and menu tables, for queries that do not depend on membership."""
    return load_table(spark, data_dir, ORDERS), load_table(spark, data_dir, MENU)


def load_all(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the orders, menu and members tables."""
    return *load_orders_and_menu(spark, data_dir), load_table(spark, data_dir, MEMBERS)
