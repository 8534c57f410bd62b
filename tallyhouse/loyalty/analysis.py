"""Transformations for the loyalty analysis.

A purchase is an order joined to a matching menu row. Duplicate rows in any table are all counted,
and null `customer_id` values are treated as a single customer who is never a member.

A shared house card can account for a large share of all orders. To limit this skew, orders are
pre-aggregated to at most one row per customer, day and product before partitioning by customer.
Every function accepts either raw orders or the output of `aggregate_orders`, so a full analysis
scans the orders once.

Partition counts for the pre-aggregation and the per-customer stages depend on the number of
orders. Parquet stores that count in its metadata; materialize orders first if they are expensive
to compute.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import currency_label
from tallyhouse.operators.joins import HotKeys, JoinType, join_as_of, lookup_join
from tallyhouse.operators.ranking import descending_order, keep_max_totals
from tallyhouse.plans.parallelism import repartition_by_row_count, repeat_rows

# Terms of the points scheme and of its promotion for new members.
POINTS_PER_DOLLAR = 10
BONUS_FACTOR = 2
BONUS_DISH = "sushi"
PROMOTION_DAYS = 7
PROMOTION_CUTOFF = date(2021, 1, 31)

COPIES = "copies"


def aggregate_orders(orders: DataFrame) -> DataFrame:
    """Count orders per customer, day and product as `copies`. No-op if already aggregated."""
    if COPIES in orders.columns:
        return orders
    group_keys = ["customer_id", "order_date", "product_id"]
    # Few orders are duplicates, so map-side aggregation would hold a whole input split in memory.
    repartitioned = repartition_by_row_count(orders, group_keys, orders.count())
    return repartitioned.groupBy(*group_keys).agg(F.count("*").alias(COPIES))


def purchases(orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Join orders to their product name and price, dropping products that are not on the menu."""
    return orders.join(menu, "product_id")


def points_earned(bonus_dish: str = BONUS_DISH) -> Column:
    """Return the points for one purchase, excluding promotions."""
    factor = F.when(F.col("product_name") == bonus_dish, BONUS_FACTOR).otherwise(1)
    return F.col("price").cast("bigint") * POINTS_PER_DOLLAR * factor


def total_spend(orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Return each customer's total spend as a currency string such as `$76`."""
    total_spent = currency_label(_total(orders, F.col("price"))).alias("total_spent")
    return purchases(orders, menu).groupBy("customer_id").agg(total_spent)


def visit_days(orders: DataFrame) -> DataFrame:
    """Count distinct order dates per customer."""
    return orders.groupBy("customer_id").agg(
        F.count_distinct("order_date").alias("visit_days")
    )


def total_points(
    orders: DataFrame, menu: DataFrame, bonus_dish: str = BONUS_DISH
) -> DataFrame:
    """Sum each customer's points, regardless of membership."""
    points = _total(orders, points_earned(bonus_dish)).alias("total_points")
    return purchases(orders, menu).groupBy("customer_id").agg(points)


def customer_summary(
    orders: DataFrame, menu: DataFrame, bonus_dish: str = BONUS_DISH
) -> DataFrame:
    """Compute visit days, spend and points for every customer with an order, in a single pass."""
    order_items = _join_menu_by_customer(
        orders, menu.withColumn("on_menu", F.lit(True)), "left"
    )
    total_spent = currency_label(_total(order_items, F.col("price")))
    return order_items.groupBy("customer_id").agg(
        F.count_distinct("order_date").alias("visit_days"),
        F.when(F.bool_or("on_menu"), total_spent).alias("total_spent"),
        _total(order_items, points_earned(bonus_dish)).alias("total_points"),
    )


def first_items(orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Return each customer's first-day items. Undated purchases count only if all are undated."""
    first_day = F.min("first_bought").over(Window.partitionBy("customer_id"))
    return (
        purchases(orders, menu)
        .groupBy("customer_id", "product_name")
        .agg(F.min("order_date").alias("first_bought"))
        .withColumn("first_day", first_day)
        .where(F.col("first_bought").eqNullSafe(F.col("first_day")))
        .select("customer_id", "product_name")
    )


def purchase_sequence(orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Return every purchase with the customer's visit number. Null dates sort last."""
    order_items = _join_menu_by_customer(orders, menu)
    visit_no = (
        F.dense_rank().over(_customer_date_window()).cast("bigint").alias("visit_no")
    )
    return _expand_copies_by_customer(
        order_items.select(
            "customer_id", "order_date", "product_name", visit_no, COPIES
        )
    )


def top_item(orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Return the most purchased item and its count, breaking ties by ascending name."""
    by_product = purchases(orders, menu).groupBy("product_name")
    counts = by_product.agg(_total(orders, F.lit(1)).alias("purchase_count"))
    return counts.orderBy(*descending_order("purchase_count", "product_name")).limit(1)


def favourite_items(orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Return each customer's most purchased items, including ties. Null names count as zero."""
    order_items = _join_menu_by_customer(orders, menu)
    by_customer_product = order_items.groupBy("customer_id", "product_name")
    counts = by_customer_product.agg(
        _count_named_dishes(order_items).alias("order_count")
    )
    return keep_max_totals(counts, ["customer_id"], "order_count")


def first_after_join(
    orders: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each member's purchases on their first visit after their join date."""
    return _nearest_visit(orders, menu, members, "after")


def last_before_join(
    orders: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each member's purchases on their last visit before their join date."""
    return _nearest_visit(orders, menu, members, "before").drop("order_date")


def member_days(
    orders: DataFrame, menu: DataFrame, members: DataFrame, bonus_dish: str = BONUS_DISH
) -> DataFrame:
    """Return each member's daily totals, with each of their join dates and its enrolment count.

    Both sides of the join have at most one row per customer and calendar day.
    """
    order_items = _join_menu_by_customer(orders, menu)
    daily_totals = order_items.groupBy("customer_id", "order_date").agg(
        _count_named_dishes(order_items).alias("items"),
        _total(order_items, F.col("price")).alias("spent"),
        _total(order_items, points_earned(bonus_dish)).alias("points"),
    )
    return daily_totals.join(_count_enrolments(members), "customer_id")


def pre_join_totals(daily_totals: DataFrame) -> DataFrame:
    """Sum each member's named items and spend before joining, from `member_days` output."""
    return (
        daily_totals.where(F.col("order_date") < F.col("join_date"))
        .groupBy("customer_id")
        .agg(
            F.sum(F.col("items") * F.col("enrolments")).alias("total_items"),
            F.sum(F.col("spent") * F.col("enrolments")).alias("amount_spent"),
        )
    )


def new_year_promotion_points(daily_totals: DataFrame) -> DataFrame:
    """Sum `member_days` points since joining, at the bonus rate for join dates in ISO week 1."""
    since_joining = daily_totals.where(F.col("order_date") >= F.col("join_date"))
    return _promotion_points(since_joining, F.weekofyear("join_date") == 1)


def first_week_promotion_points(
    daily_totals: DataFrame, cutoff: date = PROMOTION_CUTOFF
) -> DataFrame:
    """Sum `member_days` points through `cutoff`, at the bonus rate in a member's first week."""
    in_first_week = F.datediff("order_date", "join_date").between(0, PROMOTION_DAYS - 1)
    return _promotion_points(
        daily_totals.where(F.col("order_date") <= cutoff), in_first_week
    )


def member_flag(orders: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Return every order with its menu item, flagged `Y` on or after the join date, else `N`."""
    order_items = orders.join(menu, "product_id", "left")
    hot_keys = HotKeys(orders, ["customer_id"])
    joined = lookup_join(order_items, members, ["customer_id"], "left", hot=hot_keys)
    output_cols = [*_member_flag_columns(), *{COPIES}.intersection(orders.columns)]
    return _expand_copies(joined.select(output_cols))


def member_ranking(orders: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Extend `member_flag` with each member order's rank by date, null for non-member orders."""
    return CustomerTimeline.of(orders, menu, members).member_ranking()


@dataclass(frozen=True)
class CustomerTimeline:
    """Aggregated orders enriched with menu items, join dates and per-customer visit order.

    Building it takes one shuffle by customer. Once `rows` is materialized, every query that
    depends on visit order is a filter on it.
    """

    rows: DataFrame

    @classmethod
    def of(
        cls, orders: DataFrame, menu: DataFrame, members: DataFrame
    ) -> CustomerTimeline:
        order_items = _join_menu_by_customer(
            orders, menu.withColumn("on_menu", F.lit(True)), "left"
        )
        joined = order_items.join(_count_enrolments(members), "customer_id", "left")
        weighted = joined.withColumn(
            "pairings", F.col(COPIES) * F.coalesce("enrolments", F.lit(1))
        )

        order_date = F.col("order_date")
        join_date = F.col("join_date")
        post_join_date = F.when(F.col("on_menu") & (order_date > join_date), order_date)
        pre_join_date = F.when(F.col("on_menu") & (order_date < join_date), order_date)
        member_orders = F.sum(F.when(order_date >= join_date, F.col("pairings")))
        day_window = _customer_date_window().rangeBetween(
            Window.currentRow, Window.currentRow
        )
        full_window = _customer_date_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        rank = (
            member_orders.over(_customer_date_window())
            - member_orders.over(day_window)
            + 1
        )
        window_cols = {
            "ranking": F.when(order_date >= join_date, rank),
            "first_after_join": post_join_date
            == F.min(post_join_date).over(full_window),
            "last_before_join": pre_join_date == F.max(pre_join_date).over(full_window),
            "earliest_join": join_date.eqNullSafe(F.min(join_date).over(full_window)),
            "customer_rows": F.sum("pairings").over(full_window),
            "visit_no": F.dense_rank()
            .over(_customer_date_window("on_menu"))
            .cast("bigint"),
        }
        return cls(weighted.withColumns(window_cols).drop("product_id", "enrolments"))

    def member_ranking(self) -> DataFrame:
        return self._repeated(
            "pairings", F.lit(True), *_member_flag_columns(), "ranking"
        )

    def member_flag(self) -> DataFrame:
        return self._repeated("pairings", F.lit(True), *_member_flag_columns())

    def purchase_sequence(self) -> DataFrame:
        output_cols = "customer_id", "order_date", "product_name", "visit_no"
        return self._repeated(
            COPIES, F.col("on_menu") & F.col("earliest_join"), *output_cols
        )

    def first_items(self) -> DataFrame:
        first_visits = self.rows.where(F.col("on_menu") & (F.col("visit_no") == 1))
        return first_visits.select("customer_id", "product_name").distinct()

    def first_after_join(self) -> DataFrame:
        output_cols = "customer_id", "product_name", "order_date"
        return self._repeated("pairings", F.col("first_after_join"), *output_cols)

    def last_before_join(self) -> DataFrame:
        return self._repeated(
            "pairings", F.col("last_before_join"), "customer_id", "product_name"
        )

    def _repeated(
        self, count_col: str, condition: Column, *output_cols: Column | str
    ) -> DataFrame:
        filtered = self.rows.where(condition).select(
            *output_cols, count_col, "customer_rows"
        )
        return repeat_rows(filtered, count_col, F.col("customer_rows")).drop(
            "customer_rows"
        )


def _join_menu_by_customer(
    orders: DataFrame, menu: DataFrame, how: JoinType = "inner"
) -> DataFrame:
    """Join aggregated orders to the menu and repartition by customer into small partitions."""
    order_items = aggregate_orders(orders).join(menu, "product_id", how)
    return repartition_by_row_count(order_items, ["customer_id"], orders.count())


def _total(orders: DataFrame, value: Column) -> Column:
    return F.sum(value * F.col(COPIES) if COPIES in orders.columns else value)


def _count_named_dishes(orders: DataFrame) -> Column:
    return _total(orders, F.col("product_name").isNotNull().cast("int"))


def _customer_date_window(*extra_keys: str) -> WindowSpec:
    return Window.partitionBy("customer_id", *extra_keys).orderBy(
        F.asc_nulls_last("order_date")
    )


def _count_enrolments(members: DataFrame) -> DataFrame:
    return members.groupBy("customer_id", "join_date").agg(
        F.count("*").alias("enrolments")
    )


def _member_flag_columns() -> list[Column | str]:
    flag = F.when(F.col("order_date") >= F.col("join_date"), "Y").otherwise("N")
    return [
        "customer_id",
        "order_date",
        "product_name",
        "price",
        flag.alias("member_flag"),
    ]


def _expand_copies(df: DataFrame) -> DataFrame:
    return repeat_rows(df, COPIES, F.col(COPIES)) if COPIES in df.columns else df


def _expand_copies_by_customer(df: DataFrame) -> DataFrame:
    return repeat_rows(
        df, COPIES, F.sum(COPIES).over(Window.partitionBy("customer_id"))
    )


def _nearest_visit(
    orders: DataFrame, menu: DataFrame, members: DataFrame, direction: str
) -> DataFrame:
    hot_keys = HotKeys(orders, ["customer_id"])
    output_cols = [
        "customer_id",
        "product_name",
        "order_date",
        *{COPIES}.intersection(orders.columns),
    ]
    order_items = purchases(orders, menu).select(output_cols)
    date_cols = "order_date", "join_date"
    nearest = join_as_of(
        order_items, members, "customer_id", *date_cols, direction, hot_keys
    )
    return _expand_copies(nearest.select(output_cols))


def _promotion_points(daily_totals: DataFrame, is_eligible: Column) -> DataFrame:
    bonus_points = F.col("spent") * POINTS_PER_DOLLAR * BONUS_FACTOR
    points = F.when(is_eligible, bonus_points).otherwise(F.col("points")) * F.col(
        "enrolments"
    )
    return daily_totals.groupBy("customer_id").agg(F.sum(points).alias("total_points"))
