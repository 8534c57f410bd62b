"""Tests for the loyalty analysis, using a small dataset with hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.loyalty import analysis, jobs, queries, sql
from tallyhouse.loyalty.tables import MEMBERS, MENU, ORDERS, SCHEMAS, load_all
from tallyhouse.plans import parallelism
from tallyhouse.plans.inspection import summarize_plan
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.tables import SchemaError
from tests.support import (
    assert_matches_sql,
    assert_rows,
    largest_partition_share,
    read_parquet_parts,
    fetch_sql_rows,
)


def january_date(day):
    return date(2021, 1, day)


# Three customers' purchases as (month-day, product ID), the menu, and the two members' join dates.
PURCHASES = {
    "A": [
        ("01-01", 1),
        ("01-01", 2),
        ("01-07", 2),
        ("01-10", 3),
        ("01-11", 3),
        ("01-11", 3),
    ],
    "B": [
        ("01-01", 2),
        ("01-02", 2),
        ("01-04", 1),
        ("01-11", 1),
        ("01-16", 3),
        ("02-01", 3),
    ],
    "C": [("01-01", 3), ("01-01", 3), ("01-07", 3)],
}
DISHES = [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)]
JOIN_DATES = [("A", january_date(7)), ("B", january_date(9))]


@pytest.fixture(scope="module")
def example(table):
    orders = [
        (customer_id, date.fromisoformat(f"2021-{month_day}"), product_id)
        for customer_id, purchases in PURCHASES.items()
        for month_day, product_id in purchases
    ]
    rows_by_table = {ORDERS: orders, MENU: DISHES, MEMBERS: JOIN_DATES}
    return [table(SCHEMAS[name], rows) for name, rows in rows_by_table.items()]


@pytest.fixture(scope="module")
def saved(spark, example, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("loyalty"))
    jobs.run_analysis(*example, output_dir)
    return lambda name: spark.read.parquet(f"{output_dir}/{name}")


@pytest.mark.parametrize(
    ("answer", "expected"),
    {
        "customer_summary": [
            ("A", 4, "$76", 860),
            ("B", 6, "$74", 940),
            ("C", 2, "$36", 360),
        ],
        "first_items": [("A", "curry"), ("A", "sushi"), ("B", "curry"), ("C", "ramen")],
        "top_item": [("ramen", 8)],
        "favourite_items": [("A", "ramen", 3), ("C", "ramen", 3)]
        + [("B", dish, 2) for dish in ("curry", "ramen", "sushi")],
        "first_after_join": [
            ("A", "ramen", january_date(10)),
            ("B", "sushi", january_date(11)),
        ],
        "last_before_join": [("A", "curry"), ("A", "sushi"), ("B", "sushi")],
        "pre_join_totals": [("A", 2, 25), ("B", 3, 40)],
        "new_year_promotion_points": [("A", 1020), ("B", 680)],
        "first_week_promotion_points": [("A", 1370), ("B", 820)],
    }.items(),
)
def test_saved_output_matches_expected_rows(saved, answer, expected):
    assert_rows(saved(answer), expected)


@pytest.mark.parametrize(
    ("answer", "column", "by_customer"),
    [
        ("purchase_sequence", "visit_no", ["112344", "123456", "112"]),
        ("member_flag", "member_flag", ["NNYYYY", "NNNYYY", "NNN"]),
        ("member_ranking", "ranking", ["--1233", "---123", "---"]),
    ],
)
def test_saved_output_matches_expected_sequence_by_date(
    saved, answer, column, by_customer
):
    sorted_rows = saved(answer).orderBy("customer_id", "order_date").collect()
    assert "".join(str(row[column] or "-") for row in sorted_rows) == "".join(
        by_customer
    )


def test_bonus_dish_is_configurable(example):
    points_df = analysis.total_points(*example[:2], bonus_dish="ramen")
    assert_rows(points_df, [("A", 1120), ("B", 980), ("C", 720)])


def test_analysis_rejects_invalid_schema(example, tmp_path):
    orders, menu, members = example
    with pytest.raises(SchemaError, match="price is missing"):
        jobs.run_analysis(orders, menu.drop("price"), members, str(tmp_path))


def test_load_accepts_strings_is_idempotent_and_keeps_tables_on_error(
    spark, example, tmp_path
):
    orders, menu, members = (
        df.select([df[name].cast("string") for name in df.columns]) for df in example
    )
    namespace = Namespace(spark, "restaurant", str(tmp_path))
    for _ in range(2):
        jobs.create_and_load_tables(orders, menu, members, namespace)
    with pytest.raises(SchemaError, match="'ten' in price"):
        jobs.create_and_load_tables(
            orders.limit(1), menu.replace("10", "ten"), members, namespace
        )
    assert_rows(namespace.read(MENU), DISHES)
    assert namespace.read(ORDERS).count() == 15


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir", "empty_dir"])
def test_activity_estimates_are_close_to_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = fetch_sql_rows(
        data_dir,
        """SELECT coalesce(strftime(order_date, '%Y-%m'), 'all'), count(*),
                  count(DISTINCT customer_id), count(DISTINCT (customer_id, order_date))
           FROM diner_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
           GROUP BY ROLLUP (strftime(order_date, '%Y-%m'))""",
    )
    estimated = queries.active_customers(spark, data_dir).collect()
    for actual, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


@pytest.fixture
def order_plans(spark, monkeypatch):
    """Capture the query plans of writes and collects, once per scan of the raw orders table."""
    plans = []

    def spy_on_action(cls, method_name, get_df):
        original_method = getattr(cls, method_name)

        def wrapper(self, *args):
            plan = summarize_plan(get_df(self))
            plans.extend([plan] * plan.text.count(f"{ORDERS}.parquet"))
            return original_method(self, *args)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    spy_on_action(type(spark.range(0)), "collect", lambda df: df)
    monkeypatch.setattr(parallelism, "MAX_CONCURRENT_ACTIONS", 1)
    return plans


def test_analysis_scans_orders_once(
    spark, awkward_dir, tmp_path, configure, order_plans
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    jobs.run_analysis(*load_all(spark, awkward_dir), str(tmp_path))
    assert len(order_plans) == 1
    for output_path in tmp_path.iterdir():
        if output_path.name != "member_days":
            expected_sql = getattr(sql, output_path.name.upper())
            assert_matches_sql(
                spark.read.parquet(str(output_path)), awkward_dir, expected_sql
            )


@pytest.mark.parametrize("query", [queries.first_after_join, queries.last_before_join])
def test_as_of_query_shuffles_orders_once(
    spark, large_dir, configure, order_plans, query
):
    configure("spark.sql.autoBroadcastJoinThreshold", "8k")
    query(spark, large_dir).collect()
    sample_plan, join_plan = order_plans
    # One shuffle each for orders, members, and the per-task nearest matches.
    assert (
        "Sample" in sample_plan.text
        and join_plan.shuffles == 3
        and ", Partial" in join_plan.text
    )


def test_member_ranking_avoids_skew_from_duplicate_orders(
    spark, example, as_if_large, monkeypatch
):
    monkeypatch.setattr(parallelism, "ROWS_PER_GROUP", 100)
    order_exprs = (
        "'A' AS customer_id",
        "date'2021-02-01' AS order_date",
        "1L AS product_id",
    )
    ranked_df = analysis.member_ranking(
        spark.range(20_050).selectExpr(*order_exprs), *example[1:]
    )
    assert_rows(ranked_df.groupBy("ranking").count(), [(1, 20_050)])
    assert largest_partition_share(ranked_df) < 0.2


def test_partition_size_stays_bounded_as_orders_grow(busy_diner, task_rows, tmp_path):
    orders, menu, members = busy_diner
    jobs.run_analysis(orders, menu, members, str(tmp_path))
    for output_name in ("customer_summary", "favourite_items", "member_days"):
        row_counts = list(map(len, read_parquet_parts(tmp_path / output_name)))
        assert sum(row_counts) == orders.count() and max(row_counts) < 2 * task_rows
    timeline = analysis.CustomerTimeline.of(orders, menu, members)
    for df in (
        analysis.aggregate_orders(orders),
        timeline.rows,
        analysis.purchase_sequence(orders, menu),
    ):
        assert largest_partition_share(df) * orders.count() < 2 * task_rows


def test_small_partitions_produce_same_results(
    spark, awkward_dir, tmp_path, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(parallelism, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(parallelism, "task_count", lambda spark, rows: 5)
    jobs.run_analysis(*load_all(spark, awkward_dir), str(tmp_path))
    for output_path in tmp_path.iterdir():
        if output_path.name != "member_days":
            expected_sql = getattr(sql, output_path.name.upper())
            assert_matches_sql(
                spark.read.parquet(str(output_path)), awkward_dir, expected_sql
            )
