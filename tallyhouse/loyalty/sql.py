"""DuckDB reference queries that the tests use to verify the Spark loyalty jobs."""

PURCHASES = "diner_orders JOIN diner_menu USING (product_id)"
_MEMBER_PURCHASES = f"{PURCHASES} JOIN diner_members USING (customer_id)"


def points_sum(promotion_condition: str = "false") -> str:
    """Build SQL that sums points, doubled for the bonus dish or if `promotion_condition` holds."""
    rate = (
        f"CASE WHEN product_name = 'sushi' OR {promotion_condition} THEN 20 ELSE 10 END"
    )
    return f"sum(price::BIGINT * {rate})::BIGINT AS total_points"


STORED_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           min({column})::VARCHAR AS min_text, max({column})::VARCHAR AS max_text
    FROM {table}
    """
    for table, columns in {
        "diner_orders": ("customer_id", "order_date", "product_id"),
        "diner_menu": ("product_id", "product_name", "price"),
        "diner_members": ("customer_id", "join_date"),
    }.items()
    for column in columns
)

TOTAL_SPEND = f"""
SELECT customer_id, concat('$', sum(price)) AS total_spent FROM {PURCHASES} GROUP BY 1
"""

VISIT_DAYS = """
SELECT customer_id, count(DISTINCT order_date) AS visit_days FROM diner_orders GROUP BY 1
"""

POINTS = f"SELECT customer_id, {points_sum()} FROM {PURCHASES} GROUP BY 1"

CUSTOMER_SUMMARY = f"""
SELECT v.customer_id, visit_days, total_spent, total_points
FROM ({VISIT_DAYS}) v
LEFT JOIN ({TOTAL_SPEND}) s ON v.customer_id IS NOT DISTINCT FROM s.customer_id
LEFT JOIN ({POINTS}) p ON v.customer_id IS NOT DISTINCT FROM p.customer_id
"""

PURCHASE_SEQUENCE = f"""
SELECT customer_id, order_date, product_name,
       dense_rank() OVER (PARTITION BY customer_id ORDER BY order_date NULLS LAST) AS visit_no
FROM {PURCHASES}
"""

FIRST_ITEMS = f"""
SELECT DISTINCT customer_id, product_name FROM ({PURCHASE_SEQUENCE}) WHERE visit_no = 1
"""

TOP_ITEM = f"""
SELECT product_name, count(*) AS purchase_count FROM {PURCHASES}
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 1
"""

FAVOURITE_ITEMS = f"""
SELECT customer_id, product_name, count(product_name) AS order_count FROM {PURCHASES}
GROUP BY 1, 2
QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY count(product_name) DESC) = 1
"""

FIRST_AFTER_JOIN = f"""
SELECT customer_id, product_name, order_date FROM {_MEMBER_PURCHASES}
WHERE order_date > join_date
QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY order_date) = 1
"""

LAST_BEFORE_JOIN = f"""
SELECT customer_id, product_name FROM {_MEMBER_PURCHASES}
WHERE order_date < join_date
QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY order_date DESC) = 1
"""

PRE_JOIN_TOTALS = f"""
SELECT customer_id, count(product_name) AS total_items, sum(price)::BIGINT AS amount_spent
FROM {_MEMBER_PURCHASES} WHERE order_date < join_date GROUP BY 1
"""

NEW_YEAR_PROMOTION_POINTS = f"""
SELECT customer_id, {points_sum("weekofyear(join_date) = 1")}
FROM {_MEMBER_PURCHASES} WHERE order_date >= join_date GROUP BY 1
"""

FIRST_WEEK_PROMOTION_POINTS = f"""
SELECT customer_id, {points_sum("order_date BETWEEN join_date AND join_date + 6")}
FROM {_MEMBER_PURCHASES} WHERE order_date <= DATE '2021-01-31' GROUP BY 1
"""

MEMBER_FLAG = """
SELECT customer_id, order_date, product_name, price,
       CASE WHEN order_date >= join_date THEN 'Y' ELSE 'N' END AS member_flag
FROM diner_orders
LEFT JOIN diner_menu USING (product_id)
LEFT JOIN diner_members USING (customer_id)
"""

MEMBER_RANKING = f"""
SELECT *, CASE WHEN member_flag = 'Y' THEN
              rank() OVER (PARTITION BY customer_id, member_flag ORDER BY order_date)
          END AS ranking
FROM ({MEMBER_FLAG})
"""

MEMBER_COHORTS = """
WITH joined AS (
    SELECT customer_id, min(join_date) AS first_day, strftime(first_day, '%Y-%m') AS cohort_month
    FROM diner_members WHERE customer_id IS NOT NULL AND join_date IS NOT NULL GROUP BY 1
)
SELECT cohort_month, datediff('month', first_day, order_date)::INTEGER AS month_offset, cohort_size,
       count(DISTINCT customer_id) AS active_members,
       active_members / cohort_size * 100 AS active_percent,
       count(DISTINCT (customer_id, order_date)) AS visits,
       coalesce(sum(price), 0)::BIGINT AS amount_spent
FROM (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM joined)
JOIN diner_orders USING (customer_id) LEFT JOIN diner_menu USING (product_id)
WHERE order_date IS NOT NULL GROUP BY 1, 2, 3
"""
