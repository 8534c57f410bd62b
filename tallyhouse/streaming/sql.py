"""DuckDB reference queries used in tests to validate the final state of each streaming table."""

from tallyhouse.cricket.sql import DELIVERY_RUNS
from tallyhouse.epidemic.sql import CURRENT_REPORTS, JOINED_REPORTS, NEW_TOTALS
from tallyhouse.loyalty.sql import PURCHASES, points_sum
from tallyhouse.pages.sql import FILM_RANKS
from tallyhouse.snapshots.sql import IDENTICAL_ROW_COUNTS
from tallyhouse.store.sql import SOLD_TRACKS

BALANCES = f"""
SELECT customer_id, count(*) AS purchases, sum(price)::BIGINT AS amount_spent, {points_sum()},
       max(order_date) AS last_order_date
FROM {PURCHASES} GROUP BY 1
"""

INNINGS_SCORES = f"""
SELECT match_id, inning, count(*) AS deliveries,
       count(*) FILTER (extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs'))
           AS legal_balls,
       sum({DELIVERY_RUNS})::BIGINT AS total_runs, count(dismissal_kind) AS wickets
FROM (SELECT DISTINCT * FROM cricket_deliveries) GROUP BY 1, 2
"""

MONTHLY_GENRE_SALES = f"""
SELECT date_trunc('month', invoice_date)::DATE AS month_start, genre_id, genre_name,
       count(*) AS purchases, sum(amount)::DECIMAL(28, 2) AS revenue
FROM {SOLD_TRACKS} WHERE invoice_date IS NOT NULL AND genre_id IS NOT NULL GROUP BY ALL
"""

CURRENT_CONTINENT_TOTALS = f"""
SELECT continent, report_date, count(*) AS locations, {NEW_TOTALS}
FROM ({CURRENT_REPORTS}) WHERE continent IS NOT NULL GROUP BY 1, 2
"""

REPORTS_WITHIN_A_WEEK = f"""
SELECT DISTINCT location_name, report_date, deaths_reported_at, vaccinations_reported_at,
       population, new_cases, new_vaccinations
FROM ({JOINED_REPORTS})
WHERE vaccinations_reported_at BETWEEN deaths_reported_at - INTERVAL 168 HOUR
                                   AND deaths_reported_at + INTERVAL 168 HOUR
"""

FILM_HISTORY = f"""
SELECT url, movie_name, movie_year, min(place) AS best_rank, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen, count(DISTINCT fetched_at) AS fetches
FROM ({FILM_RANKS}) GROUP BY ALL
"""

SHOP_BALANCE = f"""
SELECT shop_code, sum(old_count)::BIGINT AS old_rows, sum(new_count)::BIGINT AS new_rows,
       sum(greatest(old_count - new_count, 0))::BIGINT AS only_old,
       sum(greatest(new_count - old_count, 0))::BIGINT AS only_new
FROM ({IDENTICAL_ROW_COUNTS}) GROUP BY 1
"""
