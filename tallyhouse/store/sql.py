"""DuckDB reference queries for the store analysis, used in tests to validate the Spark jobs."""

LINES = """
SELECT * EXCLUDE (line), line.track_id AS track_id, line.quantity AS quantity,
       line.unit_price::DECIMAL(28, 2) * line.quantity AS amount
FROM (SELECT * EXCLUDE (invoice_lines), unnest(invoice_lines) AS line FROM store_invoices)
"""

SOLD_TRACKS = f"({LINES}) JOIN store_tracks USING (track_id)"

_BY_SPENDING = """
total_spending DESC NULLS LAST, customer_id, first_name NULLS LAST, last_name NULLS LAST
"""

_COUNTRY_SPENDING = """
SELECT billing_country, customer_id, first_name, last_name,
       sum(total)::DECIMAL(28, 2) AS total_spending
FROM store_invoices WHERE customer_id IS NOT NULL GROUP BY ALL
"""

SENIOR_EMPLOYEE = """
SELECT support_rep.title, support_rep.last_name, support_rep.first_name
FROM store_invoices WHERE support_rep IS NOT NULL
ORDER BY support_rep.levels DESC NULLS LAST, 2 NULLS LAST, 3 NULLS LAST, 1 NULLS LAST LIMIT 1
"""

INVOICES_BY_COUNTRY = """
SELECT billing_country, count(*) AS invoice_count FROM store_invoices GROUP BY 1
"""

INVOICE_TOTALS = """
SELECT row_number() OVER (ORDER BY total DESC NULLS LAST, invoice_id) AS sort_position,
       invoice_id, total
FROM store_invoices
"""

BEST_CITY = """
SELECT billing_city, sum(total)::DECIMAL(28, 2) AS invoice_total FROM store_invoices
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST LIMIT 1
"""

BEST_CUSTOMER = f"""
SELECT customer_id, first_name, last_name, sum(total)::DECIMAL(28, 2) AS total_spending
FROM store_invoices WHERE customer_id IS NOT NULL GROUP BY ALL ORDER BY {_BY_SPENDING} LIMIT 1
"""

TOP_CUSTOMER = f"""
SELECT * FROM ({_COUNTRY_SPENDING})
QUALIFY row_number() OVER (PARTITION BY billing_country ORDER BY {_BY_SPENDING}) = 1
"""

TOP_CUSTOMER_TIES = f"""
SELECT * FROM ({_COUNTRY_SPENDING}) WHERE billing_country IS NOT NULL
QUALIFY total_spending = max(total_spending) OVER (PARTITION BY billing_country)
"""

COUNTRY_SUMMARY = f"""
SELECT c.*, t.* EXCLUDE (billing_country)
FROM ({INVOICES_BY_COUNTRY}) c
LEFT JOIN ({TOP_CUSTOMER}) t ON c.billing_country IS NOT DISTINCT FROM t.billing_country
"""

GENRE_BUYERS = f"""
SELECT DISTINCT email, first_name, last_name FROM {SOLD_TRACKS}
WHERE customer_id IS NOT NULL AND genre_name = 'Rock'
"""

TOP_ARTISTS = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, artist_id, artist_name NULLS LAST))::INTEGER
           AS sort_position,
       artist_id, artist_name, count(*) AS number_of_songs
FROM store_tracks WHERE genre_name = 'Rock' AND artist_id IS NOT NULL
GROUP BY artist_id, artist_name ORDER BY 1 LIMIT 10
"""

LONG_TRACKS = """
SELECT track_id, track_name, length_ms FROM store_tracks
QUALIFY length_ms::HUGEINT * count(length_ms) OVER () > sum(length_ms) OVER ()
"""

BEST_SELLING_ARTIST = f"""
SELECT artist_id, artist_name FROM {SOLD_TRACKS} WHERE artist_id IS NOT NULL
GROUP BY 1, 2 ORDER BY sum(amount) DESC NULLS LAST, 1, 2 NULLS LAST LIMIT 1
"""

SPEND_ON_TOP_ARTIST = f"""
SELECT customer_id, first_name, last_name, s.artist_name,
       sum(amount)::DECIMAL(28, 2) AS amount_spent
FROM (SELECT * FROM {SOLD_TRACKS}) s
JOIN ({BEST_SELLING_ARTIST}) b
  ON s.artist_id = b.artist_id AND s.artist_name IS NOT DISTINCT FROM b.artist_name
WHERE customer_id IS NOT NULL GROUP BY ALL
"""

TOP_GENRE = f"""
SELECT country, genre_id, genre_name, count(quantity) AS purchases FROM {SOLD_TRACKS}
WHERE customer_id IS NOT NULL AND genre_id IS NOT NULL GROUP BY 1, 2, 3
QUALIFY row_number() OVER (
    PARTITION BY country ORDER BY count(quantity) DESC, genre_id, genre_name NULLS LAST
) = 1
"""

TOP_GENRE_TIES = f"""
SELECT country, genre_id, genre_name, count(*) AS purchases FROM {SOLD_TRACKS}
WHERE customer_id IS NOT NULL AND genre_id IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2, 3
QUALIFY rank() OVER (PARTITION BY country ORDER BY count(*) DESC) = 1
"""

UNRECONCILED_INVOICES = f"""
WITH summed AS (
    SELECT invoice_id, sum(amount) AS amount, count(*) AS lines, count(amount) AS priced,
           count(t.track_id) AS known
    FROM ({LINES}) l LEFT JOIN store_tracks t ON l.track_id = t.track_id GROUP BY 1
), checked AS (
    SELECT invoice_id, total, coalesce(amount, 0)::DECIMAL(28, 2) AS lines_total,
           (total - coalesce(amount, 0))::DECIMAL(28, 2) AS difference,
           coalesce(lines, 0) AS line_count, coalesce(lines - priced, 0) AS unpriced_lines,
           coalesce(lines - known, 0) AS unknown_tracks
    FROM store_invoices LEFT JOIN summed USING (invoice_id)
)
SELECT * FROM checked WHERE difference IS DISTINCT FROM 0 OR unpriced_lines + unknown_tracks > 0
"""

TOP_TYPE_BY_NATION = """
SELECT n_nationkey, p_type, n_name, r_name, count(*) AS purchases,
       count(DISTINCT c_custkey) AS buyers
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
JOIN part ON l_partkey = p_partkey
WHERE p_type IS NOT NULL GROUP BY 1, 2, 3, 4
QUALIFY rank() OVER (PARTITION BY n_nationkey ORDER BY count(*) DESC) = 1
"""

DENORMALISED_WHOLESALE = """
WITH priced AS (
    SELECT l_orderkey, l_linenumber, l_partkey, try_cast(trunc(l_quantity) AS INTEGER) AS quantity,
           try_cast(p_retailprice::VARCHAR AS DECIMAL(18,2)) AS unit_price
    FROM lineitem LEFT JOIN part ON l_partkey = p_partkey
), listed AS (
    SELECT l_orderkey,
           list({track_id: l_partkey::VARCHAR, unit_price: unit_price, quantity: quantity}
                ORDER BY l_linenumber, l_partkey, quantity) AS lines
    FROM priced GROUP BY 1
)
SELECT o_orderkey AS invoice_id, o_orderdate AS invoice_date, c_custkey AS customer_id,
       c_name AS last_name, n_name AS country, n_name AS billing_country,
       try_cast(o_totalprice::VARCHAR AS DECIMAL(18,2)) AS total,
       coalesce(lines, []) AS invoice_lines
FROM orders LEFT JOIN listed ON o_orderkey = l_orderkey LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN (SELECT n_nationkey, min(n_name) AS n_name FROM nation GROUP BY 1)
    ON c_nationkey = n_nationkey
"""
