"""DuckDB reference queries for the extract comparisons, used by tests to validate the Spark jobs."""

from tallyhouse.snapshots.layout import COLUMNS, FIELDS

_MANDATORY = (
    "period",
    "shop_code",
    "barcode",
    "description",
    "dept_description",
    "qty",
    "value",
)
_OUTPUT_COLUMNS = "period, shop_code, barcode, description, dept_description, qty, value AS value_text"

_SPLIT_LINES = """
SELECT *, string_split(line_text, chr(9)) AS f FROM file_lines
WHERE file_name IN ('old.DETAIL', 'new.DETAIL')
"""

ROWS = f"""
SELECT file_name, line_no,
       {", ".join(f"coalesce(f[{i}], '') AS {name}" for i, name in enumerate(COLUMNS, start=1))}
FROM ({_SPLIT_LINES}) WHERE line_text <> ''
"""

_NUMBERED = f"""
SELECT *, row_number() OVER (
    PARTITION BY file_name, shop_code, barcode ORDER BY description, dept_description, line_no
) AS occurrence
FROM ({ROWS})
"""

PAIRS = f"""
(SELECT * FROM ({_NUMBERED}) WHERE file_name = 'old.DETAIL') o
FULL JOIN (SELECT * FROM ({_NUMBERED}) WHERE file_name = 'new.DETAIL') n
USING (shop_code, barcode, occurrence)
"""


def _columns_equal_sql(*columns: str) -> str:
    return " AND ".join(
        f"coalesce(o.{name}, '') = coalesce(n.{name}, '')" for name in columns
    )


def build_checks_sql(*columns: str) -> str:
    """Build a select list over `PAIRS`: both values and a check per column, and `complete_match`."""
    column_exprs = [
        f"""coalesce(o.{name}, '') AS old_{name}, coalesce(n.{name}, '') AS new_{name},
            CASE WHEN {_columns_equal_sql(name)} THEN 'match' ELSE 'mismatch' END AS {name}_check"""
        for name in columns
    ]
    return (
        f"{', '.join(column_exprs)}, {_columns_equal_sql(*columns)} AS complete_match"
    )


def _build_report_sql(*columns: str) -> str:
    key_expr = "shop_code || '_' || barcode AS diff_key"
    return f"SELECT {key_expr}, occurrence, {build_checks_sql(*columns)} FROM {PAIRS}"


FULL_REPORT = _build_report_sql(*_MANDATORY)

MISMATCHES = f"SELECT * FROM ({FULL_REPORT}) WHERE NOT complete_match"

MISMATCH_REPORT = f"""
SELECT * FROM ({_build_report_sql(*_MANDATORY, "supplier_code", "fcref_status", "url")})
WHERE NOT complete_match
"""

SORTED_LINES = f"""
SELECT file_name,
       row_number() OVER (
           PARTITION BY file_name
           ORDER BY shop_code, barcode, description, dept_description, line_no
       ) AS sort_position,
       concat_ws(chr(9), {", ".join(COLUMNS)}) AS line_text
FROM ({ROWS})
"""

_HAS_BOTH = "o.line_no IS NOT NULL AND n.line_no IS NOT NULL"

OUTCOMES_BY_SHOP = f"""
SELECT shop_code,
       count(*) FILTER ({_HAS_BOTH} AND {_columns_equal_sql(*_MANDATORY)}) AS matched,
       count(*) FILTER ({_HAS_BOTH} AND NOT ({_columns_equal_sql(*_MANDATORY)})) AS changed,
       count(*) FILTER (n.line_no IS NULL) AS removed,
       count(*) FILTER (o.line_no IS NULL) AS added
FROM {PAIRS} GROUP BY 1
"""

LINE_AUDIT = f"""
WITH keyed AS (
    SELECT *, CASE WHEN line_text <> '' THEN [coalesce(f[3], ''), coalesce(f[30], '')] END AS key
    FROM ({_SPLIT_LINES})
)
SELECT file_name, count(*) AS line_count, count(*) - count(key) AS empty_lines,
       count(key) FILTER (len(f) < 31) AS short_lines, count(*) FILTER (len(f) > 31) AS long_lines,
       count(*) FILTER (key[2] = '') AS blank_barcodes, count(DISTINCT key) AS distinct_keys,
       count(DISTINCT key) FILTER (key_lines > 1) AS repeated_keys,
       max(key_lines) AS largest_key_lines
FROM (SELECT *, count(key) OVER (PARTITION BY file_name, key) AS key_lines FROM keyed) GROUP BY 1
"""

COLUMN_MISMATCHES = f"""
WITH pairs AS (
    SELECT {_HAS_BOTH} AS has_both, [{", ".join(map(_columns_equal_sql, COLUMNS))}] AS same FROM {PAIRS}
)
""" + " UNION ALL ".join(
    f"""SELECT {field_no} AS field_no, '{field}' AS field_name, count(*) AS pair_count,
               count(*) FILTER (NOT same[{field_no}]) AS mismatches,
               count(*) FILTER (NOT same[{field_no}] AND has_both) AS changed
        FROM pairs""" for field_no, field in enumerate(FIELDS, start=1)
)

IDENTICAL_ROW_COUNTS = f"""
SELECT {_OUTPUT_COLUMNS}, count(*) FILTER (file_name = 'old.DETAIL') AS old_count,
       count(*) FILTER (file_name = 'new.DETAIL') AS new_count
FROM ({ROWS}) GROUP BY ALL
"""

UNMATCHED_ROWS = f"SELECT * FROM ({IDENTICAL_ROW_COUNTS}) WHERE old_count <> new_count"


def _parse_amount_sql(column: str) -> str:
    return rf"""CASE WHEN regexp_full_match({column}, '-?[0-9]{{1,12}}(\.[0-9]{{1,4}})?')
                THEN try_cast({column} AS DECIMAL(28, 4)) END"""


SHOP_TOTALS = f"""
SELECT shop_code, dept_description,
       count(*) FILTER (is_old) AS old_rows, count(*) FILTER (NOT is_old) AS new_rows,
       coalesce(sum(q) FILTER (is_old), 0)::DECIMAL(28, 4) AS old_qty,
       coalesce(sum(q) FILTER (NOT is_old), 0)::DECIMAL(28, 4) AS new_qty,
       coalesce(sum(v) FILTER (is_old), 0)::DECIMAL(28, 4) AS old_value,
       coalesce(sum(v) FILTER (NOT is_old), 0)::DECIMAL(28, 4) AS new_value,
       (new_value - old_value)::DECIMAL(28, 4) AS value_change,
       count(*) FILTER (q IS NULL OR v IS NULL) AS unreadable_rows
FROM (
    SELECT *, file_name = 'old.DETAIL' AS is_old, {_parse_amount_sql("qty")} AS q, {_parse_amount_sql("value")} AS v
    FROM ({ROWS})
)
GROUP BY 1, 2
"""

MERGED_MASTER = f"""
SELECT line_no, {_OUTPUT_COLUMNS},
       CASE WHEN file_name = 'old.DETAIL' THEN 'kept'
            WHEN bool_or(file_name = 'old.DETAIL') OVER same_key THEN 'replaced'
            ELSE 'inserted' END AS origin
FROM ({ROWS})
WINDOW same_key AS (PARTITION BY shop_code, barcode)
QUALIFY file_name = 'new.DETAIL' OR bool_and(file_name = 'old.DETAIL') OVER same_key
"""
