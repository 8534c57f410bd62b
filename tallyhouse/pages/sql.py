"""DuckDB reference queries used to test the Spark scraping jobs.

These use regular expressions, so they are valid only for pages whose rows and cells are closed
and not nested. Other markup is tested with hand-written pages.
"""


def _inner_html(html: str, tag: str, attributes: str = "") -> str:
    """Build SQL for the inner HTML of the first matching element, or null."""
    pattern = (
        rf"""(?s)<(?i:{tag})\b{attributes}(?:"[^"]*"|[^>"])*>(.*?)(?:</(?i:{tag})>|$)"""
    )
    return f"regexp_extract_all({html}, '{pattern}', 1)[1]"


def _class_pattern(class_name: str) -> str:
    return rf"""\s+class=["''](?:[^"'']* )?{class_name}(?: [^"'']*)?["'']"""


def extract_text(html: str, padding_pattern: str = "") -> str:
    """Build SQL to strip tags and adjacent `padding_pattern` matches and decode common entities."""
    tag_pattern = f"""{padding_pattern}<(?:"[^"]*"|[^>"])*>{padding_pattern}"""
    text = f"regexp_replace({html}, '{tag_pattern}', '', 'g')"
    for entity, character in {
        "quot": '"',
        "#39": "''",
        "eacute": "é",
        "amp": "&",
    }.items():
        text = f"replace({text}, '&{entity};', '{character}')"
    return text


def link_target(html: str) -> str:
    """Build SQL for the `href` of the first link, or null."""
    return extract_text(f"""regexp_extract_all({html}, '<a href="([^"]*)"', 1)[1]""")


_MARKUP = r"regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script>', '<br>', 'g')"

_LISTS = rf"""
SELECT *, regexp_extract_all({_inner_html(_MARKUP, "tbody", _class_pattern("lister-list"))},
                             '(?is)<tr\b.*?</tr>') AS list_rows
FROM chart_pages
"""

CHART_ROWS = f"""
SELECT *, {_inner_html("list_row", "td", _class_pattern("titleColumn"))} AS title,
       {_inner_html("list_row", "td", ' class="ratingColumn imdbRating"')} AS rating
FROM (
    SELECT page_id, url, fetched_at, http_status, unnest(list_rows) AS list_row,
           generate_subscripts(list_rows, 1)::INTEGER AS row_no
    FROM ({_LISTS})
)
"""

_RECORDS = f"""
SELECT page_id, url, fetched_at, row_no, {extract_text(_inner_html("title", "a"))} AS movie_name,
       split_part({extract_text("'<br>' || title || '<br>'", "[[:space:]]*")}, '.', 1) AS movie_rank,
       trim({extract_text(_inner_html("title", "span"))}, '()') AS movie_year,
       {extract_text(_inner_html("rating", "strong"))} AS movie_rating,
       movie_name IS NULL OR movie_year IS NULL OR movie_rating IS NULL AS failed
FROM ({CHART_ROWS}) WHERE http_status < 400
"""

FILM_RANKS = f"""
SELECT url, fetched_at, page_id, movie_name, movie_year, min(movie_rank::INTEGER) AS place
FROM ({_RECORDS}) WHERE NOT failed AND regexp_full_match(movie_rank, '[0-9]{{1,9}}') GROUP BY ALL
"""

CHART_RECORDS = f"SELECT * EXCLUDE (url, fetched_at) FROM ({_RECORDS})"

PAGE_AUDIT = f"""
SELECT page_id, url,
       CASE WHEN http_status IS NULL OR html IS NULL THEN 'no_response'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN list_rows IS NULL THEN 'no_list'
            WHEN records IS NULL THEN 'empty_list'
            WHEN failures > 0 THEN 'partial' ELSE 'ok' END AS status,
       coalesce(records, 0) AS record_count, coalesce(failures, 0) AS failed_count
FROM ({_LISTS})
LEFT JOIN (
    SELECT page_id, count(*) AS records, count(*) FILTER (failed) AS failures
    FROM ({_RECORDS}) GROUP BY 1
) USING (page_id)
"""

CURRENT_RANKINGS = f"""
SELECT url, row_no, page_id, fetched_at, movie_name, movie_rank, movie_year, movie_rating
FROM ({_RECORDS}) WHERE NOT failed
QUALIFY rank() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
"""

RANK_CHANGES = f"""
WITH ranks AS ({FILM_RANKS}), steps AS (
    SELECT url, page_id,
           lag(page_id) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS earlier
    FROM (SELECT DISTINCT url, fetched_at, page_id FROM ranks) QUALIFY earlier IS NOT NULL
), compared AS (
    SELECT s.page_id, movie_name, movie_year, s.url,
           min(place) FILTER (r.page_id = s.earlier) AS old_rank,
           min(place) FILTER (r.page_id = s.page_id) AS new_rank
    FROM steps s JOIN ranks r ON r.url = s.url AND r.page_id IN (s.page_id, s.earlier) GROUP BY ALL
)
SELECT *, CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
               WHEN new_rank < old_rank THEN 'up' ELSE 'down' END AS movement
FROM compared WHERE old_rank IS DISTINCT FROM new_rank
"""

NAVIGATION_ITEMS = rf"""
SELECT page_id, generate_subscripts(items, 1)::INTEGER AS row_no, unnest(items) AS item
FROM (
    SELECT page_id, regexp_extract_all({_inner_html(_MARKUP, "nav")}, '(?is)<li\b.*?</li>') AS items
    FROM pages
)
"""

NAVIGATION_LINKS = f"""
SELECT page_id, row_no, {extract_text(_inner_html("item", "a"))} AS link_text,
       {link_target("item")} AS link_href, link_text IS NULL AS failed
FROM ({NAVIGATION_ITEMS})
"""
