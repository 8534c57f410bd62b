"""DuckDB reference queries used by the tests to validate the cricket Spark jobs."""

from tallyhouse.cricket.jobs import MATCH_HEADER


def parse_iso_date_sql(expr: str) -> str:
    """Build SQL that parses a valid `yyyy-MM-dd` date and returns null otherwise."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
               AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END"""


def _frequencies_sql(
    table: str, topics: dict[str, str], count_alias: str, by: str = ""
) -> str:
    return " UNION ALL ".join(
        f"""SELECT {by} '{topic}' AS topic, ({expr})::VARCHAR AS value_text, count(*) AS {count_alias}
            FROM {table} WHERE ({expr}) IS NOT NULL GROUP BY ALL"""
        for topic, expr in topics.items()
    )


_MATCH_TOPICS = {
    "player_of_match": "player_of_match",
    "result": "result_type",
    "toss_winner": "toss_winner",
    "city": "city",
    "year": f"strftime({parse_iso_date_sql('match_date')}, '%Y')",
}

_CSV_FIELD = """("(?:[^"]|"")*"|[^",][^,]*|)"""

CSV_RECORDS = rf"""
SELECT line_no,
       [CASE WHEN v NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN v END FOR v IN unquoted] AS f
FROM (
    SELECT line_no,
           [CASE WHEN v LIKE '"%' THEN replace(v[2:-2], '""', '"') ELSE v END
            FOR v IN regexp_extract_all(line || ',', '{_CSV_FIELD},', 1)] AS unquoted
    FROM (SELECT line_no, regexp_replace(line_text, '\r$', '') AS line
          FROM file_lines WHERE file_name = 'matches.csv')
    WHERE line NOT LIKE 'id,%' AND regexp_full_match(line || ',', '({_CSV_FIELD},)*')
)
WHERE len(unquoted) = 12
"""

_MATCH_PROJECTION = """
try_cast(f[1] AS BIGINT) AS match_id, f[2] AS city, f[3] AS match_date, f[4] AS player_of_match,
f[5] AS venue, f[6] AS team1, f[7] AS team2, f[8] AS toss_winner, f[9] AS toss_decision,
f[10] AS winner, f[11] AS result_type, try_cast(f[12] AS DOUBLE) AS result_margin
"""

DELIVERY_RUNS = "coalesce(batsman_runs, 0)::BIGINT + coalesce(extra_runs, 0)"

EXPORTED_MATCH_FREQUENCIES = f"""
WITH exported AS (SELECT {_MATCH_PROJECTION} FROM ({CSV_RECORDS}))
{_frequencies_sql("exported", _MATCH_TOPICS, "match_count")}
"""

MATCH_CSV_PROFILE = f"WITH records AS ({CSV_RECORDS})" + " UNION ALL ".join(rf"""
    SELECT {column_no} AS column_no, '{name}' AS column_name,
           CASE WHEN bool_and(regexp_full_match(f[{column_no}], '-?[0-9]{{1,18}}')) THEN 'bigint'
                WHEN bool_and(regexp_full_match(f[{column_no}], '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(*) AS record_count, count(*) - count(f[{column_no}]) AS null_count
    FROM records
    """ for column_no, name in enumerate(MATCH_HEADER, start=1))

UPSERTED_MATCHES = rf"""
WITH delivered AS (
    SELECT {_MATCH_PROJECTION} FROM ({CSV_RECORDS})
    WHERE regexp_full_match(f[1], '[0-9]{{1,18}}')
      AND (f[3] IS NULL OR {parse_iso_date_sql("f[3]")} IS NOT NULL)
      AND (f[12] IS NULL OR regexp_full_match(f[12], '[0-9]+(\.[0-9]+)?'))
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY line_no DESC) = 1
)
SELECT *, CASE WHEN match_id IN (SELECT match_id FROM cricket_matches)
               THEN 'updated' ELSE 'inserted' END AS origin
FROM delivered
UNION ALL SELECT *, 'kept' FROM cricket_matches ANTI JOIN delivered USING (match_id)
"""

MATCH_FREQUENCIES = _frequencies_sql("cricket_matches", _MATCH_TOPICS, "match_count")

MATCH_COUNTS_BY_YEAR = f"""
SELECT year({parse_iso_date_sql("match_date")})::INTEGER AS match_year, count(*) AS match_count
FROM cricket_matches WHERE match_year IS NOT NULL GROUP BY 1
"""

TOP_PLAYERS = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, player_of_match))::INTEGER AS sort_position,
       player_of_match, count(*) AS awards
FROM cricket_matches WHERE player_of_match IS NOT NULL GROUP BY 2 ORDER BY 1 LIMIT 10
"""

MARGIN_HISTOGRAM = """
WITH margins AS (
    SELECT result_type, result_margin AS margin FROM cricket_matches
    WHERE result_type IN ('runs', 'wickets') AND isfinite(result_margin)
), limits AS (
    SELECT result_type, CASE WHEN min(margin) = max(margin) THEN 0.5 ELSE 0 END AS padding,
           min(margin) - padding AS lo, max(margin) + padding AS hi
    FROM margins GROUP BY 1
), bins AS (
    SELECT result_type, i::INTEGER AS bin_no, lo + i * ((hi - lo) / 10) AS bin_low,
           CASE WHEN i = 9 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 10) END AS bin_high
    FROM (SELECT *, unnest(range(10)) AS i FROM limits)
)
SELECT b.*, count(margin) AS match_count
FROM bins b LEFT JOIN margins m
  ON m.result_type = b.result_type AND margin >= bin_low AND (margin < bin_high OR bin_no = 9)
GROUP BY ALL
"""

WINNER_COUNTS = """
SELECT result_type, winner, count(*) AS wins FROM cricket_matches
WHERE winner IS NOT NULL AND result_type IN ('runs', 'wickets') GROUP BY 1, 2
"""

WINNER_SHARES = f"""
SELECT *, CASE WHEN sort_position <= 5 THEN
              100 * wins / sum(wins) OVER (PARTITION BY result_type, sort_position <= 5)
          END AS share_percent
FROM (
    SELECT *, row_number() OVER (PARTITION BY result_type ORDER BY wins DESC, winner)
                  AS sort_position
    FROM ({WINNER_COUNTS})
)
"""

TOSS_ADVANTAGE = """
SELECT *, 100 * toss_and_match_wins / nullif(decided_matches, 0) AS win_percent,
       printf('%.2f', round_even(10000 * toss_and_match_wins / nullif(decided_matches, 0), 0) / 100)
           AS win_percent_text
FROM (
    SELECT count(*) FILTER (toss_winner = winner) AS toss_and_match_wins,
           count(winner) AS decided_matches
    FROM cricket_matches
)
"""

TEAM_STRENGTH = """
WITH RECURSIVE played AS (
    SELECT winner, unnest([team1, team2]) AS team, unnest([team2, team1]) AS opponent
    FROM cricket_matches WHERE team1 <> team2 AND winner IN (team1, team2)
), ratings AS (
    SELECT 0 AS iteration, team, count(*) AS games, count(*) FILTER (winner = team) AS wins,
           1::DOUBLE AS strength
    FROM played GROUP BY team
    UNION ALL
    SELECT own.iteration + 1, own.team, own.games, own.wins,
           (own.wins + 1) / (2 / (own.strength + 1) + sum(1 / (own.strength + other.strength)))
    FROM played p
    JOIN ratings own ON own.team = p.team
    JOIN ratings other ON other.team = p.opponent
    WHERE own.iteration < 20
    GROUP BY own.iteration, own.team, own.games, own.wins, own.strength
)
SELECT team, games, wins, strength FROM ratings WHERE iteration = 20
"""

LABELLED_DELIVERIES = """
SELECT * REPLACE (
    coalesce(dismissal_kind, 'No Dismissal') AS dismissal_kind,
    coalesce(player_dismissed, 'No one dismissed') AS player_dismissed,
    coalesce(fielder, 'No fielder') AS fielder,
    coalesce(extras_type, 'No extra') AS extras_type
)
FROM cricket_deliveries
"""

DELIVERY_NULL_PROFILE = f"""
SELECT column_name, (SELECT count(*) FROM cricket_deliveries) AS row_count,
       nulls_before, nulls_after
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM cricket_deliveries)
      ON COLUMNS(*) INTO NAME column_name VALUE nulls_before)
JOIN (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM ({LABELLED_DELIVERIES}))
      ON COLUMNS(*) INTO NAME column_name VALUE nulls_after) USING (column_name)
"""

DELIVERY_FREQUENCIES = _frequencies_sql(
    "cricket_deliveries",
    {
        "dismissal_kind": "dismissal_kind",
        "dismissal_kind_filled": "coalesce(dismissal_kind, 'No Dismissal')",
        "player_dismissed": "player_dismissed",
        "bowling_team": "bowling_team",
    },
    "deliveries",
)

DELIVERY_COUNTS_BY_MATCH = """
SELECT match_id, count(*) AS deliveries FROM cricket_deliveries GROUP BY 1
"""

MISSING_BOWLING_TEAM = """
SELECT d.*, CASE batting_team WHEN team1 THEN team2 WHEN team2 THEN team1 END AS proposed_team
FROM cricket_deliveries d LEFT JOIN cricket_matches USING (match_id) WHERE bowling_team IS NULL
"""

INNINGS_BREAKDOWN = _frequencies_sql(
    f"({LABELLED_DELIVERIES} WHERE inning IN (1, 2))",
    {"batsman_runs": "batsman_runs", "dismissal_kind": "dismissal_kind"},
    "deliveries",
    by="match_id, inning,",
)

RESULT_CHECK = f"""
SELECT s.match_id, deliveries, first_runs, second_runs,
       CASE WHEN m.match_id IS NULL THEN 'unknown_match'
            WHEN result_type IS NULL THEN 'no_result'
            WHEN result_type = 'runs' AND first_runs - second_runs = result_margin
              OR result_type = 'wickets' AND second_runs > first_runs
              OR result_type = 'tie' AND second_runs = first_runs THEN 'agrees'
            ELSE 'differs' END AS status
FROM (
    SELECT match_id, coalesce(sum({DELIVERY_RUNS}) FILTER (inning = 1), 0)::BIGINT AS first_runs,
           coalesce(sum({DELIVERY_RUNS}) FILTER (inning = 2), 0)::BIGINT AS second_runs
    FROM (SELECT DISTINCT * FROM cricket_deliveries) GROUP BY 1
) s
JOIN ({DELIVERY_COUNTS_BY_MATCH}) c ON c.match_id = s.match_id
LEFT JOIN cricket_matches m ON m.match_id = s.match_id
"""

PLAYER_TOTALS = """
WITH balls AS (SELECT DISTINCT * FROM cricket_deliveries), players AS (
    SELECT unnest([batsman, bowler, player_dismissed]) AS player FROM balls
    UNION SELECT player_of_match FROM cricket_matches
), careers AS (
    SELECT player,
           (SELECT count(*) FROM balls WHERE batsman = player) AS balls_faced,
           (SELECT coalesce(sum(batsman_runs), 0)::BIGINT FROM balls WHERE batsman = player)
               AS runs_scored,
           (SELECT count(*) FROM balls WHERE bowler = player) AS balls_bowled,
           (SELECT count(*) FROM balls WHERE player_dismissed = player) AS dismissals,
           (SELECT count(*) FROM cricket_matches WHERE player_of_match = player) AS awards
    FROM players WHERE player IS NOT NULL
)
SELECT *, runs_scored / nullif(dismissals, 0) AS batting_average FROM careers
"""
