"""Test the cricket file jobs and the chase model. The malformed CSV lines are synthetic."""

from __future__ import annotations

import statistics
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.cricket import chase, deliveries, jobs, queries, sql
from tallyhouse.cricket.tables import DELIVERIES, MATCHES, SCHEMAS, load_all
from tallyhouse.sources.lines import read_numbered_lines
from tallyhouse.sources.sinks import write_csv
from tallyhouse.sources.tables import parse_column_types
from tests.support import assert_matches_sql, assert_rows, rows, fetch_sql_rows

MATCH_CSV_LINES = [
    ",".join(jobs.MATCH_HEADER),
    '1,Town,2019-05-01,Ann,"Park, East",A,B,A,bat,A,runs,10\r',
    "2,NA,2019-02-30,Ann,Oval,A,B,A,bat,B,wickets,3",
    ",Town,2020-05-01,Bo,Oval,A,B,B,bat,B,runs,20",
    "3,Town,too short",
    '4,Town,2020-05-01,Bo,"Oval',
    "01,N/A,null,,Oval,A,B,A,bat,NaN,NA,",
    "5,Town,2020-05-02,Bo,Oval,A,B,A,bat,A,runs,-1",
    "6,Town,2020-05-03,Bo,Oval,A,B,A,bat,B,runs,4.5",
]


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "matches.csv"
    path.write_bytes("\n".join(MATCH_CSV_LINES).encode())
    return str(path)


@pytest.fixture
def saved(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_match_report_writes_chart_data(spark, export, saved, tmp_path):
    jobs.explore_matches(spark, export, str(tmp_path))
    assert_rows(
        saved("rejected_lines").drop("reject_reason"),
        [(5, MATCH_CSV_LINES[4]), (6, MATCH_CSV_LINES[5])],
    )
    assert_rows(saved("shape"), [(MATCHES, 6, 12)])
    assert rows(saved("first_records").select("match_id")) == [
        (1,),
        (2,),
        (None,),
        (1,),
        (5,),
    ]
    assert_rows(saved("top_players"), [(1, "Bo", 3), (2, "Ann", 2)])
    assert_rows(saved("toss_advantage"), [(3, 5, 60.0, "60.00")])
    expected_shares = [
        ("runs", "A", 2, 1, 50.0),
        ("runs", "B", 2, 2, 50.0),
        ("wickets", "B", 1, 1, 100.0),
    ]
    assert_rows(saved("winner_shares"), expected_shares)
    bins_by_result = saved("margin_histogram").groupBy("result_type")
    assert_rows(
        bins_by_result.agg(F.count("*"), F.sum("match_count")),
        [("runs", 10, 4), ("wickets", 10, 1)],
    )


def test_profiling_writes_records_with_inferred_types(spark, export, saved, tmp_path):
    jobs.profile_match_lines(read_numbered_lines(spark, export), str(tmp_path))
    numeric_types = {"id": "bigint", "result_margin": "double"}
    assert (
        dict(saved("records").dtypes)
        == dict.fromkeys(jobs.MATCH_HEADER, "string") | numeric_types
    )
    assert saved("records").count() == 6


@pytest.mark.parametrize("ragged", ["id,city,date", f"{MATCH_CSV_LINES[0]},surplus"])
def test_profiling_handles_first_header_with_wrong_field_count(table, tmp_path, ragged):
    csv_lines = [ragged, MATCH_CSV_LINES[1], MATCH_CSV_LINES[2], MATCH_CSV_LINES[0]]
    lines_df = table("line_no bigint, line_text string", list(enumerate(csv_lines)))
    profile_df = jobs.profile_match_lines(lines_df, str(tmp_path)).select(
        "column_name", "record_count"
    )
    assert_rows(profile_df, [(name, 2) for name in jobs.MATCH_HEADER])


def test_exports_are_unioned_by_column_name(spark, saved, tmp_path):
    exports = {
        "a.csv": 'venue,id,result_margin\r\n"Park,\nEast",1,4.5\r\nOval,x,1\r\nOval,2\r\n',
        "b.csv": "id,notes,VENUE,winner\n3,rain,other,A\n",
    }
    for name, content in exports.items():
        (tmp_path / name).write_bytes(content.encode())
    combined_df = jobs.load_exports(
        spark, [str(tmp_path / name) for name in exports], str(tmp_path)
    )
    result_df = combined_df.select(
        "match_id", "venue", "result_margin", "winner", "notes", "VENUE_extra"
    )
    expected_a = (1, "Park,\nEast", 4.5, None, None, None)
    expected_b = (3, None, None, "A", "rain", "other")
    assert_rows(result_df, [expected_a, expected_b])
    expected_reasons = [("id is not a valid bigint",), ("2 fields instead of 3",)]
    assert_rows(saved("quarantine").select("reject_reason"), expected_reasons)
    files_df = saved("files").withColumn("absent_columns", F.size("absent_columns"))
    assert_rows(
        files_df.drop("source_file"), [(1, 2, 9, []), (1, 0, 10, ["notes", "VENUE"])]
    )
    assert_rows(saved("shape"), [(MATCHES, 2, 12)])


def test_delivery_csv_parses_only_na_as_null(spark, tmp_path):
    header = ",".join(parse_column_types(SCHEMAS[DELIVERIES]))
    (tmp_path / "balls.csv").write_text(
        f'{header}\n1,1,0,1,null,NaN,4,NA,"",NA,N/A,,A,NA\n'
    )
    [delivery] = rows(
        jobs.clean_deliveries(spark, str(tmp_path / "balls.csv"), str(tmp_path))
    )
    assert delivery[4:] == (
        "null",
        "NaN",
        4,
        None,
        "",
        "No one dismissed",
        "N/A",
        "",
        "A",
        None,
    )


def test_null_profile_reports_unfilled_nulls(table, monkeypatch):
    monkeypatch.setattr(
        deliveries, "fill_labels", lambda df: df.fillna({"fielder": "x"})
    )
    deliveries_df = table("fielder string, extras_type string", [(None, None)])
    assert rows(deliveries.profile_nulls(deliveries_df)) == [
        ("fielder", 1, 1, 0),
        ("extras_type", 1, 1, 1),
    ]


def test_upsert_quarantines_invalid_lines_and_is_idempotent(
    spark, table, export, saved, tmp_path
):
    existing_df = table(
        SCHEMAS[MATCHES], [(match_id, "Old", *[None] * 10) for match_id in (1, 2)]
    )
    for _ in range(2):
        target_table = jobs.open_match_table(existing_df, str(tmp_path / "matches"))
        matches_df = jobs.upsert_matches(
            target_table, read_numbered_lines(spark, export), str(tmp_path)
        )
        expected = [(1, None, "updated"), (2, "Old", "kept"), (6, "Town", "inserted")]
        assert_rows(matches_df.select("match_id", "city", "origin"), expected)
    assert dict(saved("quarantine").drop("line_text").collect()) == {
        3: "date is not a real yyyy-MM-dd date",
        4: "id is missing",
        5: "3 fields instead of 12",
        6: "unclosed quote",
        8: "result_margin is not a number",
    }


def test_clean_deliveries_accepts_csv_input(spark, sample_dir, saved, tmp_path):
    deliveries_df, _ = load_all(spark, sample_dir)
    write_csv(deliveries_df.repartition(3), str(tmp_path / "raw"), null_token="NA")
    match_id = deliveries_df.first().match_id
    jobs.clean_deliveries(spark, str(tmp_path / "raw"), str(tmp_path), match_id)
    reference_queries = {
        "deliveries": sql.LABELLED_DELIVERIES,
        "null_counts": sql.DELIVERY_NULL_PROFILE,
        "without_bowling_team": "FROM cricket_deliveries WHERE bowling_team IS NULL",
        "frequencies": sql.DELIVERY_FREQUENCIES,
        "counts_by_match": sql.DELIVERY_COUNTS_BY_MATCH,
        "innings_breakdown": f"FROM ({sql.INNINGS_BREAKDOWN}) WHERE match_id = {match_id}",
    }
    for name, query in reference_queries.items():
        assert_matches_sql(saved(name), sample_dir, query)
    assert saved("rejected_lines").isEmpty()


def _query_chases(data_dir, date_operator):
    query = f"""
        SELECT match_id, result_type = 'wickets' FROM cricket_matches
        WHERE result_type IN ('runs', 'wickets')
          AND {sql.parse_iso_date_sql("match_date")} {date_operator} DATE '2020-01-01'
          AND match_id IN (
              SELECT match_id FROM cricket_deliveries WHERE inning = 2 AND over_no >= 10
          )
    """
    return dict(fetch_sql_rows(data_dir, query))


def test_chase_model_beats_base_rate_on_held_out_matches(spark, large_dir):
    base_rate = statistics.mean(_query_chases(large_dir, "<").values())
    predictions = rows(queries.chase_win_probability(spark, large_dir))
    squared_error = sum((won - probability) ** 2 for _, won, probability in predictions)
    assert squared_error <= 0.75 * sum(
        (won - base_rate) ** 2 for _, won, _ in predictions
    )


def test_future_deliveries_and_results_do_not_leak_into_predictions(spark, sample_dir):
    deliveries_df, matches_df = load_all(spark, sample_dir)
    baseline_predictions = dict(
        chase.predict_chase_win_probability(deliveries_df, matches_df)
        .drop("chase_won")
        .collect()
    )
    altered_runs = F.expr("if(inning = 2 AND over_no >= 10, 6, batsman_runs)")
    altered_result_type = F.expr(
        "if(match_date >= '2020' AND result_type = 'wickets', 'runs', result_type)"
    )
    predictions_df = chase.predict_chase_win_probability(
        deliveries_df.union(deliveries_df).withColumn("batsman_runs", altered_runs),
        matches_df.withColumn("result_type", altered_result_type),
    )
    assert dict(predictions_df.drop("chase_won").collect()) == pytest.approx(
        baseline_predictions
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_predicts_probability_for_every_held_out_chase(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    predictions = rows(queries.chase_win_probability(spark, data_dir))
    assert {match_id: won for match_id, won, _ in predictions} == _query_chases(
        data_dir, ">="
    )
    assert all(0 <= probability <= 1 for *_, probability in predictions)


def test_win_probability_defaults_to_half_without_training_data(spark, awkward_dir):
    predictions_df = chase.predict_chase_win_probability(
        *load_all(spark, awkward_dir), cutoff=date(1990, 1, 1)
    )
    assert {row.win_probability for row in predictions_df.collect()} == {0.5}
