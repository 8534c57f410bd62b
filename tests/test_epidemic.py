"""Test the epidemic report outputs, report upserts, version history and feed audit."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow.parquet as pq

from tallyhouse.epidemic import audit, history, jobs, sql
from tallyhouse.epidemic.tables import DEATHS, SCHEMAS, VACCINATIONS, load_all
from tallyhouse.sources.stored import BatchId, split_backfill_batches
from tests.support import assert_matches_sql, assert_rows


def test_location_filter_applies_only_to_location_specific_outputs(
    spark, awkward_dir, tmp_path
):
    jobs.run_exploration(*load_all(spark, awkward_dir), str(tmp_path), location="Ann")
    reference_queries = {
        "series_with_rates": f"FROM ({sql.SERIES_WITH_RATES}) WHERE location_name = 'Ann'",
        "peak_infection": f"FROM ({sql.PEAK_INFECTION}) WHERE location_name = 'Ann'",
        "peak_deaths": sql.PEAK_DEATHS,
        "daily_totals": sql.DAILY_TOTALS,
        "joined_reports": sql.JOINED_REPORTS,
        "vaccination_totals": sql.VACCINATION_TOTALS,
    }
    for name, query in reference_queries.items():
        assert_matches_sql(spark.read.parquet(str(tmp_path / name)), awkward_dir, query)


def test_series_output_is_sorted_by_location_and_date(
    spark, sample_dir, tmp_path, as_if_large
):
    jobs.run_exploration(*load_all(spark, sample_dir), str(tmp_path))
    output_rows = pq.read_table(tmp_path / "series_with_rates").to_pylist()
    sort_keys = [(row["location_name"], row["report_date"]) for row in output_rows]
    assert sort_keys == sorted(sort_keys)


def test_upsert_handles_out_of_order_batches_restarts_and_replays(
    spark, awkward_dir, tmp_path
):
    deaths_df, _ = load_all(spark, awkward_dir)
    batches = split_backfill_batches(deaths_df, ["reported_at", "report_date"], 4)[::-1]
    jobs.upsert_reports(spark, batches[:2], str(tmp_path))
    replayed_batch = (BatchId("resent under a new name"), batches[0][1])
    current_df = jobs.upsert_reports(spark, [*batches, replayed_batch], str(tmp_path))
    assert_matches_sql(current_df, awkward_dir, sql.CURRENT_REPORTS)


def _make_report(report_day, published_day, total_cases, new_deaths):
    metrics = None, total_cases, None, None, new_deaths
    return (
        "A",
        date(2022, 3, report_day),
        None,
        *metrics,
        datetime(2022, 4, published_day),
    )


def test_late_arriving_version_is_merged_into_history_in_order(spark, table, tmp_path):
    first_report = _make_report(1, 1, 5.0, "12")
    late_report = _make_report(1, 2, None, "12.0")
    last_report = _make_report(1, 3, None, "12.0")
    reports_by_batch = {
        "monday": [last_report, first_report, first_report],
        "tuesday": [late_report, last_report],
    }
    batches = [
        (BatchId(name), table(SCHEMAS[DEATHS], reports))
        for name, reports in reports_by_batch.items()
    ]
    history.merge_versions(spark, batches[:1], str(tmp_path))
    versions_df = history.merge_versions(spark, batches, str(tmp_path))
    expected = [
        (1, late_report[-1], None),
        (2, last_report[-1], "total_cases,new_deaths"),
        (3, None, ""),
    ]
    assert_rows(
        versions_df.select("version_no", "valid_to", "changed_columns"), expected
    )
    expected_by_timestamp = {
        datetime(2022, 3, 31): [],
        late_report[-1]: [(2,)],
        datetime.max: [(3,)],
    }
    for as_of, expected_versions in expected_by_timestamp.items():
        assert_rows(
            history.reports_in_force(versions_df, as_of).select("version_no"),
            expected_versions,
        )


def test_audit_detail_outputs_match_summary_counts(spark, table, tmp_path):
    decreasing_total_report = _make_report(6, 6, 8.0, "1,200")
    reports = [
        _make_report(1, 1, 1.0, "n/a"),
        *[_make_report(1, 2, 9.0, "1")] * 2,
        _make_report(3, 3, None, None),
    ]
    vaccinations_df = table(
        SCHEMAS[VACCINATIONS], [("A", date(2022, 3, 3), "7", datetime(2022, 4, 1))]
    )
    summary_df = audit.audit_feeds(
        table(SCHEMAS[DEATHS], [*reports, decreasing_total_report]),
        vaccinations_df,
        str(tmp_path),
    )
    assert_rows(
        summary_df,
        [(DEATHS, "A", 3, 1, 1, 3, 2, 2, 1, 1), (VACCINATIONS, "A", 1, *[0] * 7)],
    )
    expected_suspect = (
        DEATHS,
        *decreasing_total_report,
        None,
        "unreadable count, falling total",
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "suspect_reports")), [expected_suspect]
    )
    expected_unmatched = [(DEATHS, "A", date(2022, 3, day)) for day in (1, 6)]
    assert_rows(
        spark.read.parquet(str(tmp_path / "unmatched_days")), expected_unmatched
    )
