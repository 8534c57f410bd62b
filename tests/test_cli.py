"""End-to-end smoke tests for every CLI command."""

from __future__ import annotations

from pathlib import Path

import pytest

from tallyhouse import cli
from tests.support import fetch_sql_rows

# Maps each command line to a path it must create under the output directory.
CLI_CASES = {
    "compare-extracts {old} {new} {out} --extra URL BatchID --mismatches-only": "comparison",
    "start-comparison {old} {new} {out} --parts 2; resume-comparison {out}": "progress/part-1.json",
    "audit-extract {old} {out}": "ragged_lines",
    "sort-extract {old} {out}": "sorted",
    "merge-extract {old} {out}; merge-extract {new} {out}": "commits/0000000002.json",
    "clean-sales {housing} {out}": "sales/commits",
    "merge-sales {out} {housing}": "commits",
    "export-charts {chart_pages} {out} --file-format csv": "records",
    "upsert-rankings {out} {chart_pages}": "commits",
    "load-loyalty {diner_orders} {diner_menu} {diner_members} from_cli {out}": "diner_menu",
    "loyalty-report {diner_orders} {diner_menu} {diner_members} {out} --bonus-dish tea": "top_item",
    "store-report {store_invoices} {store_tracks} {out} --genre Jazz": "top_artists",
    "epidemic-report {epi_deaths} {epi_vaccinations} {out} --location Ann": "daily_totals",
    "upsert-reports {out} {epi_deaths} {epi_deaths}": "commits",
    "fold-store {store_invoices} {lineitem} {customer} {store_tracks} {out}": "stray_lines",
    "publish-answers {diner_orders} {diner_menu} {diner_members} {epi_deaths} {epi_vaccinations}"
    " {store_invoices} {out}": "loyalty_report",
    "audit-feeds {epi_deaths} {epi_vaccinations} {out}": "suspect_reports",
    "merge-report-history {out} {epi_deaths};"
    " reports-in-force {out} 2022-04-01T12:00 {out}": "reports_in_force",
    "load-match-exports {out} {matches}": "files",
    "match-report {matches} {out}": "frequencies",
    "upsert-matches {matches} {cricket_matches} {out}/matches {out}": "quarantine",
    "clean-deliveries {cricket_deliveries} {out} --match-id 31": "deliveries",
    "query store.queries.best_city {data} --output {out}": "store.queries.best_city",
}


@pytest.fixture(scope="module")
def inputs(awkward_dir, tmp_path_factory):
    """Write the files archived in ``file_lines`` to disk and return all input paths by name."""
    paths = {path.stem: path for path in Path(awkward_dir).iterdir()}
    raw_dir = tmp_path_factory.mktemp("raw")
    content_expr = "string_agg(line_text || chr(10), '' ORDER BY line_no)"
    files = fetch_sql_rows(
        awkward_dir, f"SELECT file_name, {content_expr} FROM file_lines GROUP BY 1"
    )
    for name, text in files:
        path = raw_dir / name
        path.write_bytes(text.encode())
        paths[path.stem] = path
    return paths | {"data": awkward_dir}


@pytest.mark.parametrize("run", CLI_CASES, ids=lambda run: run.split()[0])
def test_command_creates_expected_output(spark, inputs, tmp_path, run):
    for command_line in run.split(";"):
        argv = [arg.format(**inputs, out=tmp_path) for arg in command_line.split()]
        cli.parse_command(argv)(spark)
    assert (tmp_path / CLI_CASES[run]).exists()


def test_every_command_is_tested():
    tested_commands = {
        line.split()[0].replace("-", "_")
        for run in CLI_CASES
        for line in run.split(";")
    }
    assert tested_commands == {command.__name__ for command in cli.COMMANDS}


def test_compare_extracts_requires_both_files(capsys):
    with pytest.raises(SystemExit):
        cli.parse_command(["compare-extracts", "old.DETAIL"])
    assert "required: new, output" in capsys.readouterr().err
