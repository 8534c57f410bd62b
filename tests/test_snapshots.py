"""Tests for comparing raw extracts, using synthetic extract lines."""

from __future__ import annotations

import csv
from collections import Counter
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.inspection import summarize_plan
from tallyhouse.snapshots import audit, compare, jobs, queries, sql
from tallyhouse.snapshots.layout import (
    COLUMNS,
    FIELDS,
    MANDATORY_FIELDS,
    select_extract_lines,
)
from tallyhouse.snapshots.resumable import (
    ResumableComparison,
    IncompleteReportError,
    outcomes_by_shop,
)
from tallyhouse.sources.lines import ARCHIVE_SCHEMA, read_archived_file, scan_lines
from tallyhouse.sources.tables import load_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    largest_partition_share,
    rows,
    fetch_sql_rows,
    read_text_parts,
)


def line(**values):
    record = {"ShopCode": "1", "Barcode": "5"} | values
    return "\t".join(record.get(field, "") for field in FIELDS)


@pytest.fixture
def extracts(tmp_path):
    def write_extracts(old, new):
        for name, lines in {"old": old, "new": new}.items():
            (tmp_path / name).write_bytes(
                "".join(f"{text}\n" for text in lines).encode()
            )
        return str(tmp_path / "old"), str(tmp_path / "new")

    return write_extracts


@pytest.fixture
def report(spark, extracts, tmp_path):
    """Return a function that compares two lists of lines and returns the CSV header and records."""

    def run_comparison(old, new, **options):
        jobs.compare_extracts(spark, *extracts(old, new), str(tmp_path), **options)
        texts = read_text_parts(tmp_path / "comparison")
        readers = [csv.DictReader(text.splitlines()) for text in texts]
        return readers[0].fieldnames, [
            record for reader in readers for record in reader
        ]

    return run_comparison


@pytest.fixture
def awkward_lines(spark, awkward_dir):
    return select_extract_lines(load_table(spark, awkward_dir, "file_lines"))


def test_composite_keys_match_by_column_not_by_concatenation(report):
    old = [line(ShopCode="10"), line(ShopCode="1"), line(ShopCode="1_2", Barcode="3")]
    _, records = report(old, [line(ShopCode="10"), line(ShopCode="1", Barcode="2_3")])
    results = [(record["Key"], record["Complete_match"]) for record in records]
    assert results == [
        ("1_2_3", "False"),
        ("1_5", "False"),
        ("10_5", "True"),
        ("1_2_3", "False"),
    ]


def test_duplicate_keys_pair_by_description_then_file_order(report):
    old = [
        line(Description="c"),
        line(Description="b", Qty="9"),
        line(Description="b", Qty="1"),
    ]
    _, records = report(old, [line(Description=' a, "x" ', Qty="9.0")])
    get_fields = itemgetter(
        "Old_Description", "New_Description", "Old_Qty", "Qty_check"
    )
    assert list(map(get_fields, records)) == [
        ("b", ' a, "x" ', "9", "mismatch"),
        ("b", "", "1", "mismatch"),
        ("c", "", "", "match"),
    ]


def test_extra_fields_are_appended_once_and_rerun_overwrites_report(report):
    old, new = [line(URL="a")], [line(URL="b")]
    header, records = report(
        old, new, extra_fields=["URL", "Qty", "URL"], mode="mismatches"
    )
    assert header[1:-1:3] == [f"Old_{field}" for field in (*MANDATORY_FIELDS, "URL")]
    assert len(records) == 1
    header, records = report(old, new, mode="mismatches")
    assert (len(header), header[0], header[-1], records) == (
        23,
        "Key",
        "Complete_match",
        [],
    )


def test_multi_file_report_is_sorted_by_key(report, as_if_large):
    lines = [
        line(ShopCode=str(number * 7 % 12), Qty=str(number)) for number in range(600)
    ]
    _, records = report(lines, lines)
    sort_keys = [(record["Old_ShopCode"], int(record["Old_Qty"])) for record in records]
    assert len(sort_keys) == 600 and sort_keys == sorted(sort_keys)
    assert {record["Complete_match"] for record in records} == {"True"}


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ({"old_path": ""}, "both"),
        ({"new_path": None}, "both"),
        ({"output": ""}, "output folder"),
        ({"extra_fields": ["Colour"]}, "no field named Colour"),
        ({"mode": "brief"}, "brief"),
    ],
)
def test_invalid_arguments_are_rejected_before_reading(spark, arguments, complaint):
    valid_args = {"old_path": "a", "new_path": "b", "output": "c"}
    with pytest.raises(ValueError, match=complaint):
        jobs.compare_extracts(spark, **valid_args | arguments)


def test_hot_key_with_identical_lines_is_paired_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(6001).select(
        F.expr("if(id % 2 = 0, 'old', 'new')").alias("side"),
        F.col("id").alias("line_no"),
        F.lit(line()).alias("line_text"),
    )
    pairs_df = compare.pair_by_position(duplicates_df)
    assert sorted(rows(pairs_df.select("occurrence"))) == [
        (number,) for number in range(1, 3002)
    ]
    assert largest_partition_share(pairs_df) < 0.15


def test_unskewed_keys_are_paired_in_one_shuffle(spark, extracts):
    lines = [line(Barcode=str(number // 2)) for number in range(100)]
    pairs_df = compare.pair_by_position(
        jobs.read_extracts(spark, *extracts(lines, lines))
    )
    assert summarize_plan(pairs_df).shuffles == 1


def test_sorted_export_is_idempotent(spark, awkward_lines, tmp_path, as_if_large):
    path = jobs.export_sorted(
        read_archived_file(awkward_lines, "old.DETAIL"), str(tmp_path / "first")
    )
    jobs.export_sorted(scan_lines(spark, path), str(tmp_path / "second"))
    texts = [
        "".join(read_text_parts(tmp_path / run / "sorted"))
        for run in ("first", "second")
    ]
    assert texts[0] and texts[0] == texts[1]


def test_audit_saves_ragged_lines_unchanged(spark, table, tmp_path):
    texts = [line(), "", ' short\t"', line() + "\t"]
    lines_df = table(
        ARCHIVE_SCHEMA, [(line_no, "f", text) for line_no, text in enumerate(texts)]
    )
    jobs.audit_extracts(lines_df, str(tmp_path))
    saved_df = spark.read.parquet(str(tmp_path / "ragged_lines"))
    assert_rows(saved_df, [("f", 2, 2, texts[2]), ("f", 3, 32, texts[3])])


def test_resumed_comparison_reuses_completed_parts(
    spark, awkward_lines, awkward_dir, tmp_path
):
    def reopen():
        return ResumableComparison(spark, str(tmp_path))

    reopen().start(awkward_lines, parts=3)
    assert reopen().resume(max_parts=1) == (1, 3)
    with pytest.raises(IncompleteReportError):
        reopen().report()
    with pytest.raises(FileExistsError):
        reopen().start(awkward_lines)
    [completed_part] = tmp_path.glob("data/part-*")
    # Simulate orphaned output from a run that crashed after writing a part but before committing it.
    spark.read.parquet(str(completed_part)).write.parquet(
        str(tmp_path / "data" / "part-1-lost")
    )
    assert reopen().resume().is_complete
    assert list(tmp_path.glob("data/part-0-*")) == [completed_part]
    assert_matches_sql(
        outcomes_by_shop(reopen().report()), awkward_dir, sql.OUTCOMES_BY_SHOP
    )


def test_merge_into_master_is_idempotent(awkward_lines, tmp_path):
    old_df, new_df = (
        read_archived_file(awkward_lines, name) for name in ("old.DETAIL", "new.DETAIL")
    )
    assert jobs.merge_into_master(old_df, str(tmp_path)).columns == [
        "line_no",
        *COLUMNS,
        "origin",
    ]
    merged_rows = rows(jobs.merge_into_master(new_df, str(tmp_path)))
    assert_rows(jobs.merge_into_master(new_df, str(tmp_path)), merged_rows)


def test_similarity_pairing_flags_only_changed_rows(spark, extracts):
    old = [
        ("b", "1", "1"),
        ("c", "1", "1"),
        ("d", "1", "1"),
        ("e", "7", "7"),
        ("f", "8", "8"),
    ]
    new = [
        ("a", "0", "0"),
        ("b", "1", "1"),
        ("c", "1", "2"),
        ("d", "3", "3"),
        ("z", "7", "7"),
    ]
    sides = old, [*new, new[0]]
    paths = extracts(
        *[[line(Description=d, Qty=q, Value=v) for d, q, v in side] for side in sides]
    )
    pairs_df = compare.pair_by_likeness(jobs.read_extracts(spark, *paths))
    expected = [
        ("b", "b", "identical"),
        ("c", "c", "same product and quantity"),
        ("d", "d", "same description"),
        ("e", "z", "same figures"),
        ("f", "a", "key only"),
        ("", "a", "added"),
    ]
    assert_rows(
        pairs_df.select("old_description", "new_description", "paired_on"), expected
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_similarity_pairing_uses_each_row_once_and_finds_all_exact_matches(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    pairs = queries.similarity_pairing(spark, data_dir).collect()
    used_rows = [
        (f"{side}.DETAIL", pair[f"{side}_line_no"], pair.shop_code, pair.barcode)
        for pair in pairs
        for side in ("old", "new")
        if pair[f"{side}_line_no"] is not None
    ]
    all_rows_sql = f"SELECT file_name, line_no, shop_code, barcode FROM ({sql.ROWS})"
    assert sorted(used_rows) == sorted(fetch_sql_rows(data_dir, all_rows_sql))
    assert len(pairs) == len(fetch_sql_rows(data_dir, sql.FULL_REPORT))
    num_exact = sum(
        min(old, new)
        for *_, old, new in fetch_sql_rows(data_dir, sql.IDENTICAL_ROW_COUNTS)
    )
    assert (
        sum(pair.paired_on == "identical" and pair.complete_match for pair in pairs)
        == num_exact
    )


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir", "empty_dir"])
def test_hot_keys_are_detected_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    key_counts = Counter(
        fetch_sql_rows(
            data_dir, f"SELECT file_name, shop_code, barcode FROM ({sql.ROWS})"
        )
    )
    rows_per_file = Counter(key[0] for key in key_counts.elements())
    lines_df = select_extract_lines(
        load_table(spark, data_dir, "file_lines")
    ).repartition(5)
    hot_keys = {row[:3]: row[3:] for row in rows(audit.hot_keys(lines_df))}
    assert {
        key for key, count in key_counts.items() if count >= rows_per_file[key[0]] / 100
    } <= set(hot_keys)
    for key, (file_rows, key_rows) in hot_keys.items():
        assert file_rows == rows_per_file[key[0]]
        assert abs(key_rows - key_counts[key]) <= file_rows / 200 <= key_counts[key]


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir", "empty_dir"])
def test_field_profile_is_exact_except_for_distinct_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_profile = fetch_sql_rows(
        data_dir,
        f"""SELECT file_name, field_no, field_name, count(*) FILTER (v = ''), max(length(v)),
                   count(DISTINCT nullif(v, ''))
            FROM (SELECT file_name, unnest(range(1, 32)) AS field_no,
                         unnest({list(FIELDS)}) AS field_name, unnest([{", ".join(COLUMNS)}]) AS v
                  FROM ({sql.ROWS}))
            GROUP BY ALL""",
    )
    approx_profile = rows(queries.field_profile(spark, data_dir))
    for actual, expected in zip(
        sorted(approx_profile), sorted(exact_profile), strict=True
    ):
        assert actual[:-1] == expected[:-1]
        assert actual[-1] == pytest.approx(
            expected[-1], rel=0.05, abs=2 if expected[-1] else 0
        )


@pytest.mark.parametrize("parts", [1, 16])
def test_lines_with_leading_bom_round_trip_through_files(
    spark, table, tmp_path, configure, parts
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", parts)
    texts = [line(Period="\ufeffP1", Barcode=f"{number:02}") for number in range(40)]
    file_lines = [("old.DETAIL", text) for text in texts]
    file_lines += [("new.DETAIL", text) for text in reversed(texts)]
    archive_df = table(
        ARCHIVE_SCHEMA, [(line_no, *row) for line_no, row in enumerate(file_lines)]
    )
    archive_df.write.parquet(str(tmp_path / "file_lines.parquet"))
    report_df = queries.diff_report(spark, str(tmp_path))
    assert_rows(report_df, rows(queries.diff(spark, str(tmp_path))))
    assert report_df.where("complete_match").count() == len(texts)
    exported_df = queries.sorted_export(spark, str(tmp_path)).drop("file_name")
    assert_rows(exported_df, 2 * list(enumerate(texts, start=1)))
