"""Tests for raw files, CSV, sinks, schemas and the catalog. Malformed lines are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import os
import random
from datetime import date

import pytest

from tallyhouse.recipes.files import loaded_vaccinations
from tallyhouse.sources import delimited, lines, sinks
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.tables import (
    SchemaError,
    load_table,
    require_columns,
    require_schema,
)
from tests.support import assert_rows, rows, read_text_parts


def test_line_numbers_are_preserved_across_splits_and_files(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 500)
    configure("spark.sql.files.openCostInBytes", 1)
    texts = [f"line {number}\r" * (number % 4) for number in range(900)]
    for name, start, end in [("b", 3, 890), ("a", 0, 3), ("c", 890, 900)]:
        (tmp_path / name).write_bytes(
            "".join(f"{text}\n" for text in texts[start:end]).encode()
        )
    assert_rows(
        lines.read_numbered_lines(spark, str(tmp_path)), enumerate(texts, start=1)
    )
    ordered_df = lines.scan_lines(spark, str(tmp_path)).orderBy("line_no")
    assert [row.line_text for row in ordered_df.collect()] == texts


def test_bom_is_preserved_on_first_line_of_each_part_file(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 100)
    lines_by_file = {
        "a [1] 100%": ["\ufeffsame", *["same", "\ufeffsame"] * 30],
        "b": ["plain", "\ufefflater"],
        "c": ["\ufeff", "\ufeff\ufeff"],
        "d.gz": ["\ufeff\ufeffpacked"],
    }
    for name, texts in lines_by_file.items():
        content = "\n".join(texts).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    expected = enumerate(
        (text for texts in lines_by_file.values() for text in texts), start=1
    )
    assert_rows(lines.read_numbered_lines(spark, str(tmp_path)), expected)


def test_archived_file_is_restored_verbatim(spark, table):
    input_rows = [
        (9, "a", "last"),
        (-2, "a", ' "first"\t\r'),
        (4, "b", "other"),
        (5, "a", ""),
    ]
    with lines.restored_files(table(lines.ARCHIVE_SCHEMA, input_rows), "a") as [path]:
        restored_df = lines.read_numbered_lines(spark, path)
    assert_rows(restored_df, [(1, ' "first"\t\r'), (2, ""), (3, "last")])


def test_ragged_lines_are_padded_or_truncated_without_altering_values(table):
    raw_df = table(
        "line_text string", [("a",), ("",), ("1\t2\t3\t4\t5",), ('NA\t"x\t y ',)]
    )
    expected = [("a", "", ""), ("1", "2", "3"), ("NA", '"x', " y ")]
    assert_rows(delimited.split_ragged_tsv(raw_df, ["a", "b", "c"]), expected)


def test_csv_fields_round_trip_with_stdlib_writer(table):
    rng = random.Random(4)
    records = [
        [
            "".join(rng.choices('a", \\é', k=rng.randrange(4)))
            for _ in range(rng.randrange(2, 5))
        ]
        for _ in range(500)
    ]
    records.append(['"' * 50_000, "x," * 50_000])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    raw_df = table(
        "n int, line string", list(enumerate(buffer.getvalue().splitlines()))
    )
    assert_rows(
        raw_df.select("n", delimited.parse_csv_fields("line")), enumerate(records)
    )


def test_read_csv_infers_schema_and_rejects_malformed_lines(spark, tmp_path):
    content = [
        "id,x.y,name,none",
        '1,2,"a,b",',
        "",
        "id,x.y,name,none",
        '-3,0.5,"NA",N/A',
        "4,5",
    ]
    (tmp_path / "in.csv").write_bytes("\r\n".join([*content, '6,7,"open,']).encode())
    records_df, rejected_df, _ = delimited.read_csv(spark, str(tmp_path / "in.csv"))
    assert list(dict(records_df.dtypes).values()) == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert_rows(records_df, [(1, 2.0, "a,b", None), (-3, 0.5, None, None)])
    expected_rejects = [
        ("4,5\r", "2 fields instead of 4"),
        ('6,7,"open,', "unclosed quote"),
    ]
    assert_rows(rejected_df.drop("line_no"), expected_rejects)


def test_embedded_newlines_round_trip_through_csv(spark, table, tmp_path):
    input_rows = [(1, "a\nb,c"), (2, '"\r\n\n"'), (3, "id,v\n")]
    sinks.write_csv(table("id bigint, v string", input_rows), str(tmp_path))
    records_df, rejected_df, _ = delimited.read_csv(spark, str(tmp_path))
    assert_rows(records_df, input_rows)
    assert rejected_df.isEmpty()


def test_records_spanning_input_splits_are_reassembled(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 150)
    configure("spark.sql.files.openCostInBytes", 1)
    rng = random.Random(5)
    input_rows = [
        (n, "x" + "".join(rng.choices('a",\n', k=rng.randrange(12))))
        for n in range(300)
    ]
    input_rows.append((300, "long\n" * 200))
    buffer = io.StringIO()
    csv.writer(buffer).writerows(input_rows)
    stray_quote = '-1,5" disk\n'
    unclosed_quote = '-2,"open\n-3,after'
    content = f"\ufeffid,v\n{stray_quote}{buffer.getvalue()}{unclosed_quote}"
    (tmp_path / "in.csv").write_bytes(content.encode())
    records_df, rejected_df, _ = delimited.read_csv(spark, str(tmp_path))
    assert records_df.columns == ["id", "v"]
    assert_rows(records_df, [(-1, '5" disk'), *input_rows, (-3, "after")])
    assert_rows(rejected_df.drop("line_no"), [('-2,"open', "unclosed quote")])


def test_read_csv_reports_cast_errors(spark, tmp_path):
    (tmp_path / "in.csv").write_text("id,v\n1,a\nNA,b\n1.5,c\n")
    records_df, _, errors_df = delimited.read_csv(
        spark, str(tmp_path), {"id": "int"}, multi_line=False
    )
    assert_rows(records_df, [(1, "a"), (None, "b"), (None, "c")])
    assert_rows(errors_df.drop("line_no"), [("1.5,c", "id is not a valid int")])


def test_read_csv_skips_only_rows_matching_full_header(spark, tmp_path):
    (tmp_path / "in.csv").write_text('name,x\nname,1\n"name","x"\n')
    records_df, *_ = delimited.read_csv(spark, str(tmp_path))
    assert_rows(records_df, [("name", 1)])


def test_read_csv_parses_custom_date_pattern(spark, tmp_path):
    (tmp_path / "days.csv").write_bytes(b"Date\r\n1/2/2015\r\n12/31/2015\r\n")
    dates_df, *_ = delimited.read_csv(
        spark, str(tmp_path), {"Date": "date"}, date_pattern="M/d/yyyy"
    )
    assert_rows(dates_df, [(date(2015, 1, 2),), (date(2015, 12, 31),)])


def test_write_csv_preserves_commas_quotes_and_spaces(table, tmp_path):
    values = ["a,b", 'say "x"', " padded ", "back\\slash", ""]
    input_df = table("a string, b string, c string, d string, e string", [values])
    sinks.write_csv(input_df, str(tmp_path))
    assert list(csv.reader(read_text_parts(tmp_path)[-1].splitlines())) == [
        list("abcde"),
        values,
    ]


def test_rerun_overwrites_only_its_own_results(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    sinks.save_results({"ids": spark.range(5)}, str(tmp_path))
    saved_results = sinks.save_results({"ids": spark.range(1)}, str(tmp_path))
    assert rows(saved_results["ids"]) == [(0,)]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_sinks_do_not_overwrite_unrelated_files_or_inputs(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="other than an earlier answer"):
            sinks.write_csv(spark.range(1), str(path))
    saved_df = sinks.write_parquet(spark.range(1), str(tmp_path / "my ids"))
    with pytest.raises(FileExistsError, match="is an input"):
        sinks.write_parquet(saved_df.distinct(), str(tmp_path / "my ids"))
    assert rows(saved_df) == [(0,)] and (tmp_path / "notes.txt").read_text() == "mine"


def test_invalid_output_arguments_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="output folder"):
        sinks.save_results({"ids": spark.range(1)}, "")
    with pytest.raises(ValueError, match="format"):
        sinks.export_records(spark.range(1), str(tmp_path), ["id"], "xlsx")


def test_column_resolution_ignores_case_and_surrounding_spaces(table):
    raw_df = table("` ID ` int, Other int", [])
    assert require_columns(raw_df, ["id"], "t").columns == ["id", "Other"]
    with pytest.raises(SchemaError, match="id is ambiguous; day is missing"):
        require_columns(table("id int, `id ` int", []), ["id", "day"], "t")
    with pytest.raises(SchemaError, match="id is string, not int"):
        require_schema(table("id string", []), "id int", "t")


def test_catalog_append_casts_strings_and_rejects_invalid_values(
    spark, table, tmp_path
):
    namespace = Namespace(spark, "appends", str(tmp_path / "it's here"))
    namespace.create_table("visits", "id int, day date")
    for _ in range(2):
        namespace.append(
            "visits", table("day string, id string", [("2021-01-07", "1")])
        )
    for invalid_row in [("2021-02-30", "1"), (None, "1.5"), (None, "3000000000")]:
        with pytest.raises(SchemaError, match="is not a valid"):
            namespace.append(
                "visits", table("day string, id string", [(None, "2"), invalid_row])
            )
    assert_rows(namespace.tables()["visits"], [(1, date(2021, 1, 7))] * 2)
    with pytest.raises(SchemaError, match="other columns"):
        namespace.create_table("visits", "id string")


def test_relative_catalog_path_resolves_against_working_directory(spark, tmp_path):
    namespace = Namespace(spark, "relative", os.path.relpath(tmp_path))
    namespace.create_table("ids", "id bigint")
    namespace.append("ids", spark.range(3))
    [location] = (tmp_path / "ids").iterdir()
    assert spark.read.parquet(str(location)).count() == 3


def test_loaded_and_rejected_counts_sum_to_input_count(spark, sample_dir):
    input_df = load_table(spark, sample_dir, "epi_vaccinations")
    loaded_df = loaded_vaccinations(spark, sample_dir)
    rejected_df = spark.table("tallyhouse_epidemic.rejected_doses")
    assert loaded_df.count() + rejected_df.count() == input_df.count()
    null_filter = "new_vaccinations IS NULL"
    assert (
        loaded_df.where(null_filter).count() == input_df.where(null_filter).count() > 0
    )
    reasons = {row.reject_reason for row in rejected_df.collect()}
    assert reasons == {"new_vaccinations is not a valid bigint"}
