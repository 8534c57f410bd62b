"""Parsers for TSV and CSV records.

Lines are split with native expressions because Spark's CSV reader supports only one null token,
cannot skip repeated headers and does not report why or where a line was rejected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column, quoted
from tallyhouse.functions.conversion import convert_text
from tallyhouse.functions.text import regexp_full_match
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.lines import BYTE_ORDER_MARK, scan_files
from tallyhouse.sources.multiline import join_quoted_lines

# Strings treated as null in CSV exports.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null")

# Candidate types for schema inference, narrowest first, with the pattern each must match.
INFERRED_TYPES = {"bigint": "-?[0-9]{1,18}", "double": r"-?[0-9]+(?:\.[0-9]+)?"}

_NON_RECORD_REASON = "header or empty line"

# Possessive quantifiers prevent regex backtracking and recursion on very long fields.
_CSV_FIELD = '"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'


class CsvTable(NamedTuple):
    """Typed `records`, `rejected` lines, and lines with a value that failed to cast (`misfits`)."""

    records: DataFrame
    rejected: DataFrame
    misfits: DataFrame


class CsvExports(NamedTuple):
    """Valid `records` and `rejected` records from multiple files, with a per-file summary in `files`."""

    records: DataFrame
    rejected: DataFrame
    files: DataFrame


def split_ragged_tsv(
    lines: DataFrame,
    all_columns: Sequence[str],
    selected_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Replace `line_text` with the string fields in `selected_columns` (default: `all_columns`).

    Empty lines are skipped, short lines are padded with `''` and long lines are truncated. Values
    are not unquoted or trimmed, and are never null.
    """
    passthrough_columns = [
        quoted(name) for name in lines.columns if name != "line_text"
    ]
    field_exprs = [
        f"coalesce(get(_fields, {all_columns.index(name)}), '') AS {quoted(name)}"
        for name in (all_columns if selected_columns is None else selected_columns)
    ]
    return (
        lines.where(F.col("line_text") != "")
        .withColumn("_fields", F.split("line_text", "\t", len(all_columns) + 1))
        .selectExpr(*passthrough_columns, *field_exprs)
    )


def parse_csv_fields(line: ColumnOrName) -> Column:
    """Parse a CSV line into unquoted fields, or null if a quoted field is not properly closed."""

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    terminated = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated, F.lit(f"({_CSV_FIELD}),"), 1)
    is_well_formed = regexp_full_match(terminated, f"(?:(?:{_CSV_FIELD}),)*+")
    has_no_quotes = ~as_column(line).contains('"')
    return F.when(has_no_quotes, F.split(line, ",")).when(
        is_well_formed, F.transform(fields, unquote)
    )


def _strip_carriage_return() -> Column:
    return F.regexp_replace("line_text", r"\r\z", "")


def _parse_header_names() -> Column:
    return parse_csv_fields(F.ltrim(_strip_carriage_return(), F.lit(BYTE_ORDER_MARK)))


def read_header(
    lines: DataFrame, prefix: str = "", num_fields: int | None = None
) -> list[str] | None:
    """Return column names from the first non-empty line matching `prefix` and `num_fields`."""
    is_candidate = F.col("line_text").startswith(prefix) & (
        _strip_carriage_return() != ""
    )
    if num_fields is not None:
        is_candidate &= F.size(_parse_header_names()) == num_fields
    header_row = (
        lines.where(is_candidate)
        .orderBy("line_no")
        .limit(1)
        .select(_parse_header_names())
        .first()
    )
    return header_row[0] if header_row else None


def split_csv(
    lines: DataFrame,
    header: Sequence[str] | Column,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Add a `fields` array (null for missing values) and a `reject_reason` (null for valid records).

    Headers may repeat because exports are often concatenated. Headers and empty lines are
    excluded by both `filter_valid_records` and `rejected`.
    """
    names = header if isinstance(header, Column) else F.lit(list(header))
    raw_fields = F.col("_texts")
    fields = F.transform(
        raw_fields, lambda field: F.when(~field.isin(*null_tokens), field)
    )
    field_count_error = F.format_string(
        "%d fields instead of %d", F.size(raw_fields), F.size(names)
    )
    reason = (
        F.when(raw_fields.isNull(), "unclosed quote")
        .when((raw_fields == names) | (F.col("_line") == ""), _NON_RECORD_REASON)
        .when(F.size(raw_fields) != F.size(names), field_count_error)
    )
    return (
        lines.withColumn("_line", _strip_carriage_return())
        .withColumn("_texts", parse_csv_fields("_line"))
        .withColumns({"fields": fields, "reject_reason": reason})
        .drop("_line", "_texts")
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that have no `reject_reason`."""
    return records.where(F.col("reject_reason").isNull())


def rejected(records: DataFrame) -> DataFrame:
    """Return the line number, original text and reject reason of each invalid record."""
    invalid_records = records.where(F.col("reject_reason") != _NON_RECORD_REASON)
    return invalid_records.select("line_no", "line_text", "reject_reason")


def profile_csv(records: DataFrame, header: Sequence[str]) -> DataFrame:
    """Infer each column's type from all its values, and count records and nulls.

    All-null columns and date columns are inferred as strings.
    """

    def profile_column(index: int, name: str) -> Column:
        value = F.get("fields", index)
        matching_types = [
            F.when(F.every(regexp_full_match(value, pattern)), data_type)
            for data_type, pattern in INFERRED_TYPES.items()
        ]
        return F.struct(
            F.lit(index + 1).alias("column_no"),
            F.lit(name).alias("column_name"),
            F.coalesce(*matching_types, F.lit("string")).alias("inferred_type"),
            F.count("*").alias("record_count"),
            F.count_if(value.isNull()).alias("null_count"),
        )

    column_profiles = F.array(
        *[profile_column(index, name) for index, name in enumerate(header)]
    )
    return (
        filter_valid_records(records)
        .agg(column_profiles.alias("columns"))
        .select(F.inline("columns"))
    )


def collect_inferred_types(profile: DataFrame) -> dict[str, str]:
    """Collect `profile_csv` output into a mapping of column name to type, in file order."""
    return {row.column_name: row.inferred_type for row in sorted(profile.collect())}


def cast_records(
    records: DataFrame, types: Mapping[str, str], date_pattern: str | None = None
) -> DataFrame:
    """Cast the fields of valid records to `types` by position, preserving `line_no`.

    Values that cannot be cast become null.
    """
    columns = [
        convert_text(F.get("fields", index), types[name], date_pattern).alias(name)
        for index, name in enumerate(types)
    ]
    return filter_valid_records(records).select("line_no", *columns)


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    *,
    header: Sequence[str] | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
    date_pattern: str | None = None,
    multi_line: bool = True,
) -> CsvTable:
    """Read CSV files that share the same header.

    Column types are inferred if `types` is omitted. Otherwise, unlisted columns remain strings.
    Values that cannot be cast become null, and their lines are reported in `misfits`. Column
    names come from the first line unless `header` is provided.

    Disable `multi_line` if no field contains a line break. This avoids two shuffles and limits
    the effect of an unclosed quote to its own line.
    """
    lines = scan_files(spark, [path])
    if multi_line:
        lines = materialize(join_quoted_lines(lines), "csv-records")
    header = header or read_header(lines)
    if header is None:
        raise ValueError(f"{path} has no readable header line.")
    names = F.lit(list(header))
    lines = _drop_bom_headers(lines, names)
    records = materialize(split_csv(lines, names, null_tokens), "csv")
    if types is None:
        types = collect_inferred_types(profile_csv(records, header))
    ordered_types = {name: types.get(name, "string") for name in header}
    cast_error = _build_cast_error_reason(names, ordered_types, date_pattern)
    return CsvTable(
        cast_records(records, ordered_types, date_pattern).drop("line_no"),
        rejected(records),
        rejected(filter_valid_records(records).withColumn("reject_reason", cast_error)),
    )


def read_csv_by_header(
    spark: SparkSession,
    paths: Sequence[str],
    types: Mapping[str, str],
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> CsvExports:
    """Read CSV files with differing column order and count, resolving columns by header name.

    Records contain the columns in `types` (null if missing from a file), any extra columns as
    strings, and `source_file`. Quoted fields may span lines. Records that are malformed or fail a
    cast are rejected. Empty files are omitted from the per-file summary.
    """
    lines = materialize(join_quoted_lines(scan_files(spark, paths)), "csv-records")
    lines_by_file = lines.where(_strip_carriage_return() != "").groupBy("file")
    headers = lines_by_file.agg(F.min_by("line_text", "line_no").alias("line_text"))
    headers = headers.select(
        "file", F.coalesce(_parse_header_names(), F.array()).alias("names")
    )
    headers = materialize(headers, "csv-headers")
    names = F.col("names")

    lines_with_header = _drop_bom_headers(lookup_join(lines, headers, ["file"]), names)
    reason = F.coalesce("reject_reason", _build_cast_error_reason(names, types))
    records = split_csv(lines_with_header, names, null_tokens).withColumn(
        "reject_reason", reason
    )

    expected_names = F.lit(list(types))
    extra_names = (
        headers.select(F.explode(F.array_except(names, expected_names)))
        .distinct()
        .collect()
    )
    columns = [
        convert_text(_get_field_by_name(names, name), types[name]).alias(name)
        for name in types
    ]
    used_names = {name.lower() for name in (*types, "source_file")}
    for (name,) in sorted(extra_names):
        unique_name = name
        while unique_name.lower() in used_names:
            unique_name += "_extra"
        used_names.add(unique_name.lower())
        columns.append(_get_field_by_name(names, name).alias(unique_name))

    source_file = F.col("file").alias("source_file")
    file_stats = records.groupBy("file", "names").agg(
        F.count_if(F.col("reject_reason").isNull()).alias("record_count"),
        F.count_if(F.col("reject_reason") != _NON_RECORD_REASON).alias(
            "rejected_count"
        ),
        F.array_except(expected_names, names).alias("absent_columns"),
        F.array_except(names, expected_names).alias("extra_columns"),
    )
    invalid_records = records.where(F.col("reject_reason") != _NON_RECORD_REASON)
    return CsvExports(
        filter_valid_records(records).select(*columns, source_file),
        invalid_records.select(source_file, "line_text", "reject_reason"),
        file_stats.select(source_file, *file_stats.columns[2:]),
    )


def _drop_bom_headers(lines: DataFrame, names: Column) -> DataFrame:
    has_bom = F.col("line_text").startswith(BYTE_ORDER_MARK)
    return lines.where(~(has_bom & _parse_header_names().eqNullSafe(names)))


def _get_field_by_name(names: Column, name: str) -> Column:
    return F.get("fields", F.array_position(names, name).cast("int") - 1)


def _build_cast_error_reason(
    names: Column, types: Mapping[str, str], date_pattern: str | None = None
) -> Column:
    cast_errors = []
    for name, data_type in types.items():
        if data_type != "string":
            raw_value = _get_field_by_name(names, name)
            cast_failed = (
                raw_value.isNotNull()
                & convert_text(raw_value, data_type, date_pattern).isNull()
            )
            cast_errors.append(
                F.when(cast_failed, f"{name} is not a valid {data_type}")
            )
    return F.nullif(F.concat_ws("; ", *cast_errors), F.lit(""))
