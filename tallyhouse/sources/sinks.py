"""Report writers. A job writes each result to its own subfolder, which a rerun overwrites."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.plans.parallelism import run_concurrently, sort_skewed
from tallyhouse.sources.filesystem import SharedPath

EXPORT_FORMATS = ("csv", "parquet")

# A result that triggers Spark jobs while being built can be passed as a callable, so that those
# jobs run concurrently with the jobs for other results.
ResultSource = DataFrame | Callable[[], DataFrame]


def get_result_path(folder: str, name: str) -> str:
    """Where an answer goes. The output folder itself, and whatever else it holds, is left alone."""
    if not folder:
        raise ValueError("An output folder is required.")
    return f"{folder.rstrip('/')}/{name}"


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet and return a DataFrame that reads the written files."""
    _create_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, null_token: str = "") -> None:
    """Write CSV files with a header, preserving commas, quotes and surrounding whitespace.

    The header is written even when there are no rows.
    """
    _create_overwrite_writer(df, path).csv(
        path,
        header=True,
        escape='"',
        nullValue=null_token,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_sorted_lines(
    df: DataFrame, path: str, line_col: ColumnOrName, order_by: Sequence[ColumnOrName]
) -> None:
    """Write text files whose lines are sorted by `order_by` when read in file name order."""
    _create_overwrite_writer(sort_skewed(df, order_by).select(line_col), path).text(
        path
    )


def write_sorted_tsv(
    df: DataFrame, path: str, columns: Sequence[str], order_by: Sequence[ColumnOrName]
) -> None:
    """Write `columns` as sorted, headerless, unquoted TSV files. Nulls are written as `''`."""
    string_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns
    ]
    write_sorted_lines(df, path, F.concat_ws("\t", *string_cols), order_by)


def require_export_format(file_format: str) -> None:
    """Raise `ValueError` if `export_records` does not support the format."""
    if file_format not in EXPORT_FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose one of {EXPORT_FORMATS}."
        )


def export_records(
    df: DataFrame, path: str, header: Sequence[str], file_format: str
) -> None:
    """Write `df` as CSV or Parquet, using the column names in `header`."""
    require_export_format(file_format)
    write_fn = write_csv if file_format == "csv" else write_parquet
    write_fn(df.toDF(*header), path)


def save_results(
    results: Mapping[str, ResultSource], folder: str
) -> dict[str, DataFrame]:
    """Write results concurrently to `folder/<name>` as Parquet and return the saved DataFrames."""

    def save_result(result: ResultSource, path: str) -> DataFrame:
        return write_parquet(
            result if isinstance(result, DataFrame) else result(), path
        )

    write_tasks = [
        partial(save_result, result, get_result_path(folder, name))
        for name, result in results.items()
    ]
    return dict(zip(results, run_concurrently(SparkSession.active(), write_tasks)))


def _create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that may overwrite previous output, but not unrelated files or its inputs."""
    target = SharedPath(df.sparkSession, path)
    if not target.exists():
        return df.write
    spark_file_count = target.count_matching("{part-*,_*,.*}")
    if not target.is_folder() or target.count_matching("*") > spark_file_count:
        raise FileExistsError(f"{path} holds something other than an earlier answer.")
    if target.holds_any(df.inputFiles()):
        raise FileExistsError(
            f"{path} is an input of the answer that would replace it."
        )
    return df.write.mode("overwrite")
