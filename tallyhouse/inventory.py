"""Data directory inventory: table shapes and raw file previews."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.profiling import table_shapes
from tallyhouse.operators.ranking import top_k_per_group
from tallyhouse.plans.parallelism import run_concurrently
from tallyhouse.sources.lines import ARCHIVE_TABLE
from tallyhouse.sources.tables import load_table

STUDY_TABLES = (
    "diner_orders",
    "diner_menu",
    "diner_members",
    "store_invoices",
    "store_tracks",
    "epi_deaths",
    "epi_vaccinations",
    "housing",
    "cricket_matches",
    "cricket_deliveries",
    "file_lines",
    "chart_pages",
)

PREVIEW_LINES = 5

TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
               (SELECT count(*) FROM (DESCRIBE {name}))::INTEGER AS column_count
        FROM {name}""" for name in STUDY_TABLES
)

FIRST_LINES_SQL = """
SELECT file_name,
       (row_number() OVER (PARTITION BY file_name ORDER BY line_no))::INTEGER AS sort_position,
       line_no, line_text
FROM file_lines WHERE line_text <> '' QUALIFY sort_position <= 5
"""


def study_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each table in `STUDY_TABLES`."""
    loaders = [partial(load_table, spark, data_dir, name) for name in STUDY_TABLES]
    return table_shapes(dict(zip(STUDY_TABLES, run_concurrently(spark, loaders))))


def first_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five non-empty lines of each archived file, in file order."""
    lines = load_table(spark, data_dir, ARCHIVE_TABLE).where(F.col("line_text") != "")
    preview = top_k_per_group(
        lines, ["file_name"], ["line_no"], PREVIEW_LINES, "sort_position"
    )
    return preview.select("file_name", "sort_position", "line_no", "line_text")
