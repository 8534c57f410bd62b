"""Load Parquet tables from a data folder and validate them against declared schemas."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SchemaError(ValueError):
    """Raised when a table does not have the columns, types or values that a job expects."""


def get_table_path(folder: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a folder of files."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a data folder."""
    return spark.read.parquet(get_table_path(folder, name))


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str
) -> DataFrame:
    """Check that each required column occurs exactly once and rename it to the given spelling.

    Matching ignores case and surrounding whitespace, since spreadsheet imports often produce
    names such as `'Unique_ID '`. Other columns are unchanged.
    """
    canonical_names = {name.lower(): name for name in required_cols}
    names = [canonical_names.get(name.strip().lower(), name) for name in df.columns]
    name_counts = Counter(names)
    errors = [
        f"{name} is {'ambiguous' if name_counts[name] else 'missing'}"
        for name in canonical_names.values()
        if name_counts[name] != 1
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.toDF(*names)


def require_schema(df: DataFrame, schema_ddl: str, table_name: str) -> DataFrame:
    """Select the columns in `schema_ddl`, validating that they exist with the declared types."""
    schema = StructType.fromDDL(schema_ddl)
    selected = require_columns(df, schema.names, table_name).select(*schema.names)
    errors = [
        f"{expected.name} is {actual.dataType.simpleString()}, not {expected.dataType.simpleString()}"
        for actual, expected in zip(selected.schema, schema)
        if actual.dataType.simpleString() != expected.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return selected


def parse_column_types(schema_ddl: str) -> dict[str, str]:
    """Parse a DDL schema into an ordered mapping of column names to types."""
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema_ddl)
    }
