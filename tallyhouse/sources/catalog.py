"""Spark catalog tables with explicit schemas and strict type conversion on load."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import quoted
from tallyhouse.functions.conversion import convert_text
from tallyhouse.sources.filesystem import SharedPath
from tallyhouse.sources.tables import SchemaError, require_columns


def cast_to_schema(df: DataFrame, schema_ddl: str, table: str) -> DataFrame:
    """Cast `df` to a DDL schema, raising `SchemaError` if any value cannot be cast.

    Only columns whose type differs from the target type are scanned for validation.
    """
    schema = StructType.fromDDL(schema_ddl)
    df = require_columns(df, schema.names, table).select(*schema.names)
    cast_exprs = _build_cast_expressions(df, schema)
    if not cast_exprs:
        return df
    invalid_examples = [
        F.min(F.when(cast_expr.isNull(), F.col(name).cast("string"))).alias(name)
        for name, cast_expr in cast_exprs.items()
    ]
    cast_errors = [
        f"{example!r} in {name} is not a valid {schema[name].dataType.simpleString()}"
        for name, example in df.agg(*invalid_examples).first().asDict().items()
        if example is not None
    ]
    if cast_errors:
        raise SchemaError(f"{table}: {'; '.join(cast_errors)}")
    return df.withColumns(cast_exprs)


def _build_cast_expressions(df: DataFrame, schema: StructType) -> dict[str, Column]:
    return {
        field.name: convert_text(
            F.col(field.name).cast("string"), field.dataType.simpleString()
        )
        for field in schema
        if df.schema[field.name].dataType != field.dataType
    }


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Namespace:
    """A catalog database, created if missing, that stores its table data under `base_dir`."""

    def __init__(self, spark: SparkSession, name: str, base_dir: str) -> None:
        self._spark = spark
        self._name = quoted(name)
        # The catalog would resolve a relative path against its own warehouse directory.
        self._folder = SharedPath(spark, base_dir).absolute()
        location = _quote_string_literal(self._folder)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._name} LOCATION {location}")

    def create_table(self, table: str, schema_ddl: str) -> None:
        """Create an empty table with the given DDL schema.

        An existing table is pointed at a new location. Its previous data files are not deleted.
        """
        qualified_name = self._qualified(table)
        location = f"{self._folder}/{table}/{uuid.uuid4().hex}"
        schema = StructType.fromDDL(schema_ddl)
        exists = self._spark.catalog.tableExists(qualified_name)
        if exists and self.read(table).schema.simpleString() != schema.simpleString():
            raise SchemaError(f"{table} already exists with other columns.")
        self._spark.range(0).to(schema).write.parquet(location)
        if exists:
            self._spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {_quote_string_literal(location)}"
            )
        else:
            self._spark.catalog.createTable(qualified_name, location, "parquet", schema)

    def append(self, table: str, df: DataFrame) -> None:
        """Cast `df` to the table's schema and append it. Nothing is written if any cast fails."""
        typed_df = cast_to_schema(df, self.read(table).schema.toDDL(), table)
        typed_df.write.insertInto(self._qualified(table))

    def append_readable(self, table: str, df: DataFrame) -> DataFrame:
        """Append the rows that cast successfully, and return the rest with a `reject_reason`."""
        schema = self.read(table).schema
        df = require_columns(df, schema.names, table)
        cast_errors = [
            F.when(
                cast_expr.isNull() & F.col(name).isNotNull(),
                f"{name} is not a valid {schema[name].dataType.simpleString()}",
            )
            for name, cast_expr in _build_cast_expressions(df, schema).items()
        ]
        reason = F.concat_ws("; ", *cast_errors)
        self.append(table, df.where(reason == ""))
        return df.where(reason != "").withColumn("reject_reason", reason)

    def read(self, table: str) -> DataFrame:
        return self._spark.table(self._qualified(table))

    def tables(self) -> dict[str, DataFrame]:
        """Return all non-temporary tables in the namespace, keyed by name."""
        catalog_tables = self._spark.catalog.listTables(self._name)
        return {
            table.name: self.read(table.name)
            for table in catalog_tables
            if not table.isTemporary
        }

    def _qualified(self, table: str) -> str:
        return f"{self._name}.{quoted(table)}"
