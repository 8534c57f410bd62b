"""A checkpointed comparison that can resume after a pause or a cluster failure."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators import pairing
from tallyhouse.plans.parallelism import run_concurrently
from tallyhouse.plans.scratch import temporary_table
from tallyhouse.snapshots.layout import (
    FIELD_TO_COLUMN,
    KEY_COLUMNS,
    ORDER_WITHIN_KEY,
    compared_fields,
    parse_rows,
)
from tallyhouse.sources.filesystem import SharedPath
from tallyhouse.sources.sinks import get_result_path


class Progress(NamedTuple):
    """Completed and total partition counts for a comparison."""

    finished_parts: int
    total_parts: int

    @property
    def is_complete(self) -> bool:
        return self.finished_parts == self.total_parts


class IncompleteReportError(RuntimeError):
    """Raised when the report is requested before all partitions have been written."""


class ResumableComparison:
    """A comparison whose state is stored entirely under `checkpoint_dir`.

    `start` numbers the rows of both extracts and hash-partitions them by key and occurrence, so
    paired rows are co-located and hot keys do not cause skew. `resume` compares pending
    partitions. Each step writes to a new directory before creating a commit record under
    `progress`, so partial output from an interrupted step is never read.
    """

    def __init__(self, spark: SparkSession, checkpoint_dir: str) -> None:
        self._spark = spark
        self._folder = checkpoint_dir

    def is_started(self) -> bool:
        return self._record("rows").exists()

    def start(
        self, lines: DataFrame, extra_fields: Sequence[str] = (), parts: int = 16
    ) -> None:
        """Parse, partition and checkpoint `lines`. The input is not needed afterwards."""
        if parts < 1:
            raise ValueError("A comparison needs at least one part.")
        if self.is_started():
            raise FileExistsError(
                f"{self._folder} already holds a comparison; resume it instead."
            )
        columns = [FIELD_TO_COLUMN[field] for field in compared_fields(extra_fields)]
        parsed = parse_rows(lines.select("side", "line_no", "line_text"), columns)
        with temporary_table(parsed, "rows") as rows:
            numbered = pairing.number_occurrences(
                rows, KEY_COLUMNS, ORDER_WITHIN_KEY
            ).drop("line_no")
            partitioned = numbered.withColumn(
                "part", F.pmod(F.xxhash64(*KEY_COLUMNS, "occurrence"), parts)
            )
            self._save(
                "rows", partitioned, partition_by=["part"], parts=parts, columns=columns
            )

    def resume(self, max_parts: int | None = None) -> Progress:
        """Compare the pending partitions, processing at most `max_parts` if specified."""
        manifest = self._record("rows").read_json()
        pending = self._pending_parts(manifest)[:max_parts]
        run_concurrently(
            self._spark,
            [partial(self._compare_part, manifest, part) for part in pending],
        )
        return self.progress()

    def progress(self) -> Progress:
        manifest = self._record("rows").read_json()
        return Progress(
            manifest["parts"] - len(self._pending_parts(manifest)), manifest["parts"]
        )

    def report(self) -> DataFrame:
        """Return the final report: key, occurrence, side presence flags and compared columns."""
        completed, total = self.progress()
        if completed < total:
            raise IncompleteReportError(
                f"Only {completed} of {total} parts are compared."
            )
        return self._load(
            [self._record(f"part-{part}").read_json() for part in range(total)]
        )

    def _pending_parts(self, manifest: dict) -> list[int]:
        return [
            part
            for part in range(manifest["parts"])
            if not self._record(f"part-{part}").exists()
        ]

    def _compare_part(self, manifest: dict, part: int) -> None:
        rows = self._load([manifest]).where(F.col("part") == part)
        presence_flags = {
            f"has_{side}": F.col(side).isNotNull() for side in pairing.SIDES
        }
        pairs = pairing.pair_numbered(
            rows, KEY_COLUMNS, manifest["columns"]
        ).withColumns(presence_flags)
        self._save(f"part-{part}", pairing.compare_columns(pairs, manifest["columns"]))

    def _save(
        self, step: str, df: DataFrame, partition_by: Sequence[str] = (), **metadata
    ) -> None:
        data_path = f"data/{step}-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(
            get_result_path(self._folder, data_path)
        )
        self._record(step).create_json(
            {"data": data_path, "schema": df.schema.jsonValue(), **metadata}
        )

    def _load(self, commits: Sequence[dict]) -> DataFrame:
        paths = [get_result_path(self._folder, commit["data"]) for commit in commits]
        return self._spark.read.schema(
            StructType.fromJson(commits[0]["schema"])
        ).parquet(*paths)

    def _record(self, step: str) -> SharedPath:
        return SharedPath(
            self._spark, get_result_path(self._folder, f"progress/{step}.json")
        )


def outcomes_by_shop(report: DataFrame) -> DataFrame:
    """Count the `matched`, `changed`, `removed` and `added` pairs of a finished report per shop."""
    has_old = F.col("has_old")
    has_new = F.col("has_new")
    is_match = F.col("complete_match")
    return report.groupBy("shop_code").agg(
        F.count_if(has_old & has_new & is_match).alias("matched"),
        F.count_if(has_old & has_new & ~is_match).alias("changed"),
        F.count_if(~has_new).alias("removed"),
        F.count_if(~has_old).alias("added"),
    )
