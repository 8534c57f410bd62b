"""Inspect query plans for properties that affect scalability."""

from __future__ import annotations

import contextlib
import io
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class PlanSummary:
    """Counts of the expensive operators in a plan, and the columns that each scan reads."""

    shuffles: int
    nested_loops: int
    python_steps: int
    scanned_columns: tuple[frozenset[str], ...]
    text: str


def summarize_plan(df: DataFrame) -> PlanSummary:
    """Summarize the output of `df.explain("formatted")` without executing the query."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    plan_text = buffer.getvalue()
    operators = re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)
    scans = re.findall(r"^\(\d+\) Scan .*\nOutput(.*)", plan_text, re.MULTILINE)

    def count_operators(pattern: str) -> int:
        return sum(bool(re.search(pattern, name)) for name in operators)

    return PlanSummary(
        shuffles=operators.count("Exchange"),
        nested_loops=count_operators("CartesianProduct|NestedLoop"),
        python_steps=count_operators("Python|Pandas|Arrow"),
        scanned_columns=tuple(frozenset(re.findall(r"(\w+)#", scan)) for scan in scans),
        text=plan_text,
    )


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the input files of `df`."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def input_fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total input size of `df` is within Spark's broadcast join threshold."""
    return input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def estimate_max_partitions(scan: DataFrame) -> int:
    """Return a scan's planned partition count, or an upper bound on its file splits if unknown."""
    num_partitions = (
        scan._jdf.queryExecution().sparkPlan().outputPartitioning().numPartitions()
    )
    return num_partitions or input_bytes(scan) // max(
        scan.sparkSession._jconf.filesOpenCostInBytes(), 1
    )
