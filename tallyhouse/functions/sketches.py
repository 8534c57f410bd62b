"""Fixed-size sketches that are built per task and then merged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName

# 2**14 registers give a standard error of 0.8% in at most 16 kB.
DISTINCT_SKETCH_BITS = 14


def distinct_sketch(*cols: ColumnOrName, where: Column | None = None) -> Column:
    """Build a HyperLogLog sketch of distinct `cols` combinations for `hll_sketch_estimate`."""
    row_hash = F.xxhash64(*cols)
    filtered_hash = row_hash if where is None else F.when(where, row_hash)
    return F.hll_sketch_agg(filtered_hash, DISTINCT_SKETCH_BITS)
