"""Find connected components of verified links in hash buckets without materialising all pairs.

Buckets are split into blocks of bounded load. Each task compares a block in memory and emits only
a spanning forest. This already connects most of a large bucket of near-duplicates, so a second
pass compares only the unlinked members (those outside the bucket's largest component) against the
whole bucket, in tiles. The result is equivalent to verifying every colliding pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.staging import apply_bloom_filter, store
from tallyhouse.llm.tokens import chunk_bounds, sizes_to_offsets
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.parallelism import shuffle_width
from tallyhouse.plans.scratch import release

LINKS_PER_TASK = 1_000_000

_LINK_SCHEMA = "node bigint, root bigint"

# Takes payloads and returns a function that maps a (start, end) range to its adjacency matrix.
Verifier = Callable[[pa.Array], Callable[[int, int], np.ndarray]]


@dataclass(frozen=True)
class LinkComparator:
    """Configuration for verifying whether two nodes are linked.

    `payloads` maps a DataFrame of distinct `node`s to one with `node` and `payload`. If omitted,
    the node id is the payload. `block_load` is the target total `load` per block.
    """

    verifier: Verifier
    block_load: int
    payloads: Callable[[DataFrame], DataFrame] | None = None


def find_collision_components(
    entries: DataFrame, comparator: LinkComparator
) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Root nodes are omitted.

    `entries` has `bucket`, `node`, `load` and two flags: nodes flagged `probes` are compared with
    nodes flagged `indexed` in the same bucket. `entries` is read more than once.
    """
    buckets = store(
        entries.groupBy("bucket")
        .agg(
            _block_count(F.sum("load"), comparator).alias("blocks"),
            (F.bool_or("probes") & F.bool_or("indexed") & (F.count("*") > 1)).alias(
                "collides"
            ),
        )
        .where("collides")
        .drop("collides"),
        "buckets",
    )
    colliding = store(apply_bloom_filter(entries, buckets, "bucket"), "colliding")
    members = lookup_join(colliding, buckets, ["bucket"])
    scratch_tables = [buckets, colliding]
    payloads = None
    if comparator.payloads:
        payloads = store(
            comparator.payloads(colliding.select("node").distinct()), "payloads"
        )
        scratch_tables.append(payloads)

    blocks = members.withColumns(
        {"tile": _assign_block("blocks"), "label": F.col("node")}
    )
    roots = find_connected_components(
        _verify_candidate_links(blocks, payloads, comparator)
    )
    split_buckets = buckets.where(F.col("blocks") > 1)
    if not split_buckets.isEmpty():
        labelled = with_root(
            lookup_join(colliding, split_buckets, ["bucket"]), roots, "node", "label"
        )
        labelled = store(labelled, "divided")
        remaining_links = _verify_candidate_links(
            _build_unlinked_tiles(labelled, comparator), payloads, comparator
        )
        scratch_tables += [labelled, roots]
        roots = find_connected_components(roots.unionByName(remaining_links))
    release(*scratch_tables)
    return roots


def find_connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return connected components as `node` and `root`, given an edge list of two bigint columns.

    Each task first contracts bounded batches of links locally, which eliminates most iterations
    of the distributed star contraction.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(
                np.column_stack([endpoints.to_numpy() for endpoints in batch.columns])
            )
            if sum(map(len, buffer)) >= links_per_task:
                yield _to_record_batch(contract_to_stars(np.concatenate(buffer)))
                buffer = []
        if buffer:
            yield _to_record_batch(contract_to_stars(np.concatenate(buffer)))

    stored_links = store(links, "links")
    n_tasks = max(1, math.ceil(stored_links.count() / links_per_task))
    roots = connected_components(
        stored_links.coalesce(n_tasks).mapInArrow(contract_partition, _LINK_SCHEMA)
    )
    release(stored_links)
    return roots


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component root of `node_col` as `output_col`, defaulting to the node itself."""
    root_lookup = roots.select(
        F.col("node").alias(node_col), F.col("root").alias("_root")
    )
    joined = lookup_join(df, root_lookup, [node_col], "left")
    return joined.withColumn(output_col, F.coalesce("_root", node_col)).drop("_root")


def contract_to_stars(links: np.ndarray) -> np.ndarray:
    """Convert an edge list to (node, root) rows, where root is the component's smallest node."""
    nodes, endpoints = np.unique(links.ravel(), return_inverse=True)
    parent = _find_component_roots(len(nodes), endpoints[0::2], endpoints[1::2])
    return np.column_stack([nodes, nodes[parent]])[nodes != nodes[parent]]


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Find each node's root by union-find with path compression, keeping the smaller root."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent


def _to_record_batch(links: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"node": links[:, 0], "root": links[:, 1]})


def _block_count(load: Column, comparator: LinkComparator) -> Column:
    return F.ceil(load / comparator.block_load)


def _assign_block(count_col: str) -> Column:
    """Hash each node to a block, salted by bucket so that blocks of different buckets overlap."""
    return F.pmod(F.xxhash64("bucket", "node"), F.col(count_col))


def _build_unlinked_tiles(members: DataFrame, comparator: LinkComparator) -> DataFrame:
    """Build tiles that pair each block of unlinked members with each block of the whole bucket."""
    component_loads = members.groupBy("bucket", "label").agg(
        F.sum("load").alias("load")
    )
    bucket_stats = component_loads.groupBy("bucket").agg(
        F.max(F.struct("load", "label"))["label"].alias("main"),
        _block_count(F.sum("load") - F.max("load"), comparator).alias("stray_blocks"),
    )
    candidates = lookup_join(
        members, bucket_stats.where(F.col("stray_blocks") > 0), ["bucket"]
    )

    def assign_tiles(
        df: DataFrame, unlinked_block: Column, block: Column, is_probe: bool
    ) -> DataFrame:
        with_coords = df.select("*", unlinked_block.alias("row"), block.alias("column"))
        tile = (F.col("row") * F.col("blocks") + F.col("column")).alias("tile")
        side_flags = F.lit(is_probe).alias("probes"), F.lit(not is_probe).alias(
            "indexed"
        )
        return with_coords.select("bucket", tile, "node", "label", "load", *side_flags)

    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    unlinked = candidates.where(F.col("label") != F.col("main"))
    return assign_tiles(
        unlinked, _assign_block("stray_blocks"), explode_blocks("blocks"), True
    ).union(
        assign_tiles(
            candidates, explode_blocks("stray_blocks"), _assign_block("blocks"), False
        )
    )


def _verify_candidate_links(
    tile_members: DataFrame, payloads: DataFrame | None, comparator: LinkComparator
) -> DataFrame:
    """Compare members within each tile and return links between the labels of verified pairs."""
    verifier = comparator.verifier
    block_load = comparator.block_load

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_bounds(batch["load"].to_numpy(), block_load):
                yield _to_record_batch(
                    _find_links_in_tiles(batch["members"][start:end], verifier)
                )

    if payloads is None:
        with_payload = tile_members.withColumn("payload", F.col("node"))
    else:
        with_payload = tile_members.join(payloads, "node")
    # Use a fixed partition count because AQE sizes tasks by bytes, not by the number of pairs.
    tiles = with_payload.repartition(
        shuffle_width(tile_members.sparkSession), "bucket", "tile"
    )
    grouped = tiles.groupBy("bucket", "tile").agg(
        F.collect_list(F.struct("label", "probes", "indexed", "payload")).alias(
            "members"
        ),
        F.sum("load").alias("load"),
    )
    return grouped.select("members", "load").mapInArrow(verify_partition, _LINK_SCHEMA)


def _find_links_in_tiles(tiles: pa.ListArray, verifier: Verifier) -> np.ndarray:
    members = tiles.flatten()
    labels, is_probe, is_indexed = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("label", "probes", "indexed")
    )
    compute_adjacency = verifier(members.field("payload"))
    offsets = sizes_to_offsets(tiles.value_lengths().to_numpy()).tolist()
    pairs = [np.empty((0, 2), np.int64)]
    for start, end in zip(offsets, offsets[1:]):
        adjacency = compute_adjacency(start, end)
        if np.count_nonzero(adjacency) > end - start:
            candidate_mask = is_probe[start:end, None] & is_indexed[start:end]
            pairs.append(np.argwhere(adjacency & candidate_mask) + start)
    parent = _find_component_roots(len(members), *np.concatenate(pairs).T)
    return contract_to_stars(np.column_stack([labels, labels[parent]]))
