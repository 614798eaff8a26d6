"""Exact linking of 64-bit fingerprints within a small Hamming distance, using sharded BK-trees.

By the pigeonhole principle, two fingerprints within the radius match on at least one of `radius + 1` bit blocks.
Fingerprints are sharded by these blocks, so each is only looked up in the trees of its own shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslake.llm.batches import Batches, slice_batches, map_batches
from obslake.llm.bk_trees import BKForest
from obslake.operators.lookup import salted_lookup
from obslake.session import materialize

_PROBE_BATCH_SIZE = 1024
_MAX_BROADCAST_TREES = 1024


def link_fingerprints(
    fingerprints_df: DataFrame,
    radius: int,
    tree_size: int = 1024,
    max_broadcast_nodes: int = 500_000,
) -> DataFrame:
    """Return edges `a`, `b` with the same connected components as all distinct `fingerprint` pairs within `radius` bits.

    Executors build a tree of about `tree_size` nodes per shard. The largest trees, up to `max_broadcast_nodes` nodes
    in total at 24 bytes each, are broadcast to spread their searches across all tasks. The rest are searched in
    their own partitions. Neither setting affects connectivity, and a fingerprint that shares no block with another
    is not indexed.
    """
    if not 0 <= radius < 64:
        raise ValueError("The radius must be from 0 to 63 bits.")
    members_df = _assign_buckets(fingerprints_df, radius, tree_size)
    members_df = members_df.select(
        F.pmod("bucket", F.lit(members_df.count() // tree_size + 1)).alias("shard"),
        "fingerprint",
    )
    shards_df = members_df.groupBy("shard").agg(
        F.sort_array(F.collect_set("fingerprint")).alias("values")
    )
    trees_df = materialize(
        map_batches(
            shards_df, _build_trees, "shard long, values array<long>, edges array<long>"
        )
    )

    sizes_df = trees_df.select("shard", F.size("values").alias("nodes"))
    largest_trees = (
        sizes_df.orderBy(F.desc("nodes"), "shard").limit(_MAX_BROADCAST_TREES).collect()
    )
    cumulative_nodes = accumulate(tree["nodes"] for tree in largest_trees)
    is_broadcast = F.col("shard").isin(
        [
            tree["shard"]
            for tree, total in zip(largest_trees, cumulative_nodes)
            if total <= max_broadcast_nodes
        ]
    )
    trees_to_broadcast = trees_df.filter(is_broadcast).toArrow().sort_by("shard")
    broadcast_forest = fingerprints_df.sparkSession.sparkContext.broadcast(
        (trees_to_broadcast["shard"].to_numpy(), _load_forest(trees_to_broadcast))
    )

    def search_broadcast_trees(batches: Batches) -> Batches:
        shard_ids, forest = broadcast_forest.value
        for batch in batches:
            queries = batch["fingerprint"].to_numpy().view(np.uint64)
            yield from _find_edges(
                forest,
                radius,
                queries,
                np.searchsorted(shard_ids, batch["shard"].to_numpy()),
            )

    def search_local_trees(batches: Batches) -> Batches:
        for forest in map(_load_forest, slice_batches(batches)):
            yield from _find_edges(
                forest,
                radius,
                forest.values,
                np.repeat(np.arange(len(forest.sizes)), forest.sizes),
            )

    broadcast_edges_df = map_batches(
        members_df.filter(is_broadcast), search_broadcast_trees, "a long, b long"
    )
    return materialize(
        broadcast_edges_df.union(
            map_batches(
                trees_df.filter(~is_broadcast), search_local_trees, "a long, b long"
            )
        )
    )


def _assign_buckets(
    fingerprints_df: DataFrame, radius: int, max_size: int
) -> DataFrame:
    """Return (`bucket`, `fingerprint`) rows such that every pair within the radius shares a bucket.

    A bucket holds the fingerprints that match on the `fixed` bitmask. Buckets larger than `max_size` are split again
    on blocks of the remaining bits, so by the pigeonhole principle large near-duplicate groups lose no links.
    """
    oversized_df, masks, bucket_dfs = (
        fingerprints_df.select("fingerprint", F.lit(0).cast("long").alias("fixed")),
        [0],
        [],
    )
    while masks:
        refined_masks = F.create_map(
            *chain.from_iterable(
                (F.lit(mask), F.lit(_refine_masks(mask, radius))) for mask in masks
            )
        )
        members_df = oversized_df.select(
            "fingerprint", F.explode(refined_masks[F.col("fixed")]).alias("fixed")
        ).withColumn(
            "bucket",
            F.xxhash64("fixed", F.col("fingerprint").bitwiseAND(F.col("fixed"))),
        )
        sizes_df = (
            members_df.groupBy("bucket")
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > 1)
        )
        members_df = materialize(
            salted_lookup(members_df, sizes_df, ["bucket"], ["fingerprint"]).filter(
                F.isnotnull("size")
            )
        )
        is_oversized = (F.col("size") > max_size) & (F.bit_count("fixed") < 64 - radius)
        bucket_dfs.append(
            members_df.filter(~is_oversized).select("bucket", "fingerprint")
        )
        oversized_df = members_df.filter(is_oversized)
        masks = [
            row["fixed"] for row in oversized_df.select("fixed").distinct().collect()
        ]
    return reduce(lambda acc, df: acc.union(df), bucket_dfs)


def _refine_masks(fixed_mask: int, radius: int) -> np.ndarray:
    """Split the bits outside `fixed_mask` into `radius + 1` blocks and return each block ORed with `fixed_mask`."""
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    block_masks = [
        sum(1 << bit for bit in free_bits[block :: radius + 1])
        for block in range(radius + 1)
    ]
    return np.array(block_masks, np.uint64).view(np.int64) | fixed_mask


def _build_trees(shards: Batches) -> Batches:
    for batch in slice_batches(shards):
        forest = BKForest.build(
            _flatten_to_uint64(batch["values"]),
            pc.list_value_length(batch["values"]).to_numpy(),
        )
        offsets = np.append(0, np.cumsum(forest.sizes))
        values = pa.ListArray.from_arrays(offsets, forest.values.view(np.int64))
        edges = pa.ListArray.from_arrays(offsets, forest.edges.view(np.int64))
        yield pa.record_batch(
            {"shard": batch["shard"], "values": values, "edges": edges}
        )


def _load_forest(trees: pa.RecordBatch | pa.Table) -> BKForest:
    return BKForest(
        _flatten_to_uint64(trees["values"]),
        _flatten_to_uint64(trees["edges"]),
        pc.list_value_length(trees["values"]).to_numpy(),
    )


def _flatten_to_uint64(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().view(np.uint64)


def _find_edges(
    forest: BKForest, radius: int, queries: np.ndarray, trees: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each query chunk's matches, reduced by union-find to one edge from each fingerprint to its component's minimum."""
    for start in range(0, len(queries), _PROBE_BATCH_SIZE):
        chunk = slice(start, start + _PROBE_BATCH_SIZE)
        nodes, pairs = np.unique(
            np.stack(forest.within(radius, queries[chunk], trees[chunk])),
            return_inverse=True,
        )
        roots = np.arange(len(nodes))
        while (pairs := roots[pairs[:, roots[pairs[0]] != roots[pairs[1]]]]).size:
            np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {
                "a": nodes[non_roots].view(np.int64),
                "b": nodes[roots[non_roots]].view(np.int64),
            }
        )
