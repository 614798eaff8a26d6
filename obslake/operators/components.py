"""Compute the connected components of a graph represented as a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslake.operators.lookup import skew_aware_lookup
from obslake.session import materialize, release


def with_component(
    rows: DataFrame, node: str, edges: DataFrame, chunk_edges: int = 500_000
) -> DataFrame:
    """Add a `component` label that two rows share if and only if a path in `edges` connects their `node` values.

    `edges` has the columns `a` and `b`. Uses randomised contraction (Bögeholz, Brand and Todor, 2020):
    each node is merged into the lowest-hash node it is known to be connected to. Each iteration removes
    at least a constant fraction of the nodes, so even a long path needs only O(log n) iterations. Far
    fewer are needed if neighbours sort close together, because tasks contract entire paths within each
    chunk of `chunk_edges` consecutive edges. A node's adjacency list is never collected in one place.
    """
    merge_dfs: list[DataFrame] = []
    edges = materialize(_deduplicate_and_sort_edges(edges))
    while not edges.isEmpty():
        merge_dfs.append(
            materialize(
                _find_node_merges(edges, seed=len(merge_dfs), chunk_edges=chunk_edges)
            )
        )
        # Salt with the edge hash so a high-degree node's edges stay distributed once its neighbours share a label.
        hashed_df = edges.withColumn("edge", F.xxhash64("a", "b"))
        contracted_df = _relabel(
            _relabel(hashed_df, "a", merge_dfs[-1]), "b", merge_dfs[-1]
        )
        edges = materialize(_deduplicate_and_sort_edges(contracted_df), replacing=edges)
    release(edges)

    labelled_df = rows.withColumn("component", F.col(node))
    if not merge_dfs:
        return labelled_df
    # Compose the mappings in reverse, starting from the last and smallest, so `rows` is joined only once.
    mapping_df = merge_dfs.pop()
    for previous_df in reversed(merge_dfs):
        mapping_df = _relabel(previous_df, "into", mapping_df)
    return _relabel(labelled_df, "component", mapping_df)


def _deduplicate_and_sort_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, drop self-loops and sort by both endpoints.

    Sorting by both endpoints splits a high-degree node's edges across partitions.
    """
    undirected_df = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return undirected_df.where(F.col("a") != F.col("b")).distinct().sort("a", "b")


def _find_node_merges(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    """Map each node (`merged`) to the lowest-hash node (`into`) it is connected to within any chunk."""

    def link_nodes_to_roots(chunk: pa.Table) -> list[pa.RecordBatch]:
        endpoints = pa.chunked_array(chunk["a"].chunks + chunk["b"].chunks)
        endpoints_pdf = pa.table({"end": endpoints}).flatten().flatten().to_pandas()
        ranks = endpoints_pdf.groupby(list(endpoints_pdf)).ngroup().to_numpy()
        nodes = endpoints.take(np.unique(ranks, return_index=True)[1])
        (a, b), root = np.split(ranks, 2), np.arange(len(nodes))
        while (roots_differ := root[a] != root[b]).any():
            a = root[a[roots_differ]]
            b = root[b[roots_differ]]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
        return pa.table({"a": nodes, "b": nodes.take(root)}).to_batches(
            max_chunksize=10_000
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_edges):
                buffer.append(batch.slice(start, chunk_edges))
                if sum(map(len, buffer)) >= chunk_edges:
                    yield from link_nodes_to_roots(pa.Table.from_batches(buffer))
                    buffer = []
        if buffer:
            yield from link_nodes_to_roots(pa.Table.from_batches(buffer))

    hashed_df = edges.select(
        F.struct(
            F.xxhash64(F.lit(seed), "a").alias("hash"), F.col("a").alias("node")
        ).alias("a"),
        F.struct(
            F.xxhash64(F.lit(seed), "b").alias("hash"), F.col("b").alias("node")
        ).alias("b"),
    )
    candidates_df = hashed_df.mapInArrow(contract_partition, hashed_df.schema)
    return candidates_df.groupBy(F.col("a.node").alias("merged")).agg(
        F.min("b")["node"].alias("into")
    )


def _relabel(rows: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    labels_df = mapping_df.select(
        F.col("merged").alias(column), F.col("into").alias("_label")
    )
    joined_df = skew_aware_lookup(rows, labels_df, column, spread_by=rows.columns)
    return joined_df.withColumn(column, F.coalesce("_label", column)).select(
        *rows.columns
    )
