"""Approximate nearest neighbour search by cosine similarity, using greedy search over an NN-descent graph.

Identical vectors are deduplicated into one graph node and one query. The graph is built and searched on quantised
vectors, and the candidates are then reranked by the exact cosine similarity of the original vectors. If the measured
recall is still too low at the maximum beam width, all queries fall back to exact search.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obslake.llm.batches import Batches, slice_batches, map_batches
from obslake.llm.graph_search import search_graph, init_beams
from obslake.llm.neighbour_lists import encode
from obslake.llm.nn_descent import build_graph
from obslake.llm.tables import MAX_BROADCAST_BYTES
from obslake.operators.latest import top_per_key
from obslake.operators.lookup import salted_lookup
from obslake.session import materialize, release

# Cosine similarities closer than this may differ only by floating-point rounding.
_ROUNDING_TOLERANCE = 1e-12
# Approximate number of (query, row) pairs scored per batch in an exact scan.
_PAIR_BATCH_SIZE = 2**19


class NeighbourSearchResult(NamedTuple):
    """The neighbours found, the recall measured on a sample of queries, and the largest beam width used."""

    rows: DataFrame
    recall: float
    beam: int


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    min_recall: float = 0.93,
    beam: int = 96,
    max_beam: int = 3072,
    recall_queries: int = 256,
) -> NeighbourSearchResult:
    """Find the approximate `k` nearest neighbours in `embeddings` for each query.

    Both inputs have `vec_id` and `embedding` columns. The result has `query_id`, a 1-based `rank`, `vec_id` and the
    exact cosine similarity as `score`.

    Every row is indexed and every query is searched. Recall is measured against brute-force search on at most
    `recall_queries` queries, and the beam width is doubled until recall reaches `min_recall`. If `max_beam` is not
    enough, the search falls back to brute force. Recall is then 1, at a cost of O(queries * rows).

    A query never matches its own id, and ties are broken by the smaller id. If there are fewer than `k` candidates,
    all are returned. Rows with a null id are dropped, as are vectors that are null, empty, all zeros or contain a
    null or non-finite component. Shorter vectors are zero-padded. Rows are deduplicated, and an id with several
    vectors is scored by its closest one. Other columns are ignored.
    """
    vectors = get_valid_vectors(embeddings)
    valid_queries = get_valid_vectors(queries)
    dimensions = (
        vectors.union(valid_queries).agg(F.max(F.size("vector"))).first()[0] or 1
    )
    with _shuffle_cleanup(embeddings.sparkSession):
        index = GraphIndex.build(vectors, dimensions, k)
        for beam_width, results in index.widening_searches(valid_queries, beam):
            neighbours = materialize(results)
            recall = index.recall(valid_queries, neighbours, recall_queries)
            if recall >= min_recall:
                return NeighbourSearchResult(neighbours, recall, beam_width)
            release(neighbours)
            if 2 * beam_width > max_beam:
                break
        return NeighbourSearchResult(index.exact_search(valid_queries), 1.0, beam_width)


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the rows with a non-null id and a finite, non-zero vector.

    The output columns are `vec_id`, `vector` in double precision, and `node`, a hash of the vector.
    """
    vector = F.col("embedding").cast("array<double>")
    # A null, infinite or NaN component propagates to the sum. Spark orders NaN above infinity.
    l1_norm = F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.abs(x))
    return embeddings.filter(
        F.isnotnull("vec_id") & (l1_norm > 0) & (l1_norm < float("inf"))
    ).select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        F.xxhash64(vector).alias("node"),
    )


@dataclass(frozen=True)
class GraphIndex:
    """A neighbour graph index over the output of `get_valid_vectors`, returning up to `k` neighbours per query."""

    members: DataFrame
    nodes: DataFrame
    graph: DataFrame
    dimensions: int
    k: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        dimensions: int,
        k: int,
        degree: int = 24,
        min_gain: float = 0.15,
        max_passes: int = 20,
    ) -> GraphIndex:
        """Build an index over all `vectors`. See `build_graph` for `degree`, `min_gain` and `max_passes`."""
        # Among identical vectors, only the k smallest ids can be returned. Keep one extra to allow for a self-match.
        id_rank = F.dense_rank().over(Window.partitionBy("node").orderBy("vec_id"))
        eligible = vectors.withColumn("place", id_rank).filter(F.col("place") <= k + 1)
        members = materialize(eligible.dropDuplicates(["node", "vec_id"]).drop("place"))
        nodes = _quantise_vectors(members, dimensions)
        return cls(
            members,
            nodes,
            build_graph(nodes, dimensions, degree, min_gain, max_passes),
            dimensions,
            k,
        )

    def search(self, queries: DataFrame, beam: int) -> DataFrame:
        """Return each query's ranked neighbours, using a greedy search that keeps `beam + k` nodes.

        `queries` must be the output of `get_valid_vectors`.
        """
        return next(self.widening_searches(queries, beam))[1]

    def widening_searches(
        self, queries: DataFrame, beam: int
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield (beam width, results), doubling `beam` each time. Each search resumes from the previous one."""
        unique_queries = materialize(
            queries.select("node", "vector").dropDuplicates(["node"])
        )
        beams = init_beams(
            self.nodes,
            _quantise_vectors(unique_queries, self.dimensions),
            self.dimensions,
        )
        while True:
            beams = search_graph(self.graph, beams, self.dimensions, beam + self.k)
            yield beam, self._answers(queries, beams.join(unique_queries, "node"))
            beam *= 2

    def _answers(self, queries: DataFrame, beams: DataFrame) -> DataFrame:
        candidates = beams.select(
            F.col("node").alias("query"),
            F.col("vector").alias("query_vector"),
            F.explode("near.id").alias("node"),
        )
        scored = (
            salted_lookup(candidates, self.members, ["node"], ["query"])
            .dropna(subset="vec_id")
            .select(
                F.col("query").alias("node"),
                "vec_id",
                _cosine_similarity("query_vector", "vector").alias("score"),
            )
        )
        query_nodes = queries.select(
            F.col("vec_id").alias("query_id"), "node"
        ).distinct()
        matches = salted_lookup(
            query_nodes,
            _rank_by_score(scored, "node", self.k + 1),
            ["node"],
            ["query_id"],
        )
        return _get_top_k_per_query(
            matches.filter(F.col("query_id") != F.col("vec_id")), self.k
        )

    def exact_search(self, queries: DataFrame) -> DataFrame:
        """Return the exact ranked neighbours of all `queries`, with one scan per broadcast-sized block of queries."""
        deduped = materialize(queries.dropDuplicates(["vec_id", "node"]))
        bytes_per_query = 8 * (self.dimensions + 2 * self.k)
        n_blocks = deduped.count() * bytes_per_query // MAX_BROADCAST_BYTES + 1
        block_id = F.pmod(F.xxhash64("vec_id", "node"), n_blocks)
        block_results = [
            materialize(self._scan(deduped.filter(block_id == i).toArrow()))
            for i in range(n_blocks)
        ]
        neighbours = materialize(
            _get_top_k_per_query(reduce(DataFrame.union, block_results), self.k)
        )
        release(deduped, *block_results)
        return neighbours

    def _scan(self, queries: pa.Table) -> DataFrame:
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = _to_matrix(queries["vector"], self.dimensions)
        dimensions, k = self.dimensions, self.k

        def scan_partition(batches: Batches) -> Batches:
            top_scores = np.full((len(query_ids), k), -np.inf)
            top_ids = np.zeros((len(query_ids), k), np.int64)
            unit_queries = _l2_normalise(query_vectors)
            for batch in slice_batches(batches, 2**20):
                ids = batch["vec_id"].to_numpy()
                vectors = _to_matrix(batch["vector"], dimensions)
                unit_candidates = _l2_normalise(vectors).T
                chunk_size = _PAIR_BATCH_SIZE // len(ids) + 1
                for start in range(0, len(query_ids), chunk_size):
                    chunk = slice(start, start + chunk_size)
                    scores = unit_queries[chunk] @ unit_candidates
                    scores[(ids == query_ids[chunk, None]) | ~np.isfinite(scores)] = (
                        -np.inf
                    )
                    to_rescore = np.flatnonzero(
                        scores.max(axis=1) > top_scores[chunk, -1] - _ROUNDING_TOLERANCE
                    )
                    rows = start + to_rescore
                    scores = _rescore_top_k(
                        scores[to_rescore], ids, query_vectors[rows], vectors, k
                    )
                    all_ids = np.hstack(
                        [top_ids[rows], np.broadcast_to(ids, scores.shape)]
                    )
                    top_scores[rows], top_ids[rows] = _select_top_k(
                        np.hstack([top_scores[rows], scores]), all_ids, k
                    )
            valid = np.nonzero(np.isfinite(top_scores))
            yield pa.record_batch(
                {
                    "query_id": query_ids[valid[0]],
                    "vec_id": top_ids[valid],
                    "score": top_scores[valid],
                }
            )

        return _get_top_k_per_query(
            map_batches(
                self.members, scan_partition, "query_id long, vec_id long, score double"
            ),
            k,
        )

    def recall(
        self, queries: DataFrame, neighbours: DataFrame, max_queries: int
    ) -> float:
        """Measure the recall of `neighbours` against one exact scan for a sample of `queries`."""
        unique_queries = queries.dropDuplicates(["vec_id", "node"])
        ground_truth = self._scan(
            unique_queries.orderBy(F.xxhash64("vec_id"), "node")
            .limit(max_queries)
            .toArrow()
        )
        thresholds = ground_truth.groupBy("query_id").agg(
            F.min("score").alias("bar"), F.count("*").alias("due")
        )
        hits = F.count_if(F.col("score") >= F.col("bar") - _ROUNDING_TOLERANCE).alias(
            "hits"
        )
        per_query = (
            thresholds.join(neighbours, "query_id", "left")
            .groupBy("query_id", "due")
            .agg(hits)
        )
        n_hits, n_expected = per_query.agg(
            F.sum(F.least("hits", "due")), F.sum("due")
        ).first()
        return n_hits / n_expected if n_expected else 1.0


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete a step's shuffle files once it is materialized, so they do not accumulate across passes."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def _quantise_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    def quantise(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "code": encode(_to_matrix(batch["vector"], dimensions)),
                }
            )

    unique_vectors = vectors.select("node", "vector").dropDuplicates(["node"])
    return materialize(map_batches(unique_vectors, quantise, "node long, code binary"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions))
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _select_top_k(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scores and ids of the top `k` distinct ids in each row.

    Ties are broken by the smaller id. Unfilled slots have a score of -inf.
    """
    remaining = scores.copy()
    top_scores = []
    top_ids = []
    for _ in range(k):
        top_scores.append(remaining.max(axis=1, keepdims=True))
        top_ids.append(
            np.where(remaining == top_scores[-1], ids, np.iinfo(np.int64).max).min(
                axis=1, keepdims=True
            )
        )
        remaining[ids == top_ids[-1]] = -np.inf
    return np.hstack(top_scores), np.hstack(top_ids)


def _rescore_top_k(
    approx_scores: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> np.ndarray:
    """Recompute cosine similarity for pairs that may be in their row's top `k`, and return -inf for the rest.

    Rounding in a matrix product depends on position, which would break ties arbitrarily. These scores use the same
    summation order as `_cosine_similarity`.
    """
    rows, columns = np.nonzero(
        approx_scores
        > _select_top_k(approx_scores, ids, k)[0][:, -1:] - _ROUNDING_TOLERANCE
    )
    sums = np.zeros((3, len(rows)))
    for dimension in range(vectors.shape[1]):
        x = queries[rows, dimension]
        y = vectors[columns, dimension]
        sums += x * y, x * x, y * y
    scores = np.full_like(approx_scores, -np.inf)
    scores[rows, columns] = sums[0] / (np.sqrt(sums[1]) * np.sqrt(sums[2]))
    return scores


def _cosine_similarity(first: str, second: str) -> Column:
    def dot(left: str, right: str) -> Column:
        products = F.zip_with(left, right, lambda a, b: F.coalesce(a * b, F.lit(0.0)))
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    return F.try_divide(
        dot(first, second), F.sqrt(dot(first, first)) * F.sqrt(dot(second, second))
    )


def _rank_by_score(scored: DataFrame, query_col: str, k: int) -> DataFrame:
    return top_per_key(
        scored, [query_col], [F.desc("score"), F.asc("vec_id")], k, "rank"
    )


def _get_top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    deduped = (
        scored.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    return _rank_by_score(deduped, "query_id", k).select(
        "query_id", "rank", "vec_id", "score"
    )
