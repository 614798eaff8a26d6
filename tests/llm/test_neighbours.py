"""Tests that compare graph-based approximate nearest-neighbour search with brute-force search."""

import math
from itertools import islice, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from obslake.llm import graph_search, neighbours
from obslake.llm.neighbours import GraphIndex, nearest_neighbours, get_valid_vectors
from obslake.llm.queries import nearest_vectors
from tests.compare import to_sorted_rows
from tests.llm.corpus import with_conflicting_columns


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")


def compute_exact_recall(result_df, vectors, query_ids):
    """Return recall@5 against brute force, asserting that every query has five ranked neighbours with exact scores."""
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    rows = result_df.orderBy("rank").collect()
    hits = 0
    for query_id in query_ids:
        matches, scores = [row for row in rows if row.query_id == query_id], (
            unit_vectors * unit_vectors[query_id]
        ).sum(axis=1)
        scores[query_id] = -np.inf
        assert [row.rank for row in matches] == [1, 2, 3, 4, 5] and matches == sorted(
            matches, key=lambda r: (-r.score, r.vec_id)
        )
        assert [row.score for row in matches] == pytest.approx(
            scores[[row.vec_id for row in matches]], abs=1e-14
        )
        hits += len(
            {row.vec_id for row in matches}
            & set(np.argsort(-scores, kind="stable")[:5])
        )
    return hits / (5 * len(query_ids))


@pytest.fixture(scope="module")
def skewed(spark):
    """Build and index a skewed dataset: random vectors, a tight cluster, and one third identical vectors."""
    rng = np.random.default_rng(13)
    cluster = rng.normal(size=24) + 0.1 * rng.normal(size=(500, 24))
    vectors = rng.permutation(
        np.vstack([rng.normal(size=(2500, 24)), cluster, np.ones((1500, 24))])
    )
    valid_df = get_valid_vectors(make_embeddings_df(spark, enumerate(vectors.tolist())))
    return (
        vectors.astype(np.float32),
        valid_df,
        GraphIndex.build(valid_df, 24, 5, degree=12),
    )


def test_nn_descent_finds_most_true_neighbours_and_deduplicates_vectors(skewed):
    vectors, valid_df, index = skewed
    vec_id_by_node = dict(valid_df.groupBy("node").min("vec_id").collect())
    graph = {
        vec_id_by_node[row.node]: {vec_id_by_node[node] for node in row.neighbours}
        for row in index.graph.collect()
    }
    assert (
        len(graph) == 3001
        and max(map(len, graph.values())) <= 28
        and index.members.count() == 3006
    )
    ids = np.array(list(graph))
    unit_vectors = vectors[ids] / np.linalg.norm(vectors[ids], axis=1, keepdims=True)
    nearest_ids = ids[np.argsort(-unit_vectors @ unit_vectors.T)[:, 1:6]]
    assert (
        np.mean(
            [
                len(graph[vec_id] & set(true_ids)) / 5
                for vec_id, true_ids in zip(ids, nearest_ids)
            ]
        )
        > 0.8
    )


def test_recall_is_high_and_measured_correctly_above_broadcast_limit(
    skewed, monkeypatch
):
    monkeypatch.setattr(graph_search, "MAX_BROADCAST_BYTES", 50_000)
    vectors, valid_df, index = skewed
    queries_df = valid_df.filter(F.col("vec_id") % 50 == 0)
    result_df = index.search(queries_df, beam=32).cache()
    recall = compute_exact_recall(result_df, vectors, range(0, len(vectors), 50))
    assert recall >= 0.95 and index.recall(
        queries_df, result_df, 1000
    ) == pytest.approx(recall)
    assert index.recall(
        queries_df, result_df.filter("rank > 1"), 1000
    ) == pytest.approx(recall - 0.2)


def test_supports_queries_not_in_index(spark, skewed):
    *_, index = skewed
    vectors = np.random.default_rng(14).normal(size=(40, 24))
    queries_df = get_valid_vectors(
        make_embeddings_df(spark, enumerate(vectors.tolist(), -40))
    )
    assert index.recall(queries_df, index.search(queries_df, beam=48), 1000) >= 0.9


def test_resuming_search_with_wider_beam_improves_recall(spark, skewed):
    *_, index = skewed
    vectors = np.random.default_rng(15).normal(size=(40, 24))
    queries_df = get_valid_vectors(
        make_embeddings_df(spark, enumerate(vectors.tolist(), -40))
    )
    searches = islice(index.widening_searches(queries_df, 8), 2)
    recalls = {
        beam: index.recall(queries_df, result_df, 1000) for beam, result_df in searches
    }
    assert recalls[8] < recalls[16] and recalls[16] >= 0.9


def test_falls_back_to_exact_search_when_recall_is_low_at_max_beam(spark):
    vectors = np.random.default_rng(16).normal(size=(3000, 64)).astype(np.float32)
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result = nearest_neighbours(
        df.filter("vec_id >= 60"),
        df.filter("vec_id < 60"),
        beam=1,
        max_beam=1,
        recall_queries=16,
    )
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    nearest_ids = (
        60
        + np.argsort(-np.einsum("ik,jk->ij", unit_vectors[:60], unit_vectors[60:]))[
            :, :5
        ]
    )
    expected = {
        (query_id, position + 1, vec_id)
        for (query_id, position), vec_id in np.ndenumerate(nearest_ids)
    }
    assert result.recall == 1 and to_sorted_rows(result.rows.drop("score")) == sorted(
        expected
    )


def test_blockwise_exact_search_breaks_ties_and_deduplicates_ids(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_BROADCAST_BYTES", 8_000)
    rng = np.random.default_rng(17)
    rows = list(
        zip(
            rng.integers(60, size=200).tolist(),
            rng.integers(1, 5, (200, 3)).astype(float).tolist(),
        )
    )
    rows += [(7, [1.0, 1.0, 1 + step / 64]) for step in range(10)] + [(70, [-1.0])]

    def dot(left, right):
        return sum(a * b for a, b in zip(left, right))

    scores = {query_id: {} for query_id, _ in rows}
    for (query_id, a), (vec_id, b) in product(rows, rows):
        if query_id != vec_id:
            cosine = dot(a, b) / (math.sqrt(dot(a, a)) * math.sqrt(dot(b, b)))
            scores[query_id][vec_id] = max(
                cosine, scores[query_id].get(vec_id, -math.inf)
            )
    expected = [
        (query_id, rank, *pair)
        for query_id, query_scores in sorted(scores.items())
        for rank, pair in enumerate(
            sorted(query_scores.items(), key=lambda pair: (-pair[1], pair[0]))[:5], 1
        )
    ]
    valid_df = get_valid_vectors(make_embeddings_df(spark, rows))
    assert (
        sorted(
            map(
                tuple, GraphIndex.build(valid_df, 3, 5).exact_search(valid_df).collect()
            )
        )
        == expected
    )


def test_sample_embeddings_meet_recall_target(spark, small_data):
    rows = (
        spark.read.parquet(f"{small_data}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row.embedding for row in rows])
    assert (
        compute_exact_recall(
            nearest_vectors(spark, small_data), vectors, range(0, len(rows), 50)
        )
        >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [1e-30]),
        (4, [0.0, 1.0]),
        (4, [-1.0, 0.0]),
    ]
    df = with_conflicting_columns(
        make_embeddings_df(
            spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
        )
    )
    result = nearest_neighbours(
        df, df.filter("vec_id = 0 or vec_id >= 10 or vec_id is null")
    )
    assert (
        to_sorted_rows(result.rows) == [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 4, 0.0)]
        and result.recall == 1
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    assert (
        nearest_neighbours(
            make_embeddings_df(spark, rows), make_embeddings_df(spark, rows)
        ).rows.collect()
        == []
    )
