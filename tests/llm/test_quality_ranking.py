"""Tests for the pairwise preference model: convergence, held-out accuracy and label leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from obslake.llm.quality_ranking import (
    classify_quality,
    fit_preferences,
    build_preference_pairs,
    compute_strength_quantile,
)
from obslake.llm.queries import quality_scores
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import make_df

LABELS_SCHEMA = "doc_id bigint, quality int"
# Every fourth text is uppercased and labelled as low quality.
TEXTS = [
    (n, generate_text(n) if n % 4 else generate_text(n).upper())
    for n in range(100, 180)
]
LABEL_ROWS = [(n, int(n % 4 > 0)) for n in range(100, 140)]


def test_fit_recovers_true_weights_from_simulated_preferences(spark):
    rng = np.random.default_rng(12)
    true_weights = np.array([1.5, -0.7, 0.0])
    features_a, features_b = rng.normal(size=(2, 5000, 3))
    wins = rng.random(5000) < 1 / (1 + np.exp((features_b - features_a) @ true_weights))
    pairs = [
        (a, b) if won else (b, a)
        for a, b, won in zip(features_a.tolist(), features_b.tolist(), wins)
    ]
    weights = fit_preferences(
        spark.createDataFrame(pairs, "winner array<double>, loser array<double>")
    )
    assert weights == pytest.approx(true_weights, abs=0.1)


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, medium_data, tmp_path
):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    scores_df = quality_scores(spark, medium_data)
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    recall_by_class = (
        held_out_df.groupBy("quality")
        .agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
        .collect()
    )
    assert len(recall_by_class) == 2 and all(
        recall >= 0.9 for _, recall in recall_by_class
    )

    flipped_label = (
        F.when(F.col("held_out"), 1 - F.col("quality"))
        .otherwise(F.col("quality"))
        .alias("quality")
    )
    labels_df.join(scores_df, "doc_id").select("doc_id", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    texts_df = spark.read.parquet(f"{medium_data}/documents.parquet").select(
        "doc_id", "text"
    )
    texts_df.write.parquet(f"{tmp_path}/documents.parquet")
    rescored_df = quality_scores(spark, str(tmp_path))
    before, after = (
        dict(df.select("doc_id", "score").collect()) for df in (scores_df, rescored_df)
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_scores_edge_case_rows_and_ignores_invalid_labels(spark):
    invalid_labels = [
        (None, 0),
        (1, None),
        (4, 0),
        (4, 1),
        (5, 7),
        (999, 0),
        LABEL_ROWS[0],
    ]
    docs_df = with_conflicting_columns(documents(spark, TEXTS + EDGE_CASE_ROWS))
    labels_df = make_df(spark, LABELS_SCHEMA, LABEL_ROWS + invalid_labels)
    scored_rows = classify_quality(
        docs_df, with_conflicting_columns(labels_df)
    ).collect()
    assert len(scored_rows) == len(TEXTS + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in scored_rows)
    by_id = {row.doc_id: row for row in scored_rows}
    assert [by_id[n].predicted for n, _ in TEXTS] == [int(n % 4 > 0) for n, _ in TEXTS]
    assert (
        by_id[1].score == by_id[2].score == by_id[3].score
        and by_id[10].score == by_id[11].score
    )


def test_keep_share_selects_fraction_of_whole_corpus(spark):
    scored_df = classify_quality(
        documents(spark, TEXTS),
        make_df(spark, LABELS_SCHEMA, LABEL_ROWS),
        keep_share=0.25,
    )
    assert scored_df.filter("predicted = 1").count() == pytest.approx(20, abs=3)


def test_max_examples_limits_sample_size_and_pair_count(spark):
    pairs = build_preference_pairs(
        documents(spark, TEXTS),
        make_df(spark, LABELS_SCHEMA, LABEL_ROWS),
        max_examples=12,
    ).collect()
    assert len(pairs) == 48
    assert [
        len({tuple(pair[role]) for pair in pairs}) for role in ("winner", "loser")
    ] == [12, 10]


@pytest.mark.parametrize(
    ("share", "expected"), [(0, -100), (0.2, -49.5), (0.7, 2), (1, 3)]
)
def test_quantile_falls_between_adjacent_values_without_splitting_ties(
    spark, share, expected
):
    scored_df = make_df(spark, "strength double", zip([-1e9, 1.0, 1.0, 1.0, 3.0]))
    assert compute_strength_quantile(scored_df, share) == pytest.approx(
        expected, abs=0.01
    )


def test_scores_default_to_half_when_a_label_class_is_missing(spark):
    scored_df = classify_quality(
        documents(spark, TEXTS[:2]), make_df(spark, LABELS_SCHEMA, [(101, 1)])
    )
    assert to_sorted_rows(scored_df.select("score", "predicted")) == [(0.5, 1)] * 2
    assert (
        classify_quality(
            documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
        ).collect()
        == []
    )
