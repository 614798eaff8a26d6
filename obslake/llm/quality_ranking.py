"""A quality classifier trained on pairwise document preferences (Bradley and Terry, 1952).

A document's strength is linear in its features, and the probability of preferring one document to another is the
logistic function of their difference. Strengths only define a ranking, so the decision threshold is a quantile.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType

from obslake.llm.batches import Batches, slice_batches, map_batches
from obslake.llm.columns import to_valid_utf8
from obslake.llm.text_features import N_FEATURES, extract_features
from obslake.session import materialize

# Bins per unit of strength and the maximum absolute strength, which together bound the histogram size.
_GRID_STEPS, _GRID_REACH = 200, 100


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    keep_share: float | None = None,
    max_examples: int = 10_000,
) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), `predicted` (1 if score >= 0.5) and `strength` for each document row.

    `labels` has `doc_id` and `quality`, 1 for good and 0 for bad. The model is fitted on the text alone, using at
    most `max_examples` documents per label. By default, the threshold is the quantile of the labelled documents'
    strengths that matches the fraction labelled bad. If `keep_share` is set, it keeps that top fraction of the
    whole corpus instead. The score is the probability of being preferred to a document at the threshold.

    Null text is scored as empty. Identical texts get identical scores, so ties get the same prediction.
    Duplicate rows and null ids are scored normally. Null, conflicting and unmatched labels are ignored, and
    every score is 0.5 unless both classes remain. Other columns are ignored.
    """
    quality = F.col("quality").cast("int")
    valid_labels_df = materialize(
        labels.filter(F.isnotnull("doc_id") & quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(quality).alias("quality"), F.max(quality).alias("highest"))
        .filter(F.col("quality") == F.col("highest"))
        .select("doc_id", "quality")
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    weights = fit_preferences(
        build_preference_pairs(documents, valid_labels_df, max_examples)
    )
    scored_df = materialize(with_strength(documents.select("doc_id", "text"), weights))

    if not weights.any():
        threshold = 0.0
    elif keep_share is None:
        labelled_df = scored_df.join(valid_labels_df, "doc_id")
        threshold = compute_strength_quantile(
            labelled_df, 1 - labelled_df.agg(F.avg("quality")).first()[0]
        )
    else:
        threshold = compute_strength_quantile(scored_df, 1 - keep_share)
    score = 1 / (1 + F.exp(threshold - F.col("strength")))
    return scored_df.select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        "strength",
    )


def build_preference_pairs(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int,
    pairs_per_example: int = 4,
) -> DataFrame:
    """Pair the features of a `winner` (label 1) and a `loser` (label 0). `labels` must have one row per document.

    Samples at most `max_examples` documents per label by hashing their ids. Each appears in at least
    `pairs_per_example` pairs, and the minority class is oversampled as needed.
    """
    label_window = Window.partitionBy("quality").orderBy(F.xxhash64("doc_id"), "doc_id")
    positive_df, negative_df = (
        labels.filter(F.col("quality") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        for label in (1, 0)
    )
    sample_df = materialize(
        positive_df.union(negative_df).withColumn(
            "place", F.row_number().over(label_window) - 1
        )
    )
    class_counts = {0: 0, 1: 0} | dict(sample_df.groupBy("quality").count().collect())
    texts_df = documents.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    examples_df = materialize(
        with_features(texts_df)
        .groupBy("quality", "place")
        .agg(F.min("features").alias("features"))
    )

    # Assign each label's documents to pairs round-robin by `id`, shifting the losers by one each cycle.
    cycle_length = max(class_counts.values()) if all(class_counts.values()) else 0
    pair_id = F.col("id")
    pairs_df = documents.sparkSession.range(cycle_length * pairs_per_example).select(
        (pair_id % cycle_length % class_counts[1]).alias("winner_place"),
        (
            (pair_id % cycle_length + F.floor(pair_id / cycle_length)) % class_counts[0]
        ).alias("loser_place"),
    )
    for role, label in (("winner", 1), ("loser", 0)):
        role_df = (
            examples_df.filter(F.col("quality") == label)
            .select("place", "features")
            .toDF(f"{role}_place", role)
        )
        pairs_df = pairs_df.join(role_df, f"{role}_place")
    return pairs_df.select("winner", "loser")


def fit_preferences(pairs_df: DataFrame, l2_penalty: float = 1e-4) -> np.ndarray:
    """Fit weights that minimise the L2-regularised logistic loss of `winner - loser` over all pairs.

    Use `with_features` to build the input from labelled text pairs. Returns zero weights if there are no pairs.
    """
    difference = F.zip_with("winner", "loser", lambda winner, loser: winner - loser)
    differences_df = materialize(pairs_df.select(difference.alias("difference")))
    if differences_df.isEmpty():
        return np.zeros(N_FEATURES)
    # The estimator expects both classes, so flip about half the pairs. Without an intercept, the loss is unchanged.
    is_positive = F.hash("difference") % 2 == 0
    features = F.when(is_positive, F.col("difference")).otherwise(
        F.transform("difference", lambda value: -value)
    )
    training_df = differences_df.select(
        array_to_vector(features).alias("features"),
        is_positive.cast("double").alias("label"),
    )
    estimator = LogisticRegression(
        fitIntercept=False,
        standardization=False,
        regParam=l2_penalty,
        maxIter=50,
        tol=1e-4,
    )
    return estimator.fit(
        training_df.coalesce(pairs_df.sparkSession.sparkContext.defaultParallelism)
    ).coefficients.toArray()


def with_features(df: DataFrame) -> DataFrame:
    """Replace the `text` column with a `features` array."""

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * N_FEATURES, matrix.ravel()
        )

    return _map_features(df, "features", ArrayType(DoubleType()), to_list_array)


def with_strength(df: DataFrame, weights: np.ndarray) -> DataFrame:
    """Replace the `text` column with `strength`, the dot product of its features and `weights`."""
    return _map_features(
        df,
        "strength",
        DoubleType(),
        lambda matrix: pa.array((matrix * weights).sum(axis=1)),
    )


def compute_strength_quantile(scored_df: DataFrame, quantile: float) -> float:
    """Approximate a quantile of `strength` as closely as ties allow, using the midpoint between occupied bins."""
    bin_id = F.floor(
        F.least(F.greatest("strength", F.lit(-_GRID_REACH)), F.lit(_GRID_REACH))
        * _GRID_STEPS
    )
    bins, counts = np.array(sorted(scored_df.groupBy(bin_id).count().collect())).T
    cumulative_counts = np.append(0, np.cumsum(counts))
    thresholds = np.concatenate(
        [bins[:1], (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 1]
    )
    return float(
        thresholds[
            np.abs(cumulative_counts - quantile * cumulative_counts[-1]).argmin()
        ]
        / _GRID_STEPS
    )


def _map_features(
    df: DataFrame,
    output_col: str,
    data_type: DataType,
    convert: Callable[[np.ndarray], pa.Array],
) -> DataFrame:
    def add_output_column(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            matrix = np.array(
                [extract_features(text) for text in batch["text"].to_pylist()]
            )
            yield batch.append_column(output_col, convert(matrix)).drop_columns("text")

    schema = StructType(
        [*df.drop("text", output_col).schema, StructField(output_col, data_type)]
    )
    return map_batches(
        df.drop(output_col).withColumn("text", to_valid_utf8("text")),
        add_output_column,
        schema,
    )
