"""Sigma clipping: iteratively remove outliers from each group until none remain."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.session import materialize

# Retain values that lie exactly on the threshold despite floating-point rounding error.
_TOLERANCE_FACTOR = 1 + 1e-12


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    sigmas: float = 3.0,
    max_packed: int = 20_000,
) -> DataFrame:
    """Return `n_values` per key, plus `n_kept`, `kept_mean`, `kept_stddev`, `kept_min` and `kept_max` after clipping.

    Each iteration drops values more than `sigmas` sample standard deviations from the mean of the remaining values.
    Rows are first aggregated to counts per distinct value. A group with at most `max_packed` distinct
    values is packed into an array and clipped within a single row. Higher-cardinality groups stay
    distributed and run one iteration per pass until they converge.
    """
    keys = list(keys)
    threshold = sigmas * _TOLERANCE_FACTOR
    bins_df = materialize(
        df.groupBy(*keys, F.col(value_column).alias("value")).agg(
            F.count("*").alias("n")
        )
    )
    large_groups_df = materialize(
        bins_df.groupBy(*keys)
        .agg(F.count("*").alias("n_bins"), F.sum("n").alias("n_values"))
        .filter(F.col("n_bins") > max_packed)
        .drop("n_bins")
    )
    if large_groups_df.isEmpty():
        return _clip_packed(bins_df, keys, threshold)
    large_stats_df = large_groups_df.join(
        _clip_iteratively(
            bins_df.join(large_groups_df, keys, "left_semi"), keys, threshold
        ),
        keys,
    )
    return _clip_packed(
        bins_df.join(large_groups_df, keys, "left_anti"), keys, threshold
    ).unionByName(large_stats_df)


def _is_inlier(value: Column, summary: Column, threshold: float) -> Column:
    return F.abs(value - summary["kept_mean"]) <= threshold * F.zeroifnull(
        summary["kept_stddev"]
    )


def _has_converged(summary: Column, threshold: float) -> Column:
    minimum = summary["kept_min"]
    maximum = summary["kept_max"]
    return (minimum == maximum) | (
        _is_inlier(minimum, summary, threshold)
        & _is_inlier(maximum, summary, threshold)
    )


def _build_summary(
    n: Column, mean: Column, sum_of_squares: Column, minimum: Column, maximum: Column
) -> Column:
    variance = F.try_divide(
        F.when(minimum < maximum, sum_of_squares).otherwise(0.0), n - 1
    )
    return F.struct(
        n.alias("n_kept"),
        mean.alias("kept_mean"),
        F.sqrt(variance).alias("kept_stddev"),
        minimum.alias("kept_min"),
        maximum.alias("kept_max"),
    )


def _is_retained(value: Column, summary: Column, threshold: float) -> Column:
    """Check whether the next iteration retains `value`.

    Retained values always form a contiguous range, so the summary is enough to decide.
    """
    return value.between(summary["kept_min"], summary["kept_max"]) & _is_inlier(
        value, summary, threshold
    )


def _summarise_packed(bins: Column) -> Column:
    """Compute summary statistics for an array of (value, n) bins using Welford's algorithm."""
    initial = F.expr(
        "named_struct('n', 0L, 'mean', 0D, 'squares', 0D, 'least', double(null), 'greatest', double(null))"
    )

    def merge_bin(acc: Column, item: Column) -> Column:
        delta = item["value"] - acc["mean"]
        weight = item["n"] / (acc["n"] + item["n"])
        return F.struct(
            (acc["n"] + item["n"]).alias("n"),
            (acc["mean"] + delta * weight).alias("mean"),
            (acc["squares"] + acc["n"] * weight * delta * delta).alias("squares"),
            F.least(acc["least"], item["value"]).alias("least"),
            F.greatest(acc["greatest"], item["value"]).alias("greatest"),
        )

    def finish(acc: Column) -> Column:
        return _build_summary(
            *(acc[name] for name in ("n", "mean", "squares", "least", "greatest"))
        )

    return F.aggregate(bins, initial, merge_bin, finish)


def _clip_packed(bins_df: DataFrame, keys: list[str], threshold: float) -> DataFrame:
    packed_bins = F.col("packed")

    def clip_once(summary: Column, _item: Column) -> Column:
        retained_bins = F.filter(
            packed_bins, lambda item: _is_retained(item["value"], summary, threshold)
        )
        return F.when(_has_converged(summary, threshold), summary).otherwise(
            _summarise_packed(retained_bins)
        )

    # Every iteration except the last drops a distinct value, so one iteration per value guarantees convergence.
    clipped_summary = F.aggregate(
        packed_bins, _summarise_packed(packed_bins), clip_once
    )
    return (
        bins_df.groupBy(*keys)
        .agg(
            F.sum("n").alias("n_values"),
            F.sort_array(F.collect_list(F.struct("value", "n"))).alias("packed"),
        )
        .select(*keys, "n_values", F.inline(F.array(clipped_summary)))
    )


def _clip_iteratively(
    bins_df: DataFrame, keys: list[str], threshold: float
) -> DataFrame:
    value = F.col("value")
    n = F.col("n")
    summary = F.col("summary")
    converged_dfs, bins_df = [], materialize(bins_df)
    while not bins_df.isEmpty():
        means_df = bins_df.groupBy(*keys).agg(
            (F.sum(value * n) / F.sum(n)).alias("mean")
        )
        sum_of_squares = F.sum(n * (value - F.col("mean")) ** 2)
        summaries_df = materialize(
            bins_df.join(means_df, keys)
            .groupBy(*keys)
            .agg(
                _build_summary(
                    F.sum(n), F.max("mean"), sum_of_squares, F.min(value), F.max(value)
                ).alias("summary")
            )
        )
        converged_dfs.append(
            summaries_df.filter(_has_converged(summary, threshold)).select(
                *keys, "summary.*"
            )
        )
        unconverged_df = summaries_df.filter(~_has_converged(summary, threshold))
        inliers_df = (
            bins_df.join(unconverged_df, keys)
            .filter(_is_inlier(value, summary, threshold))
            .drop("summary")
        )
        bins_df = materialize(inliers_df, replacing=bins_df)
    return reduce(DataFrame.unionByName, converged_dfs)
