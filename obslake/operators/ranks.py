"""Compute exact percentiles for groups that are too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_WIDTH = 4096


def exact_percentiles(
    histogram_df: DataFrame,
    key: str,
    value_column: str,
    count_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles per key, with one output column per entry in `percentiles`.

    Percentile p is the value at 1-based rank ceil(p * n / 100). `histogram_df` has one row per key and integer
    value in `value_column`, with its frequency in `count_column`. Counts are first aggregated into buckets to
    find the bucket containing each target rank; only those buckets are sorted.
    """

    def contains_percentile(percentile: int, size_column: str) -> Column:
        target_rank = F.call_function(
            "div", F.col("_total") * percentile + 99, F.lit(100)
        )
        return (F.col("_below") < target_rank) & (
            target_rank <= F.col("_below") + F.col(size_column)
        )

    bucketed_df = histogram_df.select(
        key,
        value_column,
        count_column,
        F.floor(F.col(value_column) / _BUCKET_WIDTH).alias("_band"),
    )
    key_window = Window.partitionBy(key)
    target_buckets_df = (
        bucketed_df.groupBy(key, "_band")
        .agg(F.sum(count_column).alias("_size"))
        .withColumn(
            "_below", F.sum("_size").over(key_window.orderBy("_band")) - F.col("_size")
        )
        .withColumn("_total", F.sum("_size").over(key_window))
        .filter(
            F.array_contains(
                F.array(
                    *(contains_percentile(p, "_size") for p in percentiles.values())
                ),
                True,
            )
        )
    )
    bucket_window = Window.partitionBy(key, "_band").orderBy(value_column)
    return (
        bucketed_df.join(target_buckets_df, [key, "_band"])
        .withColumn(
            "_below",
            F.col("_below")
            + F.sum(count_column).over(bucket_window)
            - F.col(count_column),
        )
        .groupBy(key)
        .agg(
            *(
                F.max(
                    F.when(contains_percentile(p, count_column), F.col(value_column))
                ).alias(name)
                for name, p in percentiles.items()
            )
        )
    )
