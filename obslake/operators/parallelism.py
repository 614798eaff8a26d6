"""Repartition DataFrames to use all cores and limit the number of rows per task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# This many readings roughly match Spark's 64 MB advisory shuffle partition size and take about 300 MB when sorted.
ROWS_PER_TASK = 2_000_000


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has fewer partitions than cores. Larger scans are unchanged.

    Spark sizes tasks by bytes on disk, which underestimates the cost of rows that will be parsed or exploded:
    JSON compresses so well that a single split can take minutes to parse. Streaming DataFrames are always
    repartitioned because their partition count is not known in advance.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() < n_cores:
        return df.repartition(n_cores)
    return df


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Repartition by `keys` into enough partitions to average at most `ROWS_PER_TASK` rows each.

    Spark coalesces small shuffle partitions for a window but never splits large ones, so each task would
    otherwise sort a fixed fraction of the input. Rows are counted eagerly unless `n_rows` provides an estimate.

    Too many partitions also cost memory. Above `spark.shuffle.sort.bypassMergeThreshold`, a map task buffers its entire
    input partition instead of streaming it, so a large shuffle exceeds the threshold only if its row count requires it.
    """
    spark = df.sparkSession
    n_rows = df.count() if n_rows is None else n_rows
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n_rows <= ROWS_PER_TASK * min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return df.repartition(*keys)
    n_partitions = shuffle_partitions * math.ceil(
        n_rows / (ROWS_PER_TASK * shuffle_partitions)
    )
    bypass_merge_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if n_rows <= ROWS_PER_TASK * bypass_merge_threshold:
        n_partitions = min(n_partitions, bypass_merge_threshold)
    return df.repartition(n_partitions, *keys)
