"""Select the top N rows or the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, with their 1-based row number in `rank_column`.

    Spark applies the limit within each input partition before the shuffle, so even a heavily
    skewed key shuffles at most `n` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordering by `version_columns` descending with nulls last."""
    return top_per_key(
        df, keys, [F.desc_nulls_last(name) for name in version_columns], 1, "_place"
    ).drop("_place")
