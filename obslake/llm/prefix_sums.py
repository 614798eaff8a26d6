"""Running totals over groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_prefix_sum(
    df: DataFrame,
    group_col: str,
    hash_col: str,
    amount: Column,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `amount` per `group_col`, ordered by `hash_col` and `ties`.

    `hash_col` is a 64-bit hash, so its leading bits split each group into even ranges without sampling. Ranges
    are sorted independently, and only their totals are summed per group. `group_col` must not be null, and
    `hash_col` and the tie-breakers in `ties` must together be unique within a group.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed_df = df.withColumn(
        "_range", F.shiftright(hash_col, 64 - num_partitions.bit_length())
    )

    def sum_preceding(
        value: Column, partition_cols: list[str], order_cols: list[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(value).over(window) - value

    range_offsets_df = (
        bucketed_df.groupBy(group_col, "_range")
        .agg(F.sum(amount).alias("_total"))
        .select(
            group_col,
            "_range",
            sum_preceding(F.col("_total"), [group_col], ["_range"]).alias("_start"),
        )
    )
    return (
        bucketed_df.join(range_offsets_df, [group_col, "_range"])
        .withColumn(
            "before",
            F.col("_start")
            + sum_preceding(amount, [group_col, "_range"], [hash_col, *ties]),
        )
        .drop("_range", "_start")
    )
