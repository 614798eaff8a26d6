"""Operators on time-ordered rows: lag/lead, consecutive runs, as-of joins and change point detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obslake.functions.clock import to_epoch_hour
from obslake.operators.latest import top_per_key
from obslake.operators.parallelism import repartition_by_row_count


def with_previous(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add a `previous` struct with `time_col` and `value_cols` from the key's preceding row, regardless of the gap.

    `time_col` must be unique within a key. To handle large keys, the window is partitioned by key and hour.
    Only the first and last row of each hour are shuffled to a single task per key.
    """
    row_struct = F.struct(time_col, *value_cols)
    hour_window = Window.partitionBy(*keys, "_hour").orderBy(time_col)
    key_window = Window.partitionBy(*keys).orderBy(time_col)
    lagged = df.withColumn("_hour", to_epoch_hour(F.col(time_col))).withColumns(
        {
            "previous": F.lag(row_struct).over(hour_window),
            "_next": F.lead(time_col).over(hour_window),
        }
    )
    is_edge = F.isnull("previous") | F.isnull("_next")
    edge_rows = lagged.filter(is_edge).withColumn(
        "previous", F.coalesce("previous", F.lag(row_struct).over(key_window))
    )
    return lagged.filter(~is_edge).unionByName(edge_rows).drop("_hour", "_next")


def with_adjacent(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    max_gap: Column,
    n_rows: int | None = None,
) -> DataFrame:
    """Add `previous` and `next`: the lag and lead of `value_col` per key, or null beyond the interval `max_gap`.

    `time_col` must be unique within a key. To handle large keys, the window is partitioned by key and day,
    and each row is replicated to every day within `max_gap` of it.
    Partitions are sized from the estimate `n_rows`, or by counting the rows if it is omitted.
    """
    ts = F.col(time_col)
    window = Window.partitionBy(*keys, "_day").orderBy(time_col)
    first_day, row_day, last_day = (
        F.unix_date(t.cast("date")) for t in (ts - max_gap, ts, ts + max_gap)
    )
    adjacent_cols = {
        name: F.when(
            F.abs(offset_fn(time_col).over(window) - ts) <= max_gap,
            offset_fn(value_col).over(window),
        )
        for name, offset_fn in (("previous", F.lag), ("next", F.lead))
    }
    replicated = df.withColumn("_day", F.explode(F.sequence(first_day, last_day)))
    partitioned = repartition_by_row_count(replicated, [*keys, "_day"], n_rows)
    return (
        partitioned.withColumns(adjacent_cols)
        .filter(F.col("_day") == row_day)
        .drop("_day")
    )


def with_run_start(
    df: DataFrame, keys: Sequence[str], index_col: str, same: Sequence[str] = ()
) -> DataFrame:
    """Add `run_start`, the first `index_col` value of each row's consecutive run (gaps and islands).

    A run is a maximal sequence of a key's rows in which the integer `index_col` increases by one and the
    `same` columns are equal. Intended for hourly or daily series, where the row count per key is bounded.
    """
    window = Window.partitionBy(*keys).orderBy(index_col)
    continues_run = F.lag(index_col).over(window) == F.col(index_col) - 1
    for name in same:
        continues_run &= F.lag(name).over(window) == F.col(name)
    with_starts = df.withColumn(
        "run_start", F.when(continues_run, None).otherwise(F.col(index_col))
    )
    return with_starts.withColumn("run_start", F.max("run_start").over(window))


def join_as_of(
    df: DataFrame, versions: DataFrame, key: str, date_col: str, version_date_col: str
) -> DataFrame:
    """Join each row to its key's latest version with `version_date_col` on or before the row's `date_col`.

    `versions` must have one row per key and date. Unmatched rows get nulls. The lookup is computed once
    per key and date and then joined on both, which avoids sorting all of a key's rows in one task.
    """
    version_cols = [name for name in versions.columns if name != key]
    version_rows = versions.select(
        key,
        F.col(version_date_col).alias(date_col),
        F.struct(*version_cols).alias("_version"),
    )
    lookup_keys = df.select(key, date_col).distinct()
    as_of_window = Window.partitionBy(key).orderBy(date_col, "_is_asked")
    lookup = (
        version_rows.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("_is_asked", F.isnull("_version"))
        .withColumn("_version", F.last("_version", ignorenulls=True).over(as_of_window))
        .filter("_is_asked")
        .select(key, date_col, "_version.*")
    )
    return df.join(lookup, [key, date_col], "left")


def find_change_point(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, min_side: int
) -> DataFrame:
    """Find each key's most likely change point: the split in time that best separates two means of `value_col`.

    Each side needs at least `min_side` rows. Returns the keys, the `time_col` of the first row after the split,
    `n_rows`, the `shift` in the mean (after minus before), and the `explained` and `unexplained`
    sums of squares. Ties resolve to the earliest split.
    """
    window = Window.partitionBy(*keys).orderBy(time_col)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_rows = F.col("n_rows")
    n_earlier = F.col("n_earlier")
    sum_earlier = F.col("sum_earlier")
    n_later = n_rows - n_earlier
    splits = (
        df.select(
            *keys,
            time_col,
            F.count(value_col).over(full_window).alias("n_rows"),
            F.sum(value_col).over(full_window).alias("total"),
            F.var_pop(value_col).over(full_window).alias("variance"),
            F.count(value_col).over(preceding_window).alias("n_earlier"),
            F.sum(value_col).over(preceding_window).alias("sum_earlier"),
        )
        .filter((n_earlier >= min_side) & (n_later >= min_side))
        .withColumn(
            "shift", (F.col("total") - sum_earlier) / n_later - sum_earlier / n_earlier
        )
        .withColumn("explained", n_earlier * n_later / n_rows * F.col("shift") ** 2)
        .withColumn("unexplained", n_rows * F.col("variance") - F.col("explained"))
    )
    # Round so that splits differing only by floating-point error count as ties.
    best_splits = top_per_key(
        splits, keys, [F.round("explained", 10).desc(), F.asc(time_col)], 1, "place"
    )
    return best_splits.select(
        *keys, time_col, "n_rows", "shift", "explained", "unexplained"
    )
