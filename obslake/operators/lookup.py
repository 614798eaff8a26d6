"""Fact-to-dimension lookup joins that handle large dimensions and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 128 * 2**20
# There are at most 1 / _HOT_KEY_FRACTION hot keys, which bounds the size of their broadcast.
_HOT_KEY_FRACTION = 1e-3
_MAX_SALTED_KEYS = 10_000
_BYTES_PER_VALUE = 16


def estimate_size_bytes(df: DataFrame) -> int:
    """Scan a flat DataFrame to estimate an upper bound on its size in a join, in bytes."""
    lengths = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    row_bytes = sum(lengths, F.lit(_BYTES_PER_VALUE * len(df.columns)).cast("bigint"))
    return df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]


def left_lookup(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_key: str,
    grouped_by: Sequence[str] = (),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join `fact_df` to `dim_df`, which must have at most one row per join key.

    A dimension estimated at no more than `max_broadcast_bytes` is broadcast, so no facts are shuffled.
    Otherwise, only its rows for hot keys are broadcast. The remaining facts use a shuffle join and are
    then rebalanced on `grouped_by` in preparation for a partitioned write.
    """
    columns = [*fact_df.columns, *(name for name in dim_df.columns if name != join_key)]
    if estimate_size_bytes(dim_df) <= max_broadcast_bytes:
        return fact_df.join(F.broadcast(dim_df), join_key, "left").select(*columns)

    hot_keys = [
        value
        for value in fact_df.freqItems([join_key], _HOT_KEY_FRACTION).first()[0]
        if value is not None
    ]
    is_null_or_hot = F.isnull(join_key) | F.col(join_key).isin(hot_keys)
    broadcast_joined_df = fact_df.filter(is_null_or_hot).join(
        F.broadcast(dim_df.filter(F.col(join_key).isin(hot_keys))), join_key, "left"
    )
    shuffle_joined_df = fact_df.filter(~is_null_or_hot).join(dim_df, join_key, "left")
    if grouped_by:
        shuffle_joined_df = shuffle_joined_df.hint("rebalance", *grouped_by)
    return broadcast_joined_df.unionByName(shuffle_joined_df).select(*columns)


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Left join `df` to a lookup table with few rows per key, using salting instead of a broadcast.

    Rows are salted by a hash of `spread_by`, with as many salts as there are shuffle partitions. Lookup rows
    are replicated only for the salts that occur with their key, so rare keys add no overhead.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(n_salts)))
    replicated_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], "left").drop("_salt")


def skew_aware_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: Sequence[str],
    rows_per_part: int = 10_000,
) -> DataFrame:
    """Left join like `salted_lookup`, but salt only hot keys. Suited to many keys that each occur several times.

    A key gets one salt per `rows_per_part` rows, and its lookup rows are replicated for each salt.
    Only the salt counts of the `_MAX_SALTED_KEYS` most frequent keys are broadcast. Any other key accounts
    for too small a fraction of the rows to cause skew and is joined without salting.
    """
    salt_counts_df = df.groupBy(join_key).agg(
        F.ceil(F.count("*") / rows_per_part).alias("_parts")
    )
    hot_keys_df = F.broadcast(
        salt_counts_df.filter(F.col("_parts") > 1)
        .orderBy(F.desc("_parts"), join_key)
        .limit(_MAX_SALTED_KEYS)
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = F.least(F.coalesce("_parts", F.lit(1)), F.lit(n_partitions))
    salted_df = df.join(hot_keys_df, join_key, "left").withColumn(
        "_part", F.pmod(F.xxhash64(*spread_by), n_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, join_key, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_parts")
        .join(replicated_df.drop("_parts"), [join_key, "_part"], "left")
        .drop("_part")
    )
