"""Upsert rows by key and version, and label the resulting changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslake.operators.latest import latest_per_key
from obslake.operators.parallelism import repartition_by_row_count


def merge_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    version: Sequence[str] = (),
    *,
    large: bool = False,
) -> DataFrame:
    """Upsert `source_df` into `target_df`, keeping one complete row per key. No keys are deleted.

    A source row replaces the target row only if its `version` columns are strictly greater, compared
    lexicographically with nulls lowest. Without version columns, the source row always takes precedence.

    With `large=True`, both inputs are counted first to choose the number of partitions for deduplication.
    """
    target_wins_ties = bool(version)
    combined_df = target_df.withColumn(
        "_wins_ties", F.lit(target_wins_ties)
    ).unionByName(source_df.withColumn("_wins_ties", F.lit(not target_wins_ties)))
    if large:
        combined_df = repartition_by_row_count(combined_df, keys)
    return latest_per_key(combined_df, keys, [*version, "_wins_ties"]).drop(
        "_wins_ties"
    )


def label_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Add an `action` column to `after`: `inserted` for new keys, `updated` for changed versions, otherwise `kept`."""
    old_version = F.col("_earlier")
    action = (
        F.when(old_version.isNull(), "inserted")
        .when(old_version != F.struct(*version), "updated")
        .otherwise("kept")
    )
    old_versions_df = before.select(*keys, F.struct(*version).alias("_earlier"))
    return after.join(old_versions_df, list(keys), "left").select(
        *after.columns, action.alias("action")
    )
