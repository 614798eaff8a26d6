"""Dry runs that preview the effect of an ingest or backfill without modifying the published readings."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions.weather import MEASURES
from obslake.operators.parallelism import spread
from obslake.plans.curated import ENTRY_VERSION, READING_KEY, curated_observations
from obslake.plans.delivery import hourly_facts
from obslake.plans.incremental import (
    FIRST_BACKFILL_DAY,
    LAST_BACKFILL_DAY,
    get_date_range,
    build_hourly_facts_between,
)
from obslake.plans.ingest import route_responses
from obslake.plans.typed_logs import get_latest_readings, observed_on
from obslake.session import materialize
from obslake.sources.inputs import FEED_RESPONSES, OBSERVATIONS_RAW, READING_LOG


def preview_ingest(responses: DataFrame, curated: DataFrame) -> DataFrame:
    """Preview upserting `responses` into the `curated` observations, counting readings and stations by date and effect.

    A reading is `new`, `stale` if the curated version would be retained, `confirmed` if a newer version has
    the same measures, and otherwise `revised`.
    """
    accepted = route_responses(spread(responses)).filter(
        F.col("destination") == "observations"
    )
    incoming = curated_observations(
        materialize(accepted.select("ingested_at", "payload"))
    )
    version = F.struct(*ENTRY_VERSION)
    existing_version = F.col("held")
    effect = (
        F.when(existing_version.isNull(), "new")
        .when(version <= existing_version, "stale")
        .when(
            version.dropFields("ingested_at")
            == existing_version.dropFields("ingested_at"),
            "confirmed",
        )
        .otherwise("revised")
    )
    # Force a sort-merge join: Spark would estimate the curated size from the unexploded documents and broadcast it.
    existing = curated.select("dt", *READING_KEY, version.alias("held")).hint("merge")
    return _count_by_effect(
        incoming.join(existing, ["dt", *READING_KEY], "left"), effect
    )


def preview_replacement(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Preview overwriting the `existing` hourly facts with `incoming`, with counts by date and effect.

    A reading is `new`, `lost` if absent from `incoming`, `confirmed` if its measures are unchanged,
    and otherwise `revised`.
    """
    join_keys = ["dt", "station_id", "ts_hour"]
    old = F.col("old")
    new = F.col("new")
    before = existing.select(*join_keys, F.struct(*MEASURES).alias("old"))
    after = incoming.select(*join_keys, F.struct(*MEASURES).alias("new"))
    effect = (
        F.when(old.isNull(), "new")
        .when(new.isNull(), "lost")
        .when(old == new, "confirmed")
        .otherwise("revised")
    )
    return _count_by_effect(before.join(after, join_keys, "full"), effect)


def ingest_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the curated readings that the landed responses would add, confirm or revise."""
    curated = curated_observations(OBSERVATIONS_RAW.read(spark, data_dir))
    return preview_ingest(FEED_RESPONSES.read(spark, data_dir), curated)


def backfill_preview(
    spark: SparkSession,
    data_dir: str,
    first: datetime.date = FIRST_BACKFILL_DAY,
    last: datetime.date = LAST_BACKFILL_DAY,
) -> DataFrame:
    """Count the readings in the typed history that a backfill from the raw log would add, revise or drop."""
    existing = hourly_facts(
        get_latest_readings(
            observed_on(READING_LOG.read(spark, data_dir), get_date_range(first, last))
        )
    )
    return preview_replacement(
        existing,
        build_hourly_facts_between(OBSERVATIONS_RAW.read(spark, data_dir), first, last),
    )


def _count_by_effect(readings: DataFrame, effect: Column) -> DataFrame:
    return readings.groupBy("dt", effect.alias("effect")).agg(
        F.count("*").alias("n_readings"),
        F.count_distinct("station_id").alias("n_stations"),
    )
