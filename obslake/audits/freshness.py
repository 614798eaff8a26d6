"""Freshness audit of the current conditions, which show each station's latest reading even if stale or empty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions.clock import seconds_between
from obslake.functions.weather import MEASURES
from obslake.plans.curated import latest_entries
from obslake.plans.delivery import hourly_facts
from obslake.plans.unpack import extract_observation_entries
from obslake.sources.inputs import OBSERVATIONS_RAW


def compute_freshness(
    latest_readings: DataFrame, now: Column, max_age_hours: int = 3
) -> DataFrame:
    """Compute the age and freshness `state` of each station's latest reading as of `now`.

    The first matching state applies: `future`, `stale` (older than `max_age_hours`), `empty` (all measures null),
    or `fresh`.
    """
    age = seconds_between(F.col("ts_hour"), now)
    state = (
        F.when(F.col("age_s") < 0, "future")
        .when(F.col("age_s") > max_age_hours * 3600, "stale")
        .when(F.coalesce(*MEASURES).isNull(), "empty")
        .otherwise("fresh")
    )
    return latest_readings.withColumn("age_s", age).select(
        "station_id", "ts_hour", "age_s", state.alias("state")
    )


def current_conditions_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freshness of each station's current conditions as of the latest fetch."""
    raw_log = OBSERVATIONS_RAW.read(spark, data_dir)
    latest_readings = hourly_facts(latest_entries(extract_observation_entries(raw_log)))
    return compute_freshness(
        latest_readings, now=raw_log.agg(F.max("ingested_at")).scalar()
    )
