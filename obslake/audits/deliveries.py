"""Audits of reading deliveries: arrival delays, revisions and coverage gaps."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obslake.functions.clock import (
    to_epoch_hour,
    epoch_hour_to_timestamp,
    seconds_between,
)
from obslake.functions.weather import MEASURES
from obslake.operators.ranks import exact_percentiles
from obslake.operators.sequences import with_previous
from obslake.plans.curated import READING_KEY
from obslake.plans.typed_logs import nullify_missing_measures, read_current_readings
from obslake.session import materialize
from obslake.sources.inputs import READING_LOG


def find_revised_values(reading_log: DataFrame) -> DataFrame:
    """Return one row per measure changed by a delivery, labeled `filled`, `corrected` or `withdrawn`."""
    versions = with_previous(
        _get_changed_reading_versions(nullify_missing_measures(reading_log)),
        READING_KEY,
        "ingested_at",
        MEASURES,
    )
    value_pairs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.col(f"previous.{name}").cast("double").alias("old_value"),
            F.col(name).cast("double").alias("new_value"),
        )
        for name in MEASURES
    ]
    old, new = F.col("old_value"), F.col("new_value")
    change_type = (
        F.when(old.isNull(), "filled")
        .when(new.isNull(), "withdrawn")
        .otherwise("corrected")
    )
    previous_ingested_at = F.col("previous.ingested_at").alias("previous_ingested_at")
    return (
        versions.filter(F.isnotnull("previous"))
        .select(
            *READING_KEY,
            "ingested_at",
            previous_ingested_at,
            F.inline(F.array(*value_pairs)),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *READING_KEY,
            "ingested_at",
            "measure",
            "previous_ingested_at",
            old,
            new,
            change_type.alias("change"),
        )
    )


def _get_changed_reading_versions(deliveries: DataFrame) -> DataFrame:
    """Return versions of the few readings that change, detected by a 64-bit hash so that only those need sorting."""
    # xxhash64 skips nulls, so replace them with NaN, which never occurs in cleaned deliveries.
    content_hash = F.xxhash64(
        *(F.coalesce(F.col(name).cast("double"), F.lit(math.nan)) for name in MEASURES)
    )
    change_flags = deliveries.groupBy(*READING_KEY).agg(
        (F.min(content_hash) != F.max(content_hash)).alias("has_changed")
    )
    changed_keys = materialize(change_flags.filter("has_changed").select(*READING_KEY))
    # Rebalancing the join output allows Spark to split a skewed join key.
    return (
        deliveries.join(changed_keys, list(READING_KEY), "left_semi")
        .hint("rebalance")
        .distinct()
    )


def profile_arrival_delays(reading_log: DataFrame) -> DataFrame:
    """Compute exact first-arrival delay percentiles and the longest resend span per station, in seconds."""
    first_seen = F.col("first_seen")
    last_seen = F.col("last_seen")
    histogram = materialize(
        reading_log.groupBy(*READING_KEY)
        .agg(
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
        .groupBy(
            "station_id",
            seconds_between(F.col("observation_ts"), first_seen).alias("delay"),
        )
        .agg(
            F.count("*").alias("n_readings"),
            F.max(seconds_between(first_seen, last_seen)).alias("resend"),
        )
    )
    totals = histogram.groupBy("station_id").agg(
        F.sum("n_readings").alias("n_readings"),
        F.max("delay").alias("delay_max_s"),
        F.max("resend").alias("resend_max_s"),
    )
    percentile_levels = {"delay_p50_s": 50, "delay_p95_s": 95}
    percentiles = exact_percentiles(
        histogram, "station_id", "delay", "n_readings", percentile_levels
    )
    return totals.join(percentiles, "station_id").select(
        "station_id", "n_readings", *percentile_levels, "delay_max_s", "resend_max_s"
    )


def detect_clock_skew(reading_log: DataFrame, max_delay_days: int = 365) -> DataFrame:
    """Count readings with implausible timestamps per station and ingest date, with their offset range in seconds.

    A clock is `ahead` if a reading first arrived before its observation time, and `reset` if it arrived more
    than `max_delay_days` after. The offset is the observation time minus the first arrival time.
    """
    first_arrival = F.col("arrived")
    offset = F.col("offset")
    fault = F.when(offset > 0, "ahead").when(offset < -max_delay_days * 86_400, "reset")
    return (
        reading_log.groupBy(*READING_KEY)
        .agg(F.min("ingested_at").alias("arrived"))
        .withColumn("offset", seconds_between(first_arrival, F.col("observation_ts")))
        .filter(fault.isNotNull())
        .groupBy(
            "station_id",
            first_arrival.cast("date").alias("ingest_dt"),
            fault.alias("fault"),
        )
        .agg(
            F.count("*").alias("n_readings"),
            F.min(offset).alias("offset_min_s"),
            F.max(offset).alias("offset_max_s"),
        )
    )


def compute_daily_completeness(readings: DataFrame) -> DataFrame:
    """Count hours reported per station for each date in its active range on which any station reported."""
    hour_bit = F.call_function("shiftleft", F.lit(1), F.col("hour_of_day"))

    def count_non_null_hours(column: str) -> Column:
        return F.bit_count(F.bit_or(F.when(F.isnotnull(column), hour_bit)))

    def to_month_index(day: Column) -> Column:
        return F.year(day) * 12 + F.month(day)

    count_columns = {
        "hours_reported": "observation_ts",
        "temp_hours": "temperatura",
        "prec_hours": "prec_acumulada",
    }
    reported = materialize(
        readings.groupBy("station_id", "dt").agg(
            *(
                count_non_null_hours(column).alias(name)
                for name, column in count_columns.items()
            )
        )
    )
    dt = F.col("dt")
    first_dt = F.col("first_dt")
    last_dt = F.col("last_dt")
    calendar = reported.select(dt, to_month_index(dt).alias("month")).distinct()
    expected = (
        reported.groupBy("station_id")
        .agg(F.min(dt).alias("first_dt"), F.max(dt).alias("last_dt"))
        .withColumn(
            "month",
            F.explode(F.sequence(to_month_index(first_dt), to_month_index(last_dt))),
        )
        .join(
            F.broadcast(calendar), "month"
        )  # Safe to broadcast: at most 366 rows per year, regardless of log size.
        .filter(dt.between(first_dt, last_dt))
        .select("station_id", dt)
    )
    station_days = expected.join(reported, ["station_id", "dt"], "left").fillna(
        0, subset=list(count_columns)
    )
    return station_days.withColumn("completeness", F.col("hours_reported") / 24)


def find_coverage_gaps(reading_log: DataFrame) -> DataFrame:
    """Find runs of hours without a reading, from each station's first hour to the network's last."""
    epoch_hour = to_epoch_hour(F.col("observation_ts"))
    network_last_hour = reading_log.agg(F.max(epoch_hour)).scalar()
    gap_start = F.col("first")
    gap_end = F.col("last")
    next_reported_hour = F.col("resumed")
    return (
        reading_log.select("station_id", epoch_hour.alias("hour_no"))
        .distinct()
        .withColumn(
            "resumed",
            F.lead("hour_no").over(Window.partitionBy("station_id").orderBy("hour_no")),
        )
        .withColumns(
            {
                "first": F.col("hour_no") + 1,
                "last": F.coalesce(next_reported_hour - 1, network_last_hour),
            }
        )
        .filter(gap_start <= gap_end)
        .select(
            "station_id",
            epoch_hour_to_timestamp(gap_start).alias("first_hour"),
            epoch_hour_to_timestamp(gap_end).alias("last_hour"),
            (gap_end - gap_start + 1).alias("n_hours"),
            next_reported_hour.isNull().alias("ongoing"),
        )
    )


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values changed by a later delivery, which deduplicating to the latest version hides."""
    return find_revised_values(READING_LOG.read(spark, data_dir))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first-arrival delays and the longest resend span for each station."""
    return profile_arrival_delays(READING_LOG.read(spark, data_dir))


def clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stations whose clocks ran ahead or were reset, causing incorrect rows in the latest and daily tables."""
    return detect_clock_skew(READING_LOG.read(spark, data_dir))


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's daily completeness, including days on which it has no readings."""
    return compute_daily_completeness(read_current_readings(spark, data_dir))


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each station's hourly readings, including ongoing outages."""
    return find_coverage_gaps(READING_LOG.read(spark, data_dir))
