"""Deduplicated views of the typed reading and station logs, used as input to the analyses.

No function here partitions readings by station alone, so a high-volume station does not cause data skew. Functions
that keep one row per hour, day or station pre-aggregate within each input partition before the shuffle.
"""

from __future__ import annotations

import datetime
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions.clock import (
    is_on_dates,
    epoch_hour_to_date,
    to_epoch_hour,
    epoch_hour_to_timestamp,
)
from obslake.functions.geo import is_valid_position
from obslake.functions.weather import MEASURES, measured
from obslake.operators.latest import latest_per_key
from obslake.operators.parallelism import repartition_by_row_count
from obslake.plans.curated import READING_KEY
from obslake.plans.delivery import STATION_ATTRIBUTES
from obslake.plans.unpack import with_curated_columns
from obslake.sources.inputs import READING_LOG, STATION_LOG


def with_observation_date(readings: DataFrame) -> DataFrame:
    """Add the observation date as `dt`."""
    return readings.withColumn("dt", F.col("observation_ts").cast("date"))


def observed_on(log: DataFrame, days: Collection[datetime.date]) -> DataFrame:
    """Filter the log to the given observation dates and add `dt`. The scan skips files with no matching dates."""
    return with_observation_date(log.filter(is_on_dates(F.col("observation_ts"), days)))


def deduplicate_deliveries(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the latest delivery per station and timestamp, unchanged. Extra columns not in `keep` are dropped.

    Rows from one load with the same station and timestamp are exact duplicates, so ties are broken arbitrarily.

    The log is shuffled without pre-aggregation. A reading has only a few deliveries, so a map-side combine would save
    little and make each task hold its whole input partition, at twenty times its stored size. The log is counted
    first so that the partition count, rather than the partition size, grows with the input.
    """
    deliveries = repartition_by_row_count(
        log.select(*READING_KEY, *MEASURES, "ingested_at", *keep), READING_KEY
    )
    return latest_per_key(deliveries, READING_KEY, ["ingested_at"])


def get_latest_readings(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the output of `deduplicate_deliveries` in the curated schema."""
    return with_curated_columns(deduplicate_deliveries(log, keep), keep)


def nullify_missing_measures(readings: DataFrame) -> DataFrame:
    """Replace the missing-value sentinel, NaN and infinities with null in every measure column."""
    return readings.withColumns({name: measured(F.col(name)) for name in MEASURES})


def current_readings(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the latest delivery per station and timestamp, with missing measures set to null."""
    return nullify_missing_measures(get_latest_readings(log, keep))


def station_hours(log: DataFrame) -> DataFrame:
    """Return the latest current reading per station and clock hour, keyed by `station_id` and `hour_no`.

    Also adds the start of the hour, `ts_hour`, and its date, `dt`. The output has at most 24 rows per
    station per day regardless of reporting frequency, so windows partitioned by station are safe from skew.
    """
    epoch_hour = F.col("hour_no")
    log_with_hour = log.withColumn("hour_no", to_epoch_hour(F.col("observation_ts")))
    latest = latest_per_key(
        log_with_hour, ["station_id", "hour_no"], ["observation_ts", "ingested_at"]
    )
    hourly = latest.select("station_id", epoch_hour, *MEASURES)
    return nullify_missing_measures(hourly).withColumns(
        {
            "ts_hour": epoch_hour_to_timestamp(epoch_hour),
            "dt": epoch_hour_to_date(epoch_hour),
        }
    )


def get_daily_listings(log: DataFrame) -> DataFrame:
    """Return the most recently ingested listing per station and day."""
    return latest_per_key(
        log, ["station_id", "dt"], ["ingested_at", *STATION_ATTRIBUTES]
    )


def get_latest_listings(log: DataFrame) -> DataFrame:
    """Return the latest listing per station, ordering by `dt` first so late-arriving data can't replace newer data."""
    return latest_per_key(
        log, ["station_id"], ["dt", "ingested_at", *STATION_ATTRIBUTES]
    )


def get_station_positions(log: DataFrame) -> DataFrame:
    """Return the latest valid coordinates per station. Stations with no valid coordinates are excluded."""
    valid_listings = log.filter(
        is_valid_position(F.col("longitude"), F.col("latitude"))
    )
    latest = latest_per_key(
        valid_listings, ["station_id"], ["dt", "ingested_at", "longitude", "latitude"]
    )
    return latest.select("station_id", "longitude", "latitude")


def read_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reading log from `data_dir` and apply `station_hours`."""
    return station_hours(READING_LOG.read(spark, data_dir))


def read_current_readings(
    spark: SparkSession, data_dir: str, **derived_columns: Column
) -> DataFrame:
    """Load the reading log from `data_dir` and apply `current_readings`.

    `derived_columns` are computed before deduplication, while the missing-value sentinels are still present.
    Measures that a job uses only through these columns are pruned before the shuffle and sort.
    """
    return current_readings(
        READING_LOG.read(spark, data_dir).withColumns(derived_columns),
        keep=list(derived_columns),
    )


def read_station_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the station log from `data_dir` and apply `get_station_positions`."""
    return get_station_positions(STATION_LOG.read(spark, data_dir))
