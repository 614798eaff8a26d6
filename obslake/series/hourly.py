"""Hourly time series transformations. Each takes `station_hours` output and sorts once per station."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obslake.functions.clock import hour_of_day, epoch_hour_to_timestamp
from obslake.operators.sequences import with_run_start
from obslake.plans.typed_logs import read_station_hours

# The z-score that leaves 1% of a normal distribution in each tail.
ANOMALY_Z_THRESHOLD = 2.326


def interpolate_gaps(
    station_hours: DataFrame, measure: str = "temperatura", max_gap: int = 6
) -> DataFrame:
    """Return the non-null hourly values of a measure, linearly interpolating gaps of up to `max_gap` hours."""
    window = Window.partitionBy("station_id").orderBy("hour_no")
    hour_no = F.col("hour_no")
    value = F.col(measure)
    span = F.col("span")
    step = F.col("step")
    n_filled = F.when(span - 1 <= max_gap, span - 1).otherwise(0)
    return (
        station_hours.filter(value.isNotNull())
        .withColumns(
            {
                "span": F.lead(hour_no).over(window) - hour_no,
                "rise": F.lead(value).over(window) - value,
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), n_filled)))
        .select(
            "station_id",
            epoch_hour_to_timestamp(hour_no + step).alias("ts_hour"),
            F.when(step > 0, value + F.col("rise") * step / span)
            .otherwise(value)
            .alias(measure),
            (step > 0).alias("is_filled"),
        )
    )


def compute_rolling_24h_stats(station_hours: DataFrame) -> DataFrame:
    """Compute rain and temperature statistics over the trailing 24 clock hours, and the 3-hour pressure change."""
    window = Window.partitionBy("station_id").orderBy("hour_no")
    trailing_24h = window.rangeBetween(-23, 0)
    three_hours_ago = window.rangeBetween(-3, -3)
    return station_hours.select(
        "station_id",
        "ts_hour",
        F.count("*").over(trailing_24h).cast("int").alias("n_hours"),
        F.sum("prec_acumulada").over(trailing_24h).alias("prec_24h"),
        F.min("temperatura").over(trailing_24h).alias("temp_min_24h"),
        F.max("temperatura").over(trailing_24h).alias("temp_max_24h"),
        F.avg("temperatura").over(trailing_24h).alias("temp_avg_24h"),
        (F.col("pressao") - F.max("pressao").over(three_hours_ago)).alias(
            "pressure_change_3h"
        ),
    )


def find_wet_spells(station_hours: DataFrame) -> DataFrame:
    """Return one row per run of consecutive rainy hours, with its total, peak and earliest peak hour."""
    rain = F.col("prec_acumulada")
    return (
        with_run_start(station_hours.filter(rain > 0), ["station_id"], "hour_no")
        .groupBy("station_id", "run_start")
        .agg(
            F.min("ts_hour").alias("first_hour"),
            F.max("ts_hour").alias("last_hour"),
            F.count("*").alias("n_hours"),
            F.sum(rain).alias("prec_sum"),
            F.max(rain).alias("prec_max"),
            F.min_by("ts_hour", F.struct(-rain, "hour_no")).alias("peak_hour"),
        )
        .drop("run_start")
    )


def find_max_rainfall(
    station_hours: DataFrame, durations: Sequence[int] = (1, 3, 6, 12, 24)
) -> DataFrame:
    """Return the maximum rolling rainfall total and its `last_hour` per station, month and duration in hours.

    Each window ends on a rainy hour and is assigned to that hour's month. Ties go to the earliest window.
    """
    window = Window.partitionBy("station_id").orderBy("hour_no")
    depth = F.col("depth")
    totals = {
        str(n): F.round(F.sum("prec_acumulada").over(window.rangeBetween(1 - n, 0)), 3)
        for n in durations
    }
    structs = (
        F.struct(F.lit(n).alias("duration_h"), F.col(str(n)).alias("depth"))
        for n in durations
    )
    return (
        station_hours.filter(F.col("prec_acumulada") > 0)
        .withColumns(totals)
        .select(
            "station_id",
            F.trunc("dt", "month").alias("month_start"),
            "ts_hour",
            F.inline(F.array(*structs)),
        )
        .groupBy("station_id", "month_start", "duration_h")
        .agg(
            F.max(depth).alias("prec_max"),
            F.min_by("ts_hour", F.struct(-depth, "ts_hour")).alias("last_hour"),
        )
    )


def compare_with_normal(station_hours: DataFrame) -> DataFrame:
    """Compare each temperature with the mean and standard deviation for its station, calendar month and hour of day."""
    window = Window.partitionBy(
        "station_id", F.month("dt"), hour_of_day(F.col("hour_no"))
    )
    value = F.col("temperatura")
    stddev = F.col("spread")
    departure = F.when(stddev > 0, value - F.col("normal"))
    threshold = ANOMALY_Z_THRESHOLD * stddev
    return (
        station_hours.filter(value.isNotNull())
        .select(
            "station_id",
            "ts_hour",
            value,
            F.count("*").over(window).alias("n_peers"),
            F.avg(value).over(window).alias("normal"),
            F.stddev_samp(value).over(window).alias("spread"),
        )
        .withColumn(
            "anomaly",
            F.when(departure > threshold, "warm")
            .when(-departure > threshold, "cold")
            .otherwise("none"),
        )
    )


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an hourly temperature series per station, with gaps of up to six hours interpolated and flagged."""
    return interpolate_gaps(read_station_hours(spark, data_dir))


def rolling_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 24-hour rain and temperature statistics and the 3-hour pressure change for each hour."""
    return compute_rolling_24h_stats(read_station_hours(spark, data_dir))


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's wet spells with their duration, total and peak rainfall."""
    return find_wet_spells(read_station_hours(spark, data_dir))


def rain_depth_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's monthly 1- to 24-hour rainfall maxima, which daily totals would split at midnight."""
    return find_max_rainfall(read_station_hours(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hourly temperatures, flagging those unusually warm or cold for their station, month and hour."""
    return compare_with_normal(read_station_hours(spark, data_dir))
