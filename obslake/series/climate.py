"""Climate summaries: wind, monthly aggregates, degree days, daily extremes and robust statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obslake.functions.weather import (
    WIND_CODE,
    compass_point,
    implausible_to_null,
    wind_bearing,
)
from obslake.operators.clipping import sigma_clip
from obslake.operators.latest import top_per_key
from obslake.plans.typed_logs import (
    get_latest_listings,
    read_current_readings,
    read_station_hours,
)
from obslake.sources.inputs import STATION_LOG

# A daily mean computed from fewer hours than this is biased by the diurnal cycle.
MIN_HOURS_PER_DAY = 20


def aggregate_wind_by_direction(readings: DataFrame) -> DataFrame:
    """Compute the reading count, share, wind speeds and prevailing-direction flag per station and compass point."""
    station_window = Window.partitionBy("station_id")
    n_readings = F.col("n_readings")
    return (
        readings.withColumn("wind_dir_label", compass_point(F.col(WIND_CODE)))
        .filter(F.isnotnull("wind_dir_label"))
        .groupBy("station_id", "wind_dir_label")
        .agg(
            F.count("*").alias("n_readings"),
            F.avg("intensidade_vento").alias("wind_avg"),
            F.max("intensidade_vento").alias("wind_max"),
        )
        .select(
            "station_id",
            "wind_dir_label",
            n_readings,
            (n_readings / F.sum(n_readings).over(station_window)).alias("share"),
            "wind_avg",
            "wind_max",
            (n_readings == F.max(n_readings).over(station_window)).alias(
                "is_prevailing"
            ),
        )
    )


def compute_mean_wind_vectors(station_hours: DataFrame) -> DataFrame:
    """Average the hourly wind vectors per station and date, returning the speed and the `bearing` it blows from.

    `steadiness` is the ratio of vector mean speed to scalar mean speed: 1 if the direction is constant, and 0, with
    a null bearing, if the vectors cancel out. Calm hours and hours with an invalid speed or code are excluded.
    """
    speed = implausible_to_null("intensidade_vento")
    angle = F.radians(wind_bearing(F.col(WIND_CODE)))
    # Round off floating-point error so that opposite winds cancel exactly and north is 0 rather than 360.
    east, north = (
        F.round(F.avg(speed * trig_fn(angle)), 12) for trig_fn in (F.sin, F.cos)
    )
    vector_speed = F.hypot(east, north)
    return (
        station_hours.filter((speed > 0) & angle.isNotNull())
        .groupBy("station_id", "dt")
        .agg(
            F.count("*").alias("n_hours"),
            vector_speed.alias("vector_speed"),
            F.when(
                vector_speed > 0, F.pmod(F.degrees(F.atan2(east, north)), F.lit(360))
            ).alias("bearing"),
            (vector_speed / F.avg(speed)).alias("steadiness"),
        )
    )


def aggregate_station_days(station_hours: DataFrame) -> DataFrame:
    """Aggregate temperature and precipitation per station and date, weighting each hour equally."""
    return station_hours.groupBy("station_id", "dt").agg(
        F.count("temperatura").alias("temp_hours"),
        F.avg("temperatura").alias("temp_avg"),
        F.min("temperatura").alias("temp_min"),
        F.max("temperatura").alias("temp_max"),
        F.sum("prec_acumulada").alias("prec_sum"),
        F.max("prec_acumulada").alias("prec_max"),
    )


def compute_full_day_means(station_hours: DataFrame) -> DataFrame:
    """Return `temp_avg` for each station and date with at least `MIN_HOURS_PER_DAY` hourly temperatures."""
    full_days = aggregate_station_days(station_hours).filter(
        F.col("temp_hours") >= MIN_HOURS_PER_DAY
    )
    return full_days.select("station_id", "dt", "temp_avg")


def compute_degree_days(
    station_hours: DataFrame, base_temp: float = 18.0, growing_base_temp: float = 10.0
) -> DataFrame:
    """Compute heating, cooling and growing degree days per station and month, over its `n_days` full days.

    `heating` sums the degrees by which daily means fall below `base_temp`, `cooling` the degrees above it,
    and `growing` the degrees above `growing_base_temp`. Implausible temperatures are treated as missing.
    """
    mean = F.col("temp_avg")
    deltas = {
        "heating": base_temp - mean,
        "cooling": mean - base_temp,
        "growing": mean - growing_base_temp,
    }
    sums = (
        F.sum(F.greatest(delta, F.lit(0.0))).alias(name)
        for name, delta in deltas.items()
    )
    return (
        compute_full_day_means(
            station_hours.withColumn("temperatura", implausible_to_null("temperatura"))
        )
        .groupBy("station_id", F.trunc("dt", "month").alias("month_start"))
        .agg(F.count("*").alias("n_days"), *sums)
    )


def rollup_monthly_stats(station_days: DataFrame) -> DataFrame:
    """Roll up the output of `aggregate_station_days` to the `station_month`, `month` and `all` levels."""
    level = F.get(
        F.array(F.lit("station_month"), F.lit("month"), F.lit("all")),
        F.bit_count(F.grouping_id()),
    )
    metrics = {
        "n_days": F.count("*"),
        "temp_avg": F.avg("temp_avg"),
        "temp_min": F.min("temp_min"),
        "temp_max": F.max("temp_max"),
        "prec_sum": F.sum("prec_sum"),
        "frost_days": F.count_if(F.col("temp_min") < 0),
        "wet_days": F.count_if(F.col("prec_max") > 0),
    }
    return (
        station_days.withColumn("month_start", F.trunc("dt", "month"))
        .rollup("month_start", "station_id")
        .agg(
            level.alias("level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("level", "month_start", "station_id", *metrics)
    )


def rank_daily_extremes(
    station_days: DataFrame, listings: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` hottest, coldest and wettest stations per date, breaking ties by lowest station id."""
    rain = F.round("prec_sum", 3)
    value = F.col("value")
    categories = {
        "hottest": F.col("temp_max"),
        "coldest": F.col("temp_min"),
        "wettest": F.when(rain > 0, rain),
    }
    candidates = (
        station_days.withColumns(categories)
        .unpivot(["dt", "station_id"], list(categories), "category", "value")
        .filter(value.isNotNull())
    )
    order_by = [
        F.when(F.col("category") == "coldest", value).otherwise(-value),
        F.col("station_id"),
    ]
    return (
        top_per_key(candidates, ["dt", "category"], order_by, top_n, "place")
        .join(listings.select("station_id", "station_name"), "station_id", "left")
        .select("dt", "category", "place", "station_id", "station_name", value)
    )


def compute_robust_statistics(
    readings: DataFrame,
    measures: Sequence[str] = ("temperatura", "humidade", "pressao"),
) -> DataFrame:
    """Compute statistics per station and measure after iterating three-sigma clipping to convergence."""
    values = readings.unpivot("station_id", list(measures), "measure", "value").filter(
        F.isnotnull("value")
    )
    return sigma_clip(values, ["station_id", "measure"], "value")


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wind frequency and speed per station and compass point."""
    return aggregate_wind_by_direction(read_current_readings(spark, data_dir))


def daily_wind_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily wind direction and steadiness per station, using vectors as direction codes can't be averaged."""
    return compute_mean_wind_vectors(read_station_hours(spark, data_dir))


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly heating, cooling and growing degree days per station, for energy and crop planning."""
    return compute_degree_days(read_station_hours(spark, data_dir))


def monthly_climate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly climate statistics per station, with network-wide monthly subtotals and a grand total."""
    return rollup_monthly_stats(
        aggregate_station_days(read_station_hours(spark, data_dir))
    )


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten hottest, coldest and wettest stations per day, with station names."""
    station_days = aggregate_station_days(read_station_hours(spark, data_dir))
    return rank_daily_extremes(
        station_days, get_latest_listings(STATION_LOG.read(spark, data_dir))
    )


def clipped_station_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outlier-robust means and bounds of temperature, humidity and pressure per station."""
    return compute_robust_statistics(read_current_readings(spark, data_dir))
