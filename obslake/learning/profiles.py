"""Station profiles: climate clusters and daily temperature cycles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obslake.functions.clock import hour_of_day
from obslake.learning.kmeans import fit_kmeans, standardise
from obslake.plans.typed_logs import read_station_hours
from obslake.session import materialize


def cluster_station_climates(
    station_hours: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Return each station's mean temperature, daily range and humidity, and its k-means `cluster` on those features."""
    daily_df = station_hours.groupBy("station_id", "dt").agg(
        (F.max("temperatura") - F.min("temperatura")).alias("range"),
        F.sum("temperatura").alias("temp_sum"),
        F.count("temperatura").alias("temp_hours"),
        F.sum("humidade").alias("hum_sum"),
        F.count("humidade").alias("hum_hours"),
    )
    features = {
        "temp_avg": F.try_divide(F.sum("temp_sum"), F.sum("temp_hours")),
        "range_avg": F.avg("range"),
        "hum_avg": F.try_divide(F.sum("hum_sum"), F.sum("hum_hours")),
    }
    means_df = daily_df.groupBy("station_id").agg(
        *(mean.alias(name) for name, mean in features.items())
    )
    stations_df = materialize(means_df.dropna())
    return stations_df.withColumn(
        "cluster",
        fit_kmeans(stations_df, standardise(stations_df, list(features)), num_clusters),
    )


def fit_daily_cycles(station_hours: DataFrame, min_hours_of_day: int = 12) -> DataFrame:
    """Fit an intercept and one 24-hour harmonic to each station's temperature by least squares.

    With two regressors there is a closed-form solution in terms of covariances, so all stations are fitted
    at once. The RMSE is computed directly from the residuals, which keeps it accurate for a perfect fit.
    """
    station_window = Window.partitionBy("station_id")
    hour = hour_of_day(F.col("hour_no"))
    temperature = F.col("temperatura")
    cos = F.col("cos")
    sin = F.col("sin")
    covariance_pairs = {
        "cc": (cos, cos),
        "ss": (sin, sin),
        "cs": (cos, sin),
        "cy": (cos, temperature),
        "sy": (sin, temperature),
    }
    moments = {name: F.covar_pop(*pair) for name, pair in covariance_pairs.items()} | {
        "mean": F.avg(temperature),
        "mean_cos": F.avg(cos),
        "mean_sin": F.avg(sin),
        "hours_seen": F.bit_or(F.call_function("shiftleft", F.lit(1), hour)),
    }
    cc, ss, cs, cy, sy = map(F.col, covariance_pairs)
    determinant = cc * ss - cs * cs
    intercept = F.col("level")
    cos_coef = F.col("cos_coef")
    sin_coef = F.col("sin_coef")
    return (
        station_hours.filter(temperature.isNotNull())
        .withColumns(
            {
                "cos": F.cos(hour * (2 * math.pi / 24)),
                "sin": F.sin(hour * (2 * math.pi / 24)),
            }
        )
        .withColumns(
            {name: moment.over(station_window) for name, moment in moments.items()}
        )
        .filter(F.bit_count("hours_seen") >= min_hours_of_day)
        .withColumns(
            {
                "cos_coef": (cy * ss - sy * cs) / determinant,
                "sin_coef": (sy * cc - cy * cs) / determinant,
            }
        )
        .withColumn(
            "level",
            F.col("mean") - cos_coef * F.col("mean_cos") - sin_coef * F.col("mean_sin"),
        )
        .groupBy("station_id")
        .agg(
            F.count("*").alias("n_hours"),
            *(F.first(name).alias(name) for name in ("level", "cos_coef", "sin_coef")),
            F.first(F.hypot(cos_coef, sin_coef)).alias("amplitude"),
            F.sqrt(
                F.avg((temperature - intercept - cos_coef * cos - sin_coef * sin) ** 2)
            ).alias("rmse"),
        )
    )


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stations into four climate types by mean temperature, daily temperature range and humidity."""
    return cluster_station_climates(read_station_hours(spark, data_dir))


def daily_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level, amplitude and harmonic coefficients of each station's daily temperature cycle."""
    return fit_daily_cycles(read_station_hours(spark, data_dir))
