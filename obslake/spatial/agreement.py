"""Spatial outlier detection and pairwise correlation for the hourly temperatures of nearby stations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obslake.functions.clock import hour_of_day, epoch_hour_to_timestamp
from obslake.functions.geo import great_circle_km
from obslake.functions.numbers import clamp
from obslake.operators.parallelism import spread
from obslake.plans.typed_logs import read_station_hours, read_station_positions
from obslake.session import materialize
from obslake.spatial.neighbourhoods import (
    NEARBY_KM,
    to_points,
    count_and_sum_neighbours,
    find_neighbourhoods,
)

# Clip departures during screening so that one extreme value cannot make all its neighbours outlier candidates.
_SCREEN_CAP = 50.0
_SCREEN_TOLERANCE = 1e-3


def disagreeing_hours(
    station_hours: DataFrame,
    positions: DataFrame,
    radius_km: float = NEARBY_KM,
    tolerance: float = 8.0,
    min_neighbours: int = 3,
) -> DataFrame:
    """Return hours whose departure from the station mean differs from the neighbours' median by more than `tolerance`.

    The median is always within one standard deviation of the mean, so sums over the neighbours safely rule out
    most hours. The exact median is computed only for the remaining candidates.
    """

    def compute_outlier_medians(
        targets: np.ndarray, values: np.ndarray, adjacency: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        clipped = values.clip(-_SCREEN_CAP, _SCREEN_CAP)
        counts, totals = count_and_sum_neighbours(clipped, adjacency)
        mean = totals / counts.clip(min=1)
        mean_square = adjacency @ np.nan_to_num(clipped**2) / counts.clip(min=1)
        stddev_bound = np.sqrt(np.abs(mean_square - mean**2)) + _SCREEN_TOLERANCE
        may_be_cold = mean + stddev_bound >= np.minimum(
            targets + tolerance, _SCREEN_CAP
        )
        may_be_warm = mean - stddev_bound <= np.maximum(
            targets - tolerance, -_SCREEN_CAP
        )
        medians = np.full(targets.shape, np.nan)
        for station, hour in np.argwhere(
            (counts >= min_neighbours) & (may_be_cold | may_be_warm)
        ):
            medians[station, hour] = np.nanmedian(values[adjacency[station], hour])
        return counts, np.where(np.abs(targets - medians) > tolerance, medians, np.nan)

    station_mean = F.avg("temperatura").over(Window.partitionBy("station_id"))
    departures = station_hours.filter(F.isnotnull("temperatura")).select(
        "station_id",
        "hour_no",
        "temperatura",
        (F.col("temperatura") - station_mean).alias("departure"),
    )
    summary_schema = "n_neighbours long, neighbour_median double"
    return (
        find_neighbourhoods(to_points(positions), radius_km)
        .summarise(
            departures,
            F.col("hour_no"),
            F.col("departure"),
            compute_outlier_medians,
            summary_schema,
        )
        .withColumn("ts_hour", epoch_hour_to_timestamp(F.col("hour_no")))
        .select(
            "station_id",
            "ts_hour",
            "temperatura",
            "departure",
            "n_neighbours",
            "neighbour_median",
        )
    )


def compute_pair_correlations(
    station_hours: DataFrame,
    positions: DataFrame,
    radius_km: float = NEARBY_KM,
    min_hours: int = 24,
) -> DataFrame:
    """Compute temperature correlation and mean absolute difference for nearby station pairs over their shared hours.

    The output is per pair, so pairs are enumerated explicitly. Each station-day is packed into an array of 24
    values, which cuts the rows joined by a factor of 24. The arrays are exploded only for the aggregation.
    """
    points = to_points(positions)
    pairs = (
        find_neighbourhoods(points, radius_km)
        .pairs()
        .join(points.toDF("station_a", "a"), "station_a")
        .join(points.toDF("station_b", "b"), "station_b")
        .select(
            "station_a",
            "station_b",
            great_circle_km(F.col("a"), F.col("b")).alias("distance_km"),
        )
    )
    hourly_array = F.array(
        *(
            F.max(F.when(F.col("slot") == hour, F.col("temperatura")))
            for hour in range(24)
        )
    )
    non_null_df = station_hours.filter(F.isnotnull("temperatura")).withColumn(
        "slot", hour_of_day(F.col("hour_no"))
    )
    station_days = spread(
        materialize(
            non_null_df.groupBy("station_id", "dt").agg(hourly_array.alias("day"))
        )
    )

    a, b = F.col("a"), F.col("b")
    # Compare min and max, because merging partial aggregates can give a constant series a tiny nonzero variance.
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    correlation = F.when(
        both_vary, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    )
    return (
        station_days.toDF("station_a", "dt", "a")
        .join(spread(materialize(pairs)), "station_a")
        .join(station_days.toDF("station_b", "dt", "b"), ["station_b", "dt"])
        .select(*pairs.columns, F.inline(F.arrays_zip("a", "b")))
        .filter(a.isNotNull() & b.isNotNull())
        .groupBy(*pairs.columns)
        .agg(
            F.count("*").alias("n_hours"),
            clamp(correlation, -1, 1).alias("correlation"),
            F.avg(F.abs(a - b)).alias("mean_abs_diff"),
        )
        .filter(F.col("n_hours") >= min_hours)
    )


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly temperatures that are outliers relative to stations within 30 km in the same hour."""
    return disagreeing_hours(
        read_station_hours(spark, data_dir), read_station_positions(spark, data_dir)
    )


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate temperatures between stations within 30 km to identify redundant and anomalous stations."""
    return compute_pair_correlations(
        read_station_hours(spark, data_dir), read_station_positions(spark, data_dir)
    )
