"""Detect and correct persistent level shifts in station temperatures, e.g. after a sensor swap or relocation.

Nearby stations share the same weather but not the same sensor bias, so a break appears as a change point
in the difference between a station's daily mean and its neighbours' mean.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obslake.functions.weather import implausible_to_null
from obslake.operators.latest import top_per_key
from obslake.operators.sequences import find_change_point
from obslake.plans.typed_logs import read_station_hours, read_station_positions
from obslake.series.climate import compute_full_day_means
from obslake.session import materialize, release
from obslake.spatial.neighbourhoods import (
    NEARBY_KM,
    Neighbourhoods,
    to_points,
    count_and_sum_neighbours,
    find_neighbourhoods,
)

# Attribute a shift to the station if it exceeds this multiple of the combined spillover from its neighbours' shifts.
_ECHO_MARGIN = 3.0


def find_likeliest_shifts(
    station_hours: DataFrame, positions: DataFrame, min_days: int = 10
) -> DataFrame:
    """Return the date and size of each station's most likely level shift relative to its neighbours.

    Stations with fewer than `min_days` comparable days are excluded.
    """
    neighbourhoods = find_neighbourhoods(to_points(positions), NEARBY_KM)
    neighbour_stats = _with_neighbour_mean(
        materialize(compute_full_day_means(station_hours)),
        neighbourhoods,
        F.col("temp_avg"),
    )
    differences = neighbour_stats.filter(F.col("n_neighbours") > 0).withColumn(
        "difference", F.col("temp_avg") - F.col("neighbour_mean")
    )
    return (
        find_change_point(differences, ["station_id"], "dt", "difference", min_side=3)
        .filter(F.col("n_rows") >= min_days)
        .select(
            "station_id",
            F.col("n_rows").alias("n_days"),
            F.col("dt").alias("break_dt"),
            "shift",
        )
    )


def homogenise(
    station_hours: DataFrame,
    positions: DataFrame,
    min_shift: float = 1.0,
    min_t_value: float = 6.0,
    min_segment_days: int = 4,
) -> DataFrame:
    """Adjust daily mean temperatures so that each station's earlier segments match the level of its latest one.

    Each iteration compares every station with its neighbours' current adjusted values, re-estimates its
    segment levels, and splits at most one of its segments. A shift is significant if it is at least
    `min_shift` degrees and `min_t_value` standard errors. Shifts also spill over weakly into nearby
    stations' differences, so one is accepted only if it is the strongest in its neighbourhood or too large
    to be the combined spillover of the others. This lets dense areas converge in as few iterations as
    sparse ones. Iteration stops when no significant shift remains.

    Returns `station_id`, `dt`, `temp_avg`, `adjustment`, `temp_homogenised`, `segment` (zero-based) and
    `is_break`, which is true on the first day of each later segment. Attributing a shift to a station
    requires at least two neighbours; stations with fewer are returned unadjusted.
    """
    neighbourhoods = find_neighbourhoods(to_points(positions), NEARBY_KM)
    days = materialize(
        compute_full_day_means(
            station_hours.withColumn("temperatura", implausible_to_null("temperatura"))
        )
    )
    initial_columns = {"segment": F.lit(0), "adjustment": F.lit(0.0)}
    series = materialize(
        _remove_station_offsets(days, neighbourhoods).withColumns(initial_columns)
    )
    while True:
        series = materialize(
            _recompute_adjustments(series, neighbourhoods), replacing=series
        )
        change_points = materialize(
            _find_significant_change_points(
                series, min_shift, min_t_value, min_segment_days
            )
        )
        if change_points.isEmpty():
            break
        segment = F.col("segment") + F.zeroifnull(
            (F.col("dt") >= F.col("break_dt")).cast("int")
        )
        breaks = materialize(_without_echoes(change_points, neighbourhoods))
        resegmented = (
            series.join(breaks, "station_id", "left")
            .withColumn("segment", segment)
            .drop("break_dt")
        )
        # Adjust the new segments first so that their shifts do not spill over into the next comparison.
        series = materialize(_with_adjustment(resegmented), replacing=series)
        release(change_points, breaks)

    previous_segment = F.lag("segment", default=0).over(
        Window.partitionBy("station_id").orderBy("dt")
    )
    return (
        days.join(series, ["station_id", "dt"], "left")
        .fillna(0, subset=["segment", "adjustment"])
        .select(
            *days.columns,
            "adjustment",
            (F.col("temp_avg") + F.col("adjustment")).alias("temp_homogenised"),
            "segment",
            (F.col("segment") != previous_segment).alias("is_break"),
        )
    )


def sensor_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's most likely temperature level shift relative to stations within 30 km."""
    return find_likeliest_shifts(
        read_station_hours(spark, data_dir), read_station_positions(spark, data_dir)
    )


def homogenise_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily temperature series, corrected for artificial breaks."""
    return homogenise(
        read_station_hours(spark, data_dir), read_station_positions(spark, data_dir)
    )


def _with_neighbour_mean(
    days: DataFrame, neighbourhoods: Neighbourhoods, value: Column
) -> DataFrame:
    """Add the count and mean `value` of the neighbours with data on the same date."""
    stats_schema = "n_neighbours long, total double"
    neighbour_stats = neighbourhoods.summarise(
        days, F.unix_date("dt"), value, _count_and_total, stats_schema
    )
    return neighbour_stats.withColumn(
        "neighbour_mean", F.try_divide("total", "n_neighbours")
    ).drop("total")


def _count_and_total(
    _own: np.ndarray, values: np.ndarray, near: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return count_and_sum_neighbours(values, near)


def _neighbour_max(
    _own: np.ndarray, values: np.ndarray, near: np.ndarray
) -> tuple[np.ndarray]:
    return (np.where(near[:, :, None], values, -np.inf).max(axis=1),)


def _remove_station_offsets(
    days: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Return the daily temperature minus the station's mean offset from its neighbourhood as `value`.

    This prevents an outage at a consistently cold neighbour from looking like a level shift.
    """
    neighbour_stats = _with_neighbour_mean(days, neighbourhoods, F.col("temp_avg"))
    n_neighbours = F.col("n_neighbours")
    daily_offset = (
        F.zeroifnull(F.col("temp_avg") - F.col("neighbour_mean"))
        * n_neighbours
        / (n_neighbours + 1)
    )
    mean_offset = F.avg(daily_offset).over(Window.partitionBy("station_id"))
    return neighbour_stats.select(
        "station_id", "dt", (F.col("temp_avg") - mean_offset).alias("value")
    )


def _recompute_adjustments(
    series: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Recompute each day's `difference` from the adjusted neighbour mean, then update its `adjustment`."""
    neighbour_stats = _with_neighbour_mean(
        series, neighbourhoods, F.col("value") + F.col("adjustment")
    )
    difference = F.when(
        F.col("n_neighbours") >= 2, F.col("value") - F.col("neighbour_mean")
    )
    return (
        _with_adjustment(neighbour_stats.withColumn("difference", difference))
        .withColumn(
            "usual_neighbours",
            F.avg("n_neighbours").over(Window.partitionBy("station_id")),
        )
        .drop("n_neighbours", "neighbour_mean")
    )


def _with_adjustment(series: DataFrame) -> DataFrame:
    """Set the `adjustment` that aligns each segment's mean `difference` with the station's latest segment."""
    latest_level = F.max_by("level", "segment").over(Window.partitionBy("station_id"))
    return (
        series.repartition("station_id")
        .withColumn(
            "level",
            F.avg("difference").over(Window.partitionBy("station_id", "segment")),
        )
        .withColumn("adjustment", F.zeroifnull(latest_level - F.col("level")))
        .drop("level")
    )


def _find_significant_change_points(
    series: DataFrame, min_shift: float, min_t_value: float, min_days: int
) -> DataFrame:
    """Return each station's strongest change point, across all segments, that meets `min_shift` and `min_t_value`."""
    explained = F.col("explained")
    abs_shift = F.abs("shift")
    is_significant = explained * (F.col("n_rows") - 2) >= min_t_value**2 * F.col(
        "unexplained"
    )
    segment_keys = ["station_id", "usual_neighbours", "segment"]
    candidates = find_change_point(
        series.dropna(subset=["difference"]), segment_keys, "dt", "difference", min_days
    )
    change_points = candidates.filter(is_significant & (abs_shift >= min_shift))
    return top_per_key(
        change_points, ["station_id"], [explained.desc(), F.asc("dt")], 1, "place"
    )


def _without_echoes(steps: DataFrame, neighbourhoods: Neighbourhoods) -> DataFrame:
    """Drop change points that could be spillover from neighbours, returning `station_id` and `break_dt`.

    A change point that is the strongest in its neighbourhood is always kept.
    """
    explained = F.col("explained")
    abs_shift = F.abs("shift")
    constant_slot = F.lit(0)
    neighbour_stats = neighbourhoods.summarise(
        steps,
        constant_slot,
        abs_shift,
        _count_and_total,
        "n_steps long, others_size double",
    )
    spillover = F.col("others_size") / F.col("usual_neighbours")
    return (
        neighbourhoods.summarise(
            neighbour_stats,
            constant_slot,
            explained,
            _neighbour_max,
            "strongest_other double",
        )
        .filter(
            (explained >= F.col("strongest_other"))
            | (abs_shift > _ECHO_MARGIN * spillover)
        )
        .select("station_id", F.col("dt").alias("break_dt"))
    )
