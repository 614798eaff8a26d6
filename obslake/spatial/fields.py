"""Spatial weather fields: gridded temperature interpolation and rain system tracking."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obslake.functions import geo
from obslake.functions.clock import epoch_hour_to_timestamp
from obslake.operators.components import with_component
from obslake.plans.typed_logs import read_station_hours, read_station_positions
from obslake.series.climate import aggregate_station_days
from obslake.session import materialize
from obslake.spatial.neighbourhoods import NEARBY_KM, to_points, find_neighbourhoods

NODES_PER_DEGREE = 4


def compute_grid_weights(
    positions: DataFrame, radius_km: float = NEARBY_KM
) -> DataFrame:
    """Return the grid nodes within `radius_km` of each station, weighted by 1 / max(distance, 1 km)**2.

    Each station is exploded into its few candidate nodes, which avoids a join with the full grid. The
    radius spans more grid columns towards the poles, and all of them if it covers a pole.
    """
    n_columns = 360 * NODES_PER_DEGREE
    pole_row = 90 * NODES_PER_DEGREE
    angular_radius = radius_km / geo.EARTH_RADIUS_KM
    longitude = F.col("longitude")
    latitude = F.col("latitude")
    half_height = math.degrees(angular_radius)
    half_width = F.degrees(
        F.asin(
            F.least(math.sin(angular_radius) / F.cos(F.radians(latitude)), F.lit(1.0))
        )
    )
    grid_rows = F.sequence(
        F.floor((latitude - half_height) * NODES_PER_DEGREE),
        F.ceil((latitude + half_height) * NODES_PER_DEGREE),
    )
    grid_columns = F.when(
        F.abs(latitude) + half_height >= 90, F.sequence(F.lit(0), F.lit(n_columns - 1))
    ).otherwise(
        F.sequence(
            F.floor((longitude - half_width) * NODES_PER_DEGREE),
            F.ceil((longitude + half_width) * NODES_PER_DEGREE),
        )
    )
    wrapped_column = (
        F.pmod(F.col("column") + n_columns // 2, F.lit(n_columns)) - n_columns // 2
    )
    node = geo.make_point(
        F.col("grid_x") / NODES_PER_DEGREE, F.col("grid_y") / NODES_PER_DEGREE
    )
    return (
        positions.withColumn("row", F.explode(grid_rows))
        .filter(F.abs("row") <= pole_row)
        .withColumn("column", F.explode(grid_columns))
        .withColumns(
            {"grid_x": wrapped_column.cast("int"), "grid_y": F.col("row").cast("int")}
        )
        .withColumn(
            "distance", geo.great_circle_km(geo.make_point(longitude, latitude), node)
        )
        .filter(F.col("distance") <= radius_km)
        .select(
            "station_id",
            "grid_x",
            "grid_y",
            (F.greatest("distance", F.lit(1.0)) ** -2).alias("weight"),
        )
    )


def interpolate_daily_means(
    station_hours: DataFrame, positions: DataFrame
) -> DataFrame:
    """Interpolate daily mean temperatures onto the grid using inverse distance weighting."""
    return (
        aggregate_station_days(station_hours)
        .filter(F.isnotnull("temp_avg"))
        .join(compute_grid_weights(positions), "station_id")
        .groupBy("dt", "grid_x", "grid_y")
        .agg(
            F.count("*").alias("n_stations"),
            (F.sum(F.col("temp_avg") * F.col("weight")) / F.sum("weight")).alias(
                "temp_avg"
            ),
        )
    )


def connected_rain(
    station_hours: DataFrame, positions: DataFrame, radius_km: float = NEARBY_KM
) -> DataFrame:
    """Return one row per connected component of rainy station-hours, linked by consecutive hours and proximity.

    Stations in a clique that report rain in the same hour are always connected, so the graph needs only
    one node per clique and run of hours. A run continues while at least one of the clique's stations
    reports rain in both the current and the previous hour.
    """
    neighbourhoods = find_neighbourhoods(to_points(positions), radius_km)
    hour_no = F.col("hour_no")
    rain = F.col("prec_acumulada")
    was_wet = (
        F.lag(hour_no)
        .over(Window.partitionBy("station_id").orderBy(hour_no))
        .eqNullSafe(hour_no - 1)
    )
    wet_hours = station_hours.filter(rain > 0).select(
        "station_id", hour_no, rain, was_wet.alias("was_wet")
    )
    wet_hours = materialize(wet_hours.join(neighbourhoods.stations, "station_id"))

    run_start = F.max(F.when(~F.col("continues"), hour_no)).over(
        Window.partitionBy("clique").orderBy(hour_no)
    )
    rain_runs = materialize(
        wet_hours.groupBy("clique", hour_no)
        .agg(F.bool_or("was_wet").alias("continues"))
        .select(
            "clique",
            hour_no,
            F.struct(run_start.alias("start"), "clique").alias("stretch"),
        )
    )
    # Force sort-merge joins: `rain_runs` and `wet_hours` compress so well that Spark would broadcast millions of rows.
    edges = neighbourhoods.links(wet_hours, hour_no).toDF(
        "hour_no", "clique_a", "clique_b"
    )
    for endpoint in ("a", "b"):
        nodes = rain_runs.toDF(f"clique_{endpoint}", "hour_no", endpoint)
        edges = edges.join(nodes.hint("merge"), [f"clique_{endpoint}", "hour_no"])
    station_stats = (
        wet_hours.join(
            with_component(rain_runs, "stretch", edges).hint("merge"),
            ["clique", "hour_no"],
        )
        .groupBy("component", "station_id")
        .agg(
            F.min(hour_no).alias("first"),
            F.max(hour_no).alias("last"),
            F.count("*").alias("n_hours"),
            F.sum(rain).alias("total"),
            F.max(rain).alias("peak"),
        )
    )
    systems = station_stats.groupBy("component").agg(
        epoch_hour_to_timestamp(F.min("first")).alias("first_hour"),
        F.min_by("station_id", F.struct("first", "station_id")).alias(
            "first_station_id"
        ),
        epoch_hour_to_timestamp(F.max("last")).alias("last_hour"),
        F.sum("n_hours").alias("n_station_hours"),
        F.count("*").alias("n_stations"),
        F.sum("total").alias("prec_sum"),
        F.max("peak").alias("prec_max"),
    )
    return systems.drop("component")


def daily_temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations' daily mean temperatures interpolated onto a quarter-degree grid."""
    return interpolate_daily_means(
        read_station_hours(spark, data_dir), read_station_positions(spark, data_dir)
    )


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration, extent and precipitation of each rain system that crossed the network."""
    return connected_rain(
        read_station_hours(spark, data_dir), read_station_positions(spark, data_dir)
    )
