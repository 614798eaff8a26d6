"""Audit of station coordinates, which propagate to the dimension and the maps without validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions import geo
from obslake.operators.latest import latest_per_key
from obslake.plans.typed_logs import get_daily_listings
from obslake.sources.inputs import STATION_LOG


def find_suspect_positions(
    station_log: DataFrame, tolerance_km: float = 1.0
) -> DataFrame:
    """Return daily listings with suspect coordinates, along with the station's most frequent valid position.

    `problem` is the first match among `missing`, `swapped`, `off_globe`, `zero` (both coordinates), and
    `elsewhere` (more than `tolerance_km` from the most frequent position).
    """
    longitude = F.col("longitude")
    latitude = F.col("latitude")
    usual_longitude = F.col("usual_longitude")
    usual_latitude = F.col("usual_latitude")
    is_zero = (longitude == 0) & (latitude == 0)
    is_in_bounds = geo.is_valid_position(longitude, latitude)
    listings = get_daily_listings(station_log)
    position_counts = (
        listings.filter(is_in_bounds & ~is_zero)
        .groupBy(
            "station_id",
            longitude.alias("usual_longitude"),
            latitude.alias("usual_latitude"),
        )
        .agg(F.count("*").alias("n_days"), F.max("dt").alias("last_dt"))
    )
    distance = geo.great_circle_km(
        geo.make_point(longitude, latitude),
        geo.make_point(usual_longitude, usual_latitude),
    )
    problem = (
        F.when(longitude.isNull() | latitude.isNull(), "missing")
        .when(
            (longitude == usual_latitude)
            & (latitude == usual_longitude)
            & (longitude != latitude),
            "swapped",
        )
        .when(~is_in_bounds, "off_globe")
        .when(is_zero, "zero")
        .when(distance > tolerance_km, "elsewhere")
    )
    return (
        listings.join(
            latest_per_key(position_counts, ["station_id"], ["n_days", "last_dt"]),
            "station_id",
            "left",
        )
        .select(
            "station_id",
            "dt",
            problem.alias("problem"),
            longitude,
            latitude,
            usual_longitude,
            usual_latitude,
        )
        .dropna(subset=["problem"])
    )


def station_position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listings with missing, swapped, invalid or displaced coordinates, and the likely correct values."""
    return find_suspect_positions(STATION_LOG.read(spark, data_dir))
