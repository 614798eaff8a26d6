"""The delivery layer: pure transformations that build the station dimension and the four fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslake.functions.numbers import sentinel_to_null
from obslake.functions.weather import MISSING_SENTINEL, WIND_CODE, compass_point, is_wet
from obslake.operators.latest import latest_per_key
from obslake.operators.lookup import left_lookup

STATION_ATTRIBUTES = ("station_name", "longitude", "latitude")

# Column order of the measures in the fact tables.
_FACT_MEASURES = (
    "temperatura",
    "humidade",
    "pressao",
    "radiacao",
    "prec_acumulada",
    "intensidade_vento",
    "intensidade_vento_km",
    "id_direcc_vento",
)


def station_dimension(stations: DataFrame) -> DataFrame:
    """Build one current row per curated station. No history is kept (SCD Type 1), so `valid_to_dt` is always null."""
    return latest_per_key(
        stations, ["station_id"], ["dt", "ingested_at", *STATION_ATTRIBUTES]
    ).select(
        "station_id",
        *STATION_ATTRIBUTES,
        F.col("dt").alias("valid_from_dt"),
        F.lit(None).cast("date").alias("valid_to_dt"),
        F.lit(True).alias("is_current"),
    )


def hourly_facts(observations: DataFrame) -> DataFrame:
    """Build hourly facts, replacing missing-value sentinels with null. Timestamps are not truncated to the hour."""
    return observations.select(
        "ingested_at",
        F.col("observation_ts").alias("ts_hour"),
        "dt",
        F.col("hour_of_day").alias("hour"),
        "station_id",
        *(
            sentinel_to_null(F.col(name), MISSING_SENTINEL).alias(name)
            for name in _FACT_MEASURES
        ),
    )


def enriched_facts(hourly: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add station name, coordinates, compass point and rain flag to hourly facts. Unmatched stations are kept."""
    stations = dimension.select("station_id", *STATION_ATTRIBUTES)
    return left_lookup(hourly, stations, "station_id", grouped_by=["dt"]).withColumns(
        {
            "wind_dir_label": compass_point(F.col(WIND_CODE)),
            "has_precip": is_wet(F.col("prec_acumulada")),
        }
    )


def daily_facts(readings: DataFrame) -> DataFrame:
    """Aggregate readings by date and station. `hours_present` counts rows, including all-null and sub-hourly ones."""
    return readings.groupBy("dt", "station_id").agg(
        F.count("*").alias("hours_present"),
        F.avg("temperatura").alias("temp_avg"),
        F.min("temperatura").alias("temp_min"),
        F.max("temperatura").alias("temp_max"),
        F.sum("prec_acumulada").alias("prec_sum"),
        F.avg("intensidade_vento").alias("wind_avg"),
        F.avg("humidade").alias("hum_avg"),
        F.avg("pressao").alias("pressure_avg"),
        F.sum("radiacao").alias("radiation_sum"),
    )


def latest_facts(enriched: DataFrame) -> DataFrame:
    """Return each station's most recent observation. A late correction to an earlier hour never replaces it."""
    return latest_per_key(
        enriched, ["station_id"], ["ts_hour", "ingested_at"]
    ).withColumn("rn", F.lit(1))
