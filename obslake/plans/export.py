"""Export of current conditions as GeoJSON features, in the same format as the station feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions.clock import format_iso_time, parse_iso_time
from obslake.plans.curated import latest_entries
from obslake.plans.delivery import enriched_facts, hourly_facts
from obslake.plans.models import DIM_STATION, derive_model, make_raw_log_reader
from obslake.plans.unpack import extract_observation_entries
from obslake.session import materialize
from obslake.sources.warehouse import TableSpec, Warehouse

FEATURE_EXPORT = TableSpec("latest_features", "export", file_format="text")
FEATURE_SCHEMA = (
    "type string, geometry struct<type: string, coordinates: array<double>>, "
    "properties struct<idEstacao: bigint, localEstacao: string, time: string, temperatura: double, "
    "wind_dir_label: string, has_precip: boolean>"
)


def to_geojson_lines(latest: DataFrame) -> DataFrame:
    """Serialize each station as one line of GeoJSON. The geometry is null if either coordinate is null."""
    point = F.struct(
        F.lit("Point").alias("type"),
        F.array("longitude", "latitude").alias("coordinates"),
    )
    properties = F.struct(
        F.col("station_id").alias("idEstacao"),
        F.col("station_name").alias("localEstacao"),
        format_iso_time(F.col("ts_hour")).alias("time"),
        "temperatura",
        "wind_dir_label",
        "has_precip",
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.when(F.isnotnull("longitude") & F.isnotnull("latitude"), point).alias(
            "geometry"
        ),
        properties.alias("properties"),
    )
    return latest.select(
        F.to_json(feature, {"ignoreNullFields": "false"}).alias("value")
    )


def export_features(warehouse: Warehouse, latest: DataFrame) -> str:
    """Overwrite the export with `latest` as UTF-8 JSON Lines and return the output directory."""
    table = warehouse.table(FEATURE_EXPORT)
    table.replace(to_geojson_lines(latest))
    return table.folders()[0]


def read_features(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export into a DataFrame with the column names of the current-conditions table."""
    properties = F.col("properties")
    coordinates = F.col("geometry.coordinates")
    return (
        spark.read.schema(FEATURE_SCHEMA)
        .json(export_dir, mode="FAILFAST", encoding="UTF-8")
        .select(
            properties["idEstacao"].alias("station_id"),
            properties["localEstacao"].alias("station_name"),
            F.get(coordinates, 0).alias("longitude"),
            F.get(coordinates, 1).alias("latitude"),
            parse_iso_time(properties["time"]).alias("ts_hour"),
            "properties.temperatura",
            "properties.wind_dir_label",
            "properties.has_precip",
        )
    )


def export_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each station's current conditions as a GeoJSON feature, then read back and return the export."""
    read_raw_log = make_raw_log_reader(spark, data_dir)
    hourly = hourly_facts(
        latest_entries(extract_observation_entries(read_raw_log("observations")))
    )
    latest = enriched_facts(
        hourly, materialize(derive_model(DIM_STATION, read_raw_log))
    )
    return read_features(spark, export_features(Warehouse.scratch(spark), latest))
