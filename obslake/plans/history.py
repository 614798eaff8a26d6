"""Station history (SCD Type 2) and point-in-time views of station attributes and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obslake.functions.weather import measured
from obslake.operators.checks import Unique, require_checks_pass
from obslake.operators.sequences import join_as_of
from obslake.plans.delivery import STATION_ATTRIBUTES
from obslake.plans.typed_logs import get_daily_listings, read_current_readings
from obslake.sources.inputs import READING_LOG, STATION_LOG
from obslake.sources.warehouse import TableSpec, Warehouse

STATION_HISTORY = TableSpec("dim_station_history", "delivery")


def build_station_history(station_log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a station's name and coordinates were unchanged.

    `valid_to_dt` is exclusive, and null for the current version. Days without a listing do not close a version.
    """
    window = Window.partitionBy("station_id").orderBy("dt")
    attributes = F.struct(*STATION_ATTRIBUTES)
    valid_to = F.lead("dt").over(window)
    return (
        get_daily_listings(station_log)
        .withColumn(
            "is_unchanged", attributes.eqNullSafe(F.lag(attributes).over(window))
        )
        .filter(~F.col("is_unchanged"))
        .select(
            "station_id",
            F.col("dt").alias("valid_from_dt"),
            valid_to.alias("valid_to_dt"),
            *STATION_ATTRIBUTES,
        )
        .withColumn("is_current", F.isnull("valid_to_dt"))
    )


def publish_station_history(warehouse: Warehouse, station_log: DataFrame) -> DataFrame:
    """Overwrite the history table, check that every station has exactly one current row, and return the table."""
    table = warehouse.table(STATION_HISTORY)
    table.replace(build_station_history(station_log))
    history = table.read()
    require_checks_pass(
        history, [Unique(("station_id",), where="is_current")], STATION_HISTORY.name
    )
    return history


def with_listing_as_of(readings: DataFrame, station_log: DataFrame) -> DataFrame:
    """Add the name, coordinates and `listed_dt` of the latest listing on or before each reading's date."""
    listings = get_daily_listings(station_log).select(
        "station_id", F.col("dt").alias("listed_dt"), *STATION_ATTRIBUTES
    )
    return join_as_of(readings, listings, "station_id", "dt", "listed_dt")


def latest_by_ingest_day(reading_log: DataFrame) -> DataFrame:
    """Return each station's latest reading as of the end of every date on which it had data ingested."""
    reading = F.struct("observation_ts", "ingested_at", "temperatura", "prec_acumulada")
    return (
        reading_log.groupBy(
            "station_id", F.col("ingested_at").cast("date").alias("as_of_dt")
        )
        .agg(F.max(reading).alias("latest"))
        .withColumn(
            "latest",
            F.max("latest").over(Window.partitionBy("station_id").orderBy("as_of_dt")),
        )
        .select("station_id", "as_of_dt", "latest.*")
        .withColumns(
            {name: measured(F.col(name)) for name in ("temperatura", "prec_acumulada")}
        )
    )


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 history of station names and coordinates."""
    return publish_station_history(
        Warehouse.scratch(spark), STATION_LOG.read(spark, data_dir)
    )


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each temperature reading with its station's name and coordinates as of the observation date."""
    enriched = with_listing_as_of(
        read_current_readings(spark, data_dir), STATION_LOG.read(spark, data_dir)
    )
    return enriched.select(
        "station_id", "observation_ts", "temperatura", "listed_dt", *STATION_ATTRIBUTES
    )


def replay_latest_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each station's current conditions as of the end of every past ingestion date."""
    return latest_by_ingest_day(READING_LOG.read(spark, data_dir))
