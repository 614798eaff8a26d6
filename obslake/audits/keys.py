"""Not-null, uniqueness and referential integrity audits, with the detail needed to act on a failure."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions.weather import MEASURES, MISSING_SENTINEL
from obslake.plans.curated import READING_KEY
from obslake.plans.models import (
    DIM_STATION,
    FACT_HOURLY,
    derive_model,
    make_raw_log_reader,
)
from obslake.sources.inputs import READING_LOG, STATION_LOG


def profile_nulls(
    df: DataFrame, table_name: str, sentinel_cols: Collection[str]
) -> DataFrame:
    """Count nulls in every column and missing-value sentinels in `sentinel_cols`, in a single pass."""

    def profile_column(name: str) -> Column:
        n_sentinel = (
            F.count_if(F.col(name) == MISSING_SENTINEL)
            if name in sentinel_cols
            else F.lit(0).cast("bigint")
        )
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(name)).alias("n_null"),
            n_sentinel.alias("n_sentinel"),
        )

    profiles = df.agg(F.array(*map(profile_column, df.columns)).alias("profiles"))
    return profiles.select(F.inline("profiles")).withColumn(
        "passed", F.col("n_null") == 0
    )


def find_duplicate_readings(reading_log: DataFrame) -> DataFrame:
    """Find duplicate reading keys and count their rows, loads and distinct sets of measure values.

    `n_contents` > 1 indicates a conflict. A load has one set of values per key, so load counts are additive.
    """
    return (
        reading_log.groupBy(*READING_KEY, *MEASURES)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("ingested_at").alias("n_loads"),
        )
        .groupBy(*READING_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_loads").alias("n_loads"),
            F.count("*").alias("n_contents"),
        )
        .filter(F.col("n_rows") > 1)
    )


def find_unmatched_stations(
    fact_hourly: DataFrame, dim_station: DataFrame
) -> DataFrame:
    """Find stations missing from the dimension (`unlisted`) or from the hourly facts (`silent`)."""
    reporting_stations = fact_hourly.groupBy("station_id").agg(
        F.count("*").alias("n_observations"),
        F.min("ts_hour").alias("first_ts"),
        F.max("ts_hour").alias("last_ts"),
    )
    listed_stations = dim_station.select(
        F.col("station_id").cast("bigint"),
        "station_name",
        F.lit(True).alias("is_listed"),
    )
    problem = F.when(F.isnull("is_listed"), "unlisted").when(
        F.isnull("n_observations"), "silent"
    )
    return (
        reporting_stations.join(listed_stations, "station_id", "full")
        .select(
            "station_id",
            problem.alias("problem"),
            "n_observations",
            "first_ts",
            "last_ts",
            "station_name",
        )
        .dropna(subset=["problem"])
        .fillna({"n_observations": 0})
    )


def not_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null test on every typed log column and count the missing-value sentinels it cannot detect."""
    reading_profile = profile_nulls(
        READING_LOG.read(spark, data_dir), READING_LOG.name, MEASURES
    )
    station_profile = profile_nulls(
        STATION_LOG.read(spark, data_dir), STATION_LOG.name, ("longitude", "latitude")
    )
    return reading_profile.unionByName(station_profile)


def unique_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test uniqueness on station and timestamp, distinguishing harmless duplicates from conflicting versions."""
    return find_duplicate_readings(READING_LOG.read(spark, data_dir))


def station_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stations present in the hourly facts or the station dimension, but not both."""
    raw_log_reader = make_raw_log_reader(spark, data_dir)
    return find_unmatched_stations(
        derive_model(FACT_HOURLY, raw_log_reader),
        derive_model(DIM_STATION, raw_log_reader),
    )
