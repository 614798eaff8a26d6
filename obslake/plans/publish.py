"""Entry points that publish models from a data directory to a new warehouse and return the output."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from obslake.plans.curated import (
    STG_OBSERVATIONS,
    STG_STATIONS,
    CurationRules,
    curated_observations,
)
from obslake.plans.models import (
    DIM_STATION,
    FACT_DAILY,
    FACT_ENRICHED,
    FACT_HOURLY,
    FACT_LATEST,
    MODEL_NAMES,
    MODELS,
    make_raw_log_reader,
    select_models,
)
from obslake.plans.rebuild import RebuildBlockedError, rebuild, rebuild_report
from obslake.sources.inputs import OBSERVATIONS_RAW
from obslake.sources.warehouse import TableSpec, Warehouse

_log = logging.getLogger(__name__)


def curate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest typed reading per station and timestamp, quarantining invalid data."""
    return _publish(spark, data_dir, STG_OBSERVATIONS)


def curate_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest row per station from each day's latest station list."""
    return _publish(spark, data_dir, STG_STATIONS)


def dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the station dimension: one current row per station."""
    return _publish(spark, data_dir, DIM_STATION)


def fact_observation_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the observations with the missing-value sentinel replaced by null."""
    return _publish(spark, data_dir, FACT_HOURLY)


def fact_observation_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the observations enriched with station name, coordinates, compass point and rain flag."""
    return _publish(spark, data_dir, FACT_ENRICHED)


def fact_station_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily weather summary for each station."""
    return _publish(spark, data_dir, FACT_DAILY)


def fact_station_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish current conditions: the latest enriched observation for each station."""
    return _publish(spark, data_dir, FACT_LATEST)


def curate_with_null_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate observations, keeping JSON nulls as empty readings to expose non-reporting stations and retractions."""
    return curated_observations(
        OBSERVATIONS_RAW.read(spark, data_dir), keep_null_entries=True
    )


def rebuild_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate all seven models, and report table metrics and check results for each."""
    warehouse = Warehouse.scratch(spark)
    report = rebuild_report(
        warehouse, rebuild(warehouse, make_raw_log_reader(spark, data_dir))
    )
    return report.select(
        "model",
        "layer",
        "row_count",
        "n_stations",
        "null_cells",
        "checks_run",
        "checks_failed",
    )


def rebuild_blocked_by_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild without filtering out invalid station keys, and report which models passed, failed or were skipped."""
    warehouse = Warehouse.scratch(spark)
    try:
        results = rebuild(
            warehouse,
            make_raw_log_reader(spark, data_dir),
            rules=CurationRules(keep_bad_station_keys=True),
        )
    except RebuildBlockedError as exc:
        _log.warning("Rebuild stopped: %s", exc)
        results = exc.outcomes
    return rebuild_report(warehouse, results).select(
        "model", "status", "row_count", "failing_rows"
    )


def rebuild_resume_after_stop(
    spark: SparkSession, data_dir: str, stop_after: str = FACT_HOURLY.name
) -> DataFrame:
    """Rebuild through `stop_after`, resume in a second attempt, and report which attempt wrote each table."""
    warehouse = Warehouse.scratch(spark)
    raw_logs = make_raw_log_reader(spark, data_dir)
    rebuild(
        warehouse,
        raw_logs,
        MODELS[: MODEL_NAMES.index(stop_after) + 1],
        run_id="resumed",
    )
    report = rebuild_report(warehouse, rebuild(warehouse, raw_logs, run_id="resumed"))
    return report.select("model", "attempt", "row_count", "n_stations", "null_cells")


def _publish(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    rebuild(
        warehouse,
        make_raw_log_reader(spark, data_dir),
        select_models([table.name], with_upstream=True),
    )
    return warehouse.table(table).read()
