"""Definitions of the seven models: target tables, upstream dependencies and data quality checks."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from obslake.operators.checks import Check, NotNull, Unique, require_checks_pass
from obslake.plans import delivery
from obslake.plans.curated import (
    STG_OBSERVATIONS,
    STG_STATIONS,
    CurationRules,
    curated_observations,
    curated_stations,
    publish_observations,
    publish_stations,
)
from obslake.sources.inputs import OBSERVATIONS_RAW, STATIONS_RAW
from obslake.sources.warehouse import TableSpec, Warehouse

DIM_STATION = TableSpec("dim_station", "delivery")
FACT_HOURLY = TableSpec(
    "fact_observation_hourly", "delivery", by_day=True, by_station=True
)
FACT_ENRICHED = TableSpec(
    "fact_observation_enriched", "delivery", by_day=True, by_station=True
)
FACT_DAILY = TableSpec("fact_station_daily", "delivery", by_day=True, by_station=True)
FACT_LATEST = TableSpec("fact_station_latest", "delivery")

RawLogs = Callable[[str], DataFrame]
"""A reader that returns the full raw log for a feed, either `observations` or `stations`."""


def make_raw_log_reader(spark: SparkSession, data_dir: str) -> RawLogs:
    """Return a reader for the raw logs in `data_dir`."""
    inputs = {"observations": OBSERVATIONS_RAW, "stations": STATIONS_RAW}
    return lambda feed: inputs[feed].read(spark, data_dir)


@dataclass(frozen=True)
class CuratedModel:
    """A model parsed from one feed's raw log. `publish` also writes its quarantine table."""

    table: TableSpec
    derive: Callable[[DataFrame], DataFrame]
    publish: Callable[[Warehouse, DataFrame, CurationRules], None]
    feed: str
    checks: tuple[Check, ...]
    upstream: tuple[TableSpec, ...] = ()

    def build(
        self, warehouse: Warehouse, raw_logs: RawLogs, rules: CurationRules
    ) -> None:
        self.publish(warehouse, raw_logs(self.feed), rules)


@dataclass(frozen=True)
class DeliveryModel:
    """A model derived from published tables. Set `row_by_row` if `derive` preserves the input partitioning."""

    table: TableSpec
    derive: Callable[..., DataFrame]
    upstream: tuple[TableSpec, ...]
    checks: tuple[Check, ...]
    row_by_row: bool = False

    def build(
        self, warehouse: Warehouse, raw_logs: RawLogs, rules: CurationRules
    ) -> None:
        df = self.derive(*(warehouse.table(spec).read() for spec in self.upstream))
        warehouse.table(self.table).replace(df, grouped_by_day=self.row_by_row)


Model = CuratedModel | DeliveryModel

_HAS_STATION = NotNull("station_id")
_HAS_DATE = NotNull("dt")
_HAS_TIME = NotNull("ts_hour")
STATION_KEY_CHECKS = (_HAS_STATION, Unique(("station_id",)))

# Topologically sorted: every model comes after its upstream dependencies.
MODELS: tuple[Model, ...] = (
    CuratedModel(
        STG_OBSERVATIONS,
        curated_observations,
        publish_observations,
        "observations",
        (_HAS_DATE,),
    ),
    CuratedModel(
        STG_STATIONS, curated_stations, publish_stations, "stations", (_HAS_DATE,)
    ),
    DeliveryModel(
        DIM_STATION, delivery.station_dimension, (STG_STATIONS,), STATION_KEY_CHECKS
    ),
    DeliveryModel(
        FACT_HOURLY,
        delivery.hourly_facts,
        (STG_OBSERVATIONS,),
        (_HAS_STATION, _HAS_TIME),
        row_by_row=True,
    ),
    DeliveryModel(
        FACT_ENRICHED,
        delivery.enriched_facts,
        (FACT_HOURLY, DIM_STATION),
        (),
        row_by_row=True,
    ),
    DeliveryModel(
        FACT_DAILY, delivery.daily_facts, (FACT_HOURLY,), (_HAS_STATION, _HAS_DATE)
    ),
    DeliveryModel(
        FACT_LATEST, delivery.latest_facts, (FACT_ENRICHED,), STATION_KEY_CHECKS
    ),
)
MODEL_NAMES = tuple(model.table.name for model in MODELS)


def select_models(names: Collection[str], with_upstream: bool = False) -> list[Model]:
    """Return the named models in build order, including their transitive dependencies if `with_upstream` is set."""
    selected_names = set(names)
    if unknown_names := selected_names - set(MODEL_NAMES):
        raise ValueError(
            f"Unknown models {sorted(unknown_names)}; choose from {', '.join(MODEL_NAMES)}"
        )
    for model in reversed(MODELS):
        if with_upstream and model.table.name in selected_names:
            selected_names.update(spec.name for spec in model.upstream)
    return [model for model in MODELS if model.table.name in selected_names]


def validate_model_rows(table: TableSpec, df: DataFrame) -> None:
    """Raise `DataQualityError` if `df`, which holds some or all of a model's rows, fails the model's checks."""
    [model] = select_models([table.name])
    require_checks_pass(df, model.checks, table.name)


def derive_model(table: TableSpec, raw_logs: RawLogs) -> DataFrame:
    """Return a model as a single lazy plan over the raw logs, without materializing any tables."""
    [model] = select_models([table.name])
    if isinstance(model, CuratedModel):
        return model.derive(raw_logs(model.feed))
    return model.derive(*(derive_model(spec, raw_logs) for spec in model.upstream))
