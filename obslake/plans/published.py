"""Expose published tables as views that audits and analyses can read instead of a data directory."""

from __future__ import annotations

from obslake.functions.weather import MEASURES
from obslake.operators.latest import latest_per_key
from obslake.plans.curated import READING_KEY, STG_OBSERVATIONS, get_latest_list_per_day
from obslake.plans.ingest import get_stored_raw_logs
from obslake.plans.unpack import extract_observation_entries, explode_station_lists
from obslake.sources.inputs import (
    CATALOG_PREFIX,
    OBSERVATIONS_RAW,
    READING_LOG,
    STATION_LOG,
    STATIONS_RAW,
)
from obslake.sources.warehouse import Warehouse


def register_input_views(warehouse: Warehouse, every_delivery: bool = False) -> str:
    """Register a warehouse's raw and typed logs as temporary views and return the value to pass as `data_dir`.

    The reading log is the curated table or, with `every_delivery`, all versions of each reading in the raw log.
    The station log contains each day's latest station list.
    """
    raw_logs = get_stored_raw_logs(warehouse)
    deliveries = latest_per_key(
        extract_observation_entries(raw_logs("observations")),
        [*READING_KEY, "ingested_at"],
        MEASURES,
    )
    listings = explode_station_lists(
        get_latest_list_per_day(raw_logs("stations"))
    ).dropna(subset="station_id")
    views = {
        OBSERVATIONS_RAW: raw_logs("observations"),
        STATIONS_RAW: raw_logs("stations"),
        READING_LOG: (
            deliveries if every_delivery else warehouse.table(STG_OBSERVATIONS).read()
        ),
        STATION_LOG: latest_per_key(listings, ["station_id", "dt"], ["element_pos"]),
    }
    for table, df in views.items():
        df.createOrReplaceTempView(table.name)
    return CATALOG_PREFIX
