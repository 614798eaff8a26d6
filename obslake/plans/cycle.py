"""The hourly cycle: ingest landed responses, then update all seven tables.

A full rebuild scans all history, which is too expensive to run hourly for a large network. The incremental
cycle produces the same tables from only the new documents and the dates and station buckets they affect.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.operators.merge import merge_rows
from obslake.plans.curated import (
    DEFAULT_RULES,
    STG_OBSERVATIONS,
    STG_STATIONS,
    INVALID_STATION_LISTS,
    CurationRules,
    get_latest_list_per_day,
    quarantine,
    find_invalid_lists,
)
from obslake.plans.delivery import (
    STATION_ATTRIBUTES,
    daily_facts,
    enriched_facts,
    hourly_facts,
    latest_facts,
    station_dimension,
)
from obslake.plans.incremental import merge_documents, refresh_curated_stations
from obslake.plans.ingest import (
    DESTINATIONS,
    bootstrap_raw_logs,
    ingest,
    get_stored_raw_logs,
)
from obslake.plans.models import (
    DIM_STATION,
    FACT_DAILY,
    FACT_ENRICHED,
    FACT_HOURLY,
    FACT_LATEST,
    make_raw_log_reader,
    validate_model_rows,
)
from obslake.plans.rebuild import rebuild
from obslake.session import materialize
from obslake.sources.inputs import FEED_RESPONSES
from obslake.sources.warehouse import DayPartitions, Table, Warehouse, days_of

_RAW_LOG = DESTINATIONS["observations"]
_STATION_LOG = DESTINATIONS["stations"]


@dataclass(frozen=True)
class CycleCheckpoint:
    """Table versions of the two raw logs and the enriched facts as of the last successful cycle."""

    log_version: int
    enriched_version: int
    station_log_version: int


def run_cycle(
    warehouse: Warehouse,
    responses: DataFrame,
    rules: CurationRules = DEFAULT_RULES,
    incremental: bool = False,
) -> None:
    """Ingest landed responses and, if ingestion succeeds, apply the raw logs to the models."""
    ingest(warehouse, responses)
    apply_raw_logs(warehouse, rules, incremental)


def apply_raw_logs(
    warehouse: Warehouse,
    rules: CurationRules = DEFAULT_RULES,
    incremental: bool = False,
) -> None:
    """Rebuild all models from the stored raw logs or, if `incremental`, update them from new documents only.

    Each successful run saves a `CycleCheckpoint`, so the next run picks up the work of an interrupted one.
    Falls back to a full rebuild if the checkpoint is missing or incomplete, or if the rules have changed.
    """
    run_folder = warehouse.run_folder("cycles")
    n_cycles = run_folder.count("*.json")
    state = run_folder.read_note(f"{n_cycles}.json")
    if (
        incremental
        and state
        and state["rules"] == asdict(rules)
        and len(state["progress"]) == len(fields(CycleCheckpoint))
    ):
        update_models(warehouse, CycleCheckpoint(**state["progress"]), rules)
    else:
        rebuild(warehouse, get_stored_raw_logs(warehouse), rules=rules)
    checkpoint = CycleCheckpoint(
        *(
            warehouse.table(spec).version()
            for spec in (_RAW_LOG, FACT_ENRICHED, _STATION_LOG)
        )
    )
    run_folder.add_note(
        f"{n_cycles + 1}.json", {"progress": asdict(checkpoint), "rules": asdict(rules)}
    )


def update_models(
    warehouse: Warehouse,
    checkpoint: CycleCheckpoint,
    rules: CurationRules = DEFAULT_RULES,
) -> None:
    """Update the models with the data ingested since `checkpoint`, giving the same result as a full rebuild.

    Each write is validated before the next table is updated.
    """
    specs = (STG_OBSERVATIONS, FACT_HOURLY, FACT_ENRICHED, FACT_DAILY, FACT_LATEST)
    curated, hourly, enriched, daily, latest = map(warehouse.table, specs)

    partitions = merge_documents(
        warehouse,
        _read_new_documents(warehouse.table(_RAW_LOG), checkpoint.log_version),
        rules,
    )
    _update_stations(warehouse, checkpoint.station_log_version, rules)
    dimension = warehouse.table(DIM_STATION).read()

    hourly.replace_days(
        hourly_facts(curated.read(partitions)), partitions, grouped_by_day=True
    )
    _validate_table(hourly, partitions)

    # A change of name or coordinates applies to all of a station's historical facts. Facts written by an
    # interrupted cycle are also recomputed, as they may use a listing that has since been withdrawn.
    previous_latest = latest.read()
    stale_partitions = {
        *partitions,
        *enriched.parts_of(enriched.read(written_after=checkpoint.enriched_version)),
    }
    if not (
        changed_stations := _find_changed_stations(previous_latest, dimension)
    ).isEmpty():
        stale_partitions.update(daily.parts_with(changed_stations))
    enriched.replace_days(
        enriched_facts(hourly.read(stale_partitions), dimension),
        stale_partitions,
        grouped_by_day=True,
    )
    _validate_table(enriched, stale_partitions)

    refreshed = hourly.read(partitions)
    daily.replace_days(daily_facts(refreshed), partitions)
    _validate_table(daily, partitions)

    # Ties on observation and ingestion time are already resolved in the refreshed facts, so those take precedence.
    merged = merge_rows(
        refreshed,
        previous_latest.select(*refreshed.columns),
        ["station_id"],
        ["ts_hour", "ingested_at"],
    )
    # Write this table last, because it also tracks which names and coordinates have been applied to the facts.
    latest.replace(
        latest_facts(enriched_facts(merged, dimension)).select(*previous_latest.columns)
    )
    _validate_table(latest)


def ingest_then_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full cycle on top of the existing raw history and return the current conditions."""
    warehouse = Warehouse.scratch(spark)
    bootstrap_raw_logs(warehouse, make_raw_log_reader(spark, data_dir))
    run_cycle(warehouse, FEED_RESPONSES.read(spark, data_dir))
    return warehouse.table(FACT_LATEST).read()


def ingest_then_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models from the existing raw history, run an incremental cycle, and return the daily table."""
    warehouse = Warehouse.scratch(spark)
    bootstrap_raw_logs(warehouse, make_raw_log_reader(spark, data_dir))
    apply_raw_logs(warehouse)
    run_cycle(warehouse, FEED_RESPONSES.read(spark, data_dir), incremental=True)
    return warehouse.table(FACT_DAILY).read()


def _read_new_documents(log: Table, version: int) -> DataFrame:
    """Read documents added after `version`, plus older ones with the same `ingested_at` for correct fault counts."""
    new_docs = log.read(written_after=version)
    ingestion_times = new_docs.select("ingested_at").distinct()
    return materialize(
        log.read(days_of(new_docs)).join(ingestion_times, "ingested_at", "left_semi")
    )


def _update_stations(warehouse: Warehouse, version: int, rules: CurationRules) -> None:
    """Update the station tables for any days whose station lists have changed since the log's `version`."""
    specs = (_STATION_LOG, INVALID_STATION_LISTS, STG_STATIONS, DIM_STATION)
    log, invalid_lists, stations, dimension = map(warehouse.table, specs)
    if not (days := days_of(log.read(written_after=version))):
        return

    def read_lists(partitions: DayPartitions | None) -> DataFrame:
        return get_latest_list_per_day(log.read(partitions))

    unaffected_rows = invalid_lists.read().filter(~F.col("dt").isin(days))
    quarantine(
        invalid_lists,
        unaffected_rows.unionByName(find_invalid_lists(read_lists(days))),
        rules.strict,
    )
    refresh_curated_stations(stations, read_lists, days)
    _validate_table(stations)
    dimension.replace(station_dimension(stations.read()))
    _validate_table(dimension)


def _find_changed_stations(latest: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the stations whose name or coordinates in `latest` differ from, or are no longer in, the dimension."""
    listings = dimension.select(
        "station_id",
        *(F.col(name).alias(f"listed_{name}") for name in STATION_ATTRIBUTES),
    )
    has_changed = F.struct(*STATION_ATTRIBUTES) != F.struct(*listings.columns[1:])
    return (
        latest.join(listings, "station_id", "left")
        .filter(has_changed)
        .select("station_id")
    )


def _validate_table(table: Table, partitions: DayPartitions | None = None) -> None:
    validate_model_rows(table.spec, table.read(partitions))
