"""Streaming jobs that ingest responses and incrementally update the models from raw documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from obslake.plans.curated import (
    DEFAULT_RULES,
    ENTRY_VERSION,
    READING_KEY,
    STATION_LIST_VERSION,
    STG_OBSERVATIONS,
    STG_STATIONS,
    CurationRules,
    quarantine_faults,
    curating,
    latest_entries,
    get_latest_list_per_day,
)
from obslake.plans.cycle import run_cycle
from obslake.plans.delivery import (
    enriched_facts,
    hourly_facts,
    latest_facts,
    station_dimension,
)
from obslake.plans.incremental import (
    merge_documents,
    refresh_curated_stations,
    require_non_null_keys,
    upsert,
    upsert_partitions,
)
from obslake.plans.ingest import DESTINATIONS, ingest
from obslake.plans.models import (
    DIM_STATION,
    FACT_LATEST,
    derive_model,
    make_raw_log_reader,
    validate_model_rows,
)
from obslake.plans.unpack import is_entry, list_faults, unpack_log, with_curated_columns
from obslake.session import cached
from obslake.sources.inputs import FEED_RESPONSES, OBSERVATIONS_RAW, STATIONS_RAW
from obslake.sources.warehouse import Batch, Table, TableSpec, Warehouse
from obslake.streaming.running import start_foreach_batch

OBSERVATION_VERSIONS = TableSpec("observation_versions", "curated")
LATEST_ENTRIES = TableSpec("latest_entries", "curated")
LATEST_STATION_LISTS = TableSpec("station_lists", "curated", by_day=True)


def start_ingest(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Route each landed response to its raw log or to quarantine exactly once."""
    return start_foreach_batch(
        warehouse,
        "ingest",
        responses,
        lambda batch_df, _batch: ingest(warehouse, batch_df),
        every,
    )


def start_cycles(
    warehouse: Warehouse,
    responses: DataFrame,
    every: str | None = None,
    rules: CurationRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Run an incremental cycle for each micro-batch of landed responses to update the logs and all models."""

    def process_batch(batch_df: DataFrame, _batch: Batch) -> None:
        run_cycle(warehouse, batch_df, rules, incremental=True)

    return start_foreach_batch(warehouse, "cycle", responses, process_batch, every)


def start_unpacking(
    warehouse: Warehouse,
    raw: DataFrame,
    every: str | None = None,
    rules: CurationRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append each entry of each incoming document as a typed row, without deduplicating or dropping late data."""

    def process_batch(documents: DataFrame, batch: Batch) -> None:
        with cached(unpack_log(documents, rules.accept_offsets)) as unpacked:
            quarantine_faults(warehouse, list_faults(unpacked), rules.strict)
            entries = unpacked.filter(
                is_entry(rules.keep_null_entries, rules.keep_bad_station_keys)
            )
            warehouse.table(OBSERVATION_VERSIONS).append(
                with_curated_columns(entries), batch
            )

    return start_foreach_batch(
        warehouse, OBSERVATION_VERSIONS.name, raw, process_batch, every
    )


def start_curating(
    warehouse: Warehouse,
    raw: DataFrame,
    every: str | None = None,
    rules: CurationRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Upsert incoming documents into the curated observations, rewriting only the affected partitions.

    Corrections can arrive arbitrarily late, so the table itself holds the state and no watermark is used.
    """

    def process_batch(documents: DataFrame, _batch: Batch) -> None:
        merge_documents(warehouse, documents, rules)

    return start_foreach_batch(
        warehouse, STG_OBSERVATIONS.name, raw, process_batch, every
    )


def start_station_dimension(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update the curated stations and the dimension to match a full rebuild, regardless of list arrival order."""
    lists_table, stations_table, dimension_table = map(
        warehouse.table, (LATEST_STATION_LISTS, STG_STATIONS, DIM_STATION)
    )

    def process_batch(documents: DataFrame, _batch: Batch) -> None:
        with cached(get_latest_list_per_day(documents)) as latest_lists:
            validate_model_rows(STG_STATIONS, latest_lists)
            affected_days = upsert_partitions(
                lists_table, latest_lists, ["dt"], STATION_LIST_VERSION
            )
        refresh_curated_stations(stations_table, lists_table.read, affected_days)
        dimension_table.replace(station_dimension(stations_table.read()))
        validate_model_rows(DIM_STATION, dimension_table.read())

    return start_foreach_batch(warehouse, DIM_STATION.name, raw, process_batch, every)


def start_current_conditions(
    warehouse: Warehouse,
    raw: DataFrame,
    every: str | None = None,
    rules: CurationRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Upsert each station's latest observation, enriched from the published dimension.

    The state table holds one entry per station with its original values, because ties are broken before
    the missing-value sentinel is converted to null. A row published by a full rebuild is replaced only
    by one that would also take precedence in a rebuild.
    """
    state_table, curated_table, latest_table = map(
        warehouse.table, (LATEST_ENTRIES, STG_OBSERVATIONS, FACT_LATEST)
    )

    def process_batch(documents: DataFrame, _batch: Batch) -> None:
        with curating(unpack_log(documents, rules.accept_offsets), rules) as (
            readings,
            faults,
        ):
            quarantine_faults(warehouse, faults, rules.strict)
            require_non_null_keys(readings, READING_KEY, FACT_LATEST)
            upsert(
                state_table,
                latest_entries(readings),
                ["station_id"],
                ["observation_ts", *ENTRY_VERSION],
            )
        entries = (
            _filter_upsert_candidates(
                state_table.read(), latest_table.read(), curated_table
            )
            if latest_table.exists()
            else state_table.read()
        )
        enriched = enriched_facts(
            hourly_facts(entries), warehouse.table(DIM_STATION).read()
        )
        upsert(latest_table, latest_facts(enriched), ["station_id"])
        validate_model_rows(FACT_LATEST, latest_table.read())

    return start_foreach_batch(warehouse, FACT_LATEST.name, raw, process_batch, every)


def _filter_upsert_candidates(
    entries: DataFrame, published: DataFrame, curated_table: Table
) -> DataFrame:
    """Return the entries eligible to replace their station's `published` row, using the curated entry to break ties."""
    version = F.struct(F.col("observation_ts").alias("ts_hour"), "ingested_at")
    published_version = F.col("rival")
    station_versions = published.select(
        "station_id", F.struct("ts_hour", "ingested_at").alias("rival")
    )
    joined = entries.join(station_versions, "station_id", "left")
    candidates = joined.filter(
        published_version.isNull() | (version >= published_version)
    ).drop("rival")
    if not curated_table.exists():
        return candidates
    tied_entries = joined.filter(version == published_version)
    curated_entries = curated_table.read(curated_table.parts_of(tied_entries)).join(
        tied_entries, list(READING_KEY), "left_semi"
    )
    return latest_entries(candidates.unionByName(curated_entries))


def stream_ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed responses into the raw logs and quarantine, and return each response's destination."""
    warehouse = Warehouse.scratch(spark)
    start_ingest(warehouse, FEED_RESPONSES.stream(spark, data_dir)).awaitTermination()
    sink_dfs = [
        warehouse.table(spec).read().withColumn("destination", F.lit(name))
        for name, spec in DESTINATIONS.items()
    ]
    ingested = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), sink_dfs
    )
    n_chars = F.length("payload").cast("bigint").alias("n_chars")
    return ingested.select(
        "fetch_id", "destination", "reason", "ingested_at", "dt", n_chars
    )


def stream_unpack_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw documents into an append-only table containing every version of each typed reading."""
    warehouse = Warehouse.scratch(spark)
    start_unpacking(
        warehouse, OBSERVATIONS_RAW.stream(spark, data_dir)
    ).awaitTermination()
    return warehouse.table(OBSERVATION_VERSIONS).read()


def stream_curated_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw documents into the curated observations, keeping the latest version of each reading."""
    warehouse = Warehouse.scratch(spark)
    start_curating(
        warehouse, OBSERVATIONS_RAW.stream(spark, data_dir)
    ).awaitTermination()
    return warehouse.table(STG_OBSERVATIONS).read()


def stream_station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream station lists into the dimension, removing records superseded by a newer list for the same day."""
    warehouse = Warehouse.scratch(spark)
    start_station_dimension(
        warehouse, STATIONS_RAW.stream(spark, data_dir)
    ).awaitTermination()
    return warehouse.table(DIM_STATION).read()


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the station dimension, then stream raw documents into the current conditions table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(DIM_STATION).replace(
        derive_model(DIM_STATION, make_raw_log_reader(spark, data_dir))
    )
    start_current_conditions(
        warehouse, OBSERVATIONS_RAW.stream(spark, data_dir)
    ).awaitTermination()
    return warehouse.table(FACT_LATEST).read()
