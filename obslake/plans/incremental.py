"""Incremental table updates: upserts, refreshes and backfills.

Each job validates the incoming rows, rewrites only the affected dates and station buckets, and
publishes them atomically. Jobs are idempotent: rerunning after success or interruption gives the same table.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions.clock import timestamp
from obslake.operators.checks import NotNull, require_checks_pass
from obslake.operators.latest import latest_per_key
from obslake.operators.lookup import estimate_size_bytes
from obslake.operators.merge import label_changes, merge_rows
from obslake.plans.curated import (
    DEFAULT_RULES,
    ENTRY_VERSION,
    READING_KEY,
    STG_OBSERVATIONS,
    CurationRules,
    quarantine_faults,
    curated_stations,
    curating,
    newest_entries,
    build_curated_stations,
)
from obslake.plans.delivery import STATION_ATTRIBUTES, daily_facts, hourly_facts
from obslake.plans.models import (
    FACT_DAILY,
    FACT_HOURLY,
    STATION_KEY_CHECKS,
    validate_model_rows,
)
from obslake.plans.typed_logs import (
    current_readings,
    get_latest_listings,
    get_latest_readings,
    observed_on,
    with_observation_date,
)
from obslake.plans.unpack import extract_observation_entries, unpack_log
from obslake.session import cached, materialize
from obslake.sources.inputs import (
    OBSERVATIONS_RAW,
    READING_LOG,
    STATION_LOG,
    STATIONS_RAW,
)
from obslake.sources.warehouse import (
    DayPartitions,
    Table,
    TableSpec,
    Warehouse,
    get_partition_dates,
    days_of,
)

MERGED_DIMENSION = TableSpec("dim_station_merged", "delivery")

# The date range in which the typed history and the raw log overlap, and the start of the history's last increment.
FIRST_BACKFILL_DAY = datetime.date(2024, 3, 23)
LAST_BACKFILL_DAY = datetime.date(2024, 3, 24)
INCREMENT_START = datetime.datetime(2024, 3, 22)

_LISTING_VERSION = ("valid_from_dt", "ingested_at")
_STATION_DAY = ["dt", "station_id"]
_MAX_BROADCAST_KEY_BYTES = 32 * 2**20


def upsert(
    table: Table, source: DataFrame, keys: Sequence[str], version: Sequence[str] = ()
) -> None:
    """Upsert `source`, which must have one row per key, into an unpartitioned table using `merge_rows`."""
    table.replace(
        merge_rows(table.read(), source, keys, version) if table.exists() else source
    )


def upsert_partitions(
    table: Table, source: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DayPartitions:
    """Like `upsert`, for a date-partitioned table in which a key's date never changes. Returns the partitions written.

    `source` is read several times and should be cached. If its keys are small enough to broadcast, only
    the matching target rows are shuffled and ranked, and the rest are copied unchanged.
    """
    partitions = table.parts_of(source)
    if not table.exists():
        table.replace(source)
    elif estimate_size_bytes(source.select(*keys)) > _MAX_BROADCAST_KEY_BYTES:
        table.replace_days(
            merge_rows(table.read(partitions), source, keys, version, large=True),
            partitions,
        )
    else:
        # Keys on dates missing from the table cannot match a target row, so leave them out of the broadcast.
        candidates = source.filter(
            ~F.col("dt").isin(table.missing_days(partitions, table.version()))
        )
        target = table.read(partitions)
        source_keys = F.broadcast(candidates.select(F.struct(*keys).alias("_key")))
        keys_match = F.struct(*keys) == F.col("_key")
        merged = table.grouped(
            merge_rows(
                target.join(source_keys, keys_match, "left_semi"), source, keys, version
            )
        )
        unmatched = target.join(source_keys, keys_match, "left_anti")
        table.replace_days(
            unmatched.unionByName(merged), partitions, grouped_by_day=True
        )
    return partitions


def merge_documents(
    warehouse: Warehouse,
    raw: DataFrame,
    rules: CurationRules = DEFAULT_RULES,
    version: Sequence[str] = ENTRY_VERSION,
) -> DayPartitions:
    """Quarantine faults in raw documents, then validate and upsert the readings. Returns the partitions written."""
    with curating(unpack_log(raw, rules.accept_offsets), rules) as (readings, faults):
        quarantine_faults(warehouse, faults, rules.strict)
        require_non_null_keys(readings, READING_KEY, STG_OBSERVATIONS)
        return upsert_partitions(
            warehouse.table(STG_OBSERVATIONS), readings, READING_KEY, version
        )


def require_non_null_keys(df: DataFrame, keys: Sequence[str], table: TableSpec) -> None:
    """Raise `DataQualityError` for the target `table` if `df` has a null in any of the `keys` columns."""
    require_checks_pass(df, [NotNull(key) for key in keys], table.name)


def merge_observations(
    warehouse: Warehouse, raw: DataFrame, rules: CurationRules = DEFAULT_RULES
) -> DataFrame:
    """Upsert raw documents into the curated observations, replacing a reading only with one ingested later.

    Returns the stored table with the merge `action` for each row. Only rewritten dates are compared
    with the previous table version; all rows on new dates are labeled as inserted.
    """
    table = warehouse.table(STG_OBSERVATIONS)
    previous_version = table.version()
    before = table.read() if table.exists() else None
    partitions = merge_documents(warehouse, raw, rules, ["ingested_at"])
    is_new_day = F.col("dt").isin(table.missing_days(partitions, previous_version))
    after = table.read()
    is_rewritten = F.col("dt").isin(get_partition_dates(partitions)) & ~is_new_day
    previous_rows = after.limit(0) if before is None else before.filter(is_rewritten)
    rewritten_rows = label_changes(
        previous_rows, after.filter(is_rewritten), READING_KEY, ["ingested_at"]
    )
    other_rows = after.filter(~is_rewritten).withColumn(
        "action", F.when(is_new_day, "inserted").otherwise("kept")
    )
    return rewritten_rows.unionByName(other_rows)


def refresh_curated_stations(
    stations: Table,
    read_lists: Callable[[DayPartitions | None], DataFrame],
    days: Sequence[datetime.date],
) -> None:
    """Refresh the curated stations from the station lists for `days`, which may supersede earlier lists.

    `read_lists` returns the latest list for each given day, or for all days if passed None. A replacement list is
    always newer, so other days are read only if a station's row came from a superseded list and the lists for
    `days` have no row for it that is at least as recent.
    """
    with cached(build_curated_stations(read_lists(days))) as incoming:
        if not stations.exists():
            stations.replace(incoming)
            return
        existing = stations.read()
        is_refreshed_day = F.col("dt").isin(list(days))
        version = F.struct("ingested_at", "dt")
        withdrawn = (
            existing.filter(is_refreshed_day)
            .join(
                incoming.select("station_id", version.alias("relisted")),
                "station_id",
                "left",
            )
            .filter(F.isnull("relisted") | (F.col("relisted") < version))
        )
        candidates = existing.filter(~is_refreshed_day).unionByName(incoming)
        if not withdrawn.isEmpty():
            fallback = build_curated_stations(
                read_lists(None).filter(~is_refreshed_day)
            )
            candidates = candidates.unionByName(
                fallback.join(withdrawn, "station_id", "left_semi")
            )
        stations.replace(
            latest_per_key(candidates, ["station_id"], ["ingested_at", "dt"])
        )


def merge_stations(warehouse: Warehouse, listings: DataFrame) -> DataFrame:
    """Upsert one listing per station into the merged dimension and validate it. Stale listings are ignored.

    Returns the stored table with the merge `action` for each row.
    """
    table = warehouse.table(MERGED_DIMENSION)
    source = _to_dimension_rows(listings)
    before = table.read() if table.exists() else source.limit(0)
    upsert(table, source, ["station_id"], _LISTING_VERSION)
    after = table.read()
    require_checks_pass(after, STATION_KEY_CHECKS, MERGED_DIMENSION.name)
    return label_changes(before, after, ["station_id"], _LISTING_VERSION)


def refresh_daily(
    warehouse: Warehouse,
    increment: DataFrame,
    read_log: Callable[[Collection[datetime.date]], DataFrame],
) -> DataFrame:
    """Recompute the daily facts for the station-days in `increment` and return those station-day keys.

    Each affected station-day is fully reaggregated, because a correction can invalidate its minimum or maximum.
    `read_log` must return all logged readings for the given observation dates, including those in the increment.
    """
    table = warehouse.table(FACT_DAILY)
    affected = materialize(
        with_observation_date(increment).select(*_STATION_DAY).distinct()
    )
    validate_model_rows(FACT_DAILY, affected)
    partitions = table.parts_of(affected)
    daily = daily_facts(
        current_readings(
            read_log(days_of(affected)).join(affected, _STATION_DAY, "left_semi")
        )
    )
    if table.exists():
        daily = daily.unionByName(
            table.read(partitions).join(affected, _STATION_DAY, "left_anti")
        )
    table.replace_days(daily, partitions)
    return affected


def refresh_daily_since(
    warehouse: Warehouse, log: DataFrame, since: datetime.date
) -> DataFrame:
    """Run `refresh_daily` for the readings in `log` ingested at or after `since` (a date or datetime)."""
    return refresh_daily(
        warehouse,
        log.filter(F.col("ingested_at") >= timestamp(since)),
        partial(observed_on, log),
    )


def get_date_range(first: datetime.date, last: datetime.date) -> list[datetime.date]:
    """Return the dates from `first` to `last`, inclusive."""
    if first > last:
        raise ValueError(f"The first date, {first}, is after the last, {last}")
    return [
        first + datetime.timedelta(days=offset)
        for offset in range((last - first).days + 1)
    ]


def build_hourly_facts_between(
    raw: DataFrame, first: datetime.date, last: datetime.date
) -> DataFrame:
    """Build hourly facts from raw documents for the dates `first` through `last`.

    The whole log is scanned, because a late-arriving document may correct any earlier date. Entries
    outside the range are filtered out before the shuffle.
    """
    return hourly_facts(
        newest_entries(
            extract_observation_entries(raw).filter(F.col("dt").between(first, last))
        )
    )


def backfill_hourly(
    warehouse: Warehouse,
    raw: DataFrame,
    first: datetime.date,
    last: datetime.date,
    rules: CurationRules = DEFAULT_RULES,
) -> None:
    """Overwrite the hourly facts for `first` through `last` from the raw log. Rows absent from the log are deleted.

    Faults within the date range or without an observation date are quarantined.
    """
    days = get_date_range(first, last)
    observed_dt = F.col("observation_ts").cast("date")
    unpacked = unpack_log(raw, rules.accept_offsets).filter(
        observed_dt.isNull() | observed_dt.between(first, last)
    )
    with curating(unpacked, rules) as (readings, faults):
        quarantine_faults(warehouse, faults, rules.strict)
        validate_model_rows(FACT_HOURLY, hourly_facts(readings))
        warehouse.table(FACT_HOURLY).replace_days(hourly_facts(readings), days)


def merge_new_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the curated table from the typed history, upsert the raw documents, and label each row's `action`."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(STG_OBSERVATIONS).replace(
        get_latest_readings(READING_LOG.read(spark, data_dir))
    )
    return merge_observations(warehouse, OBSERVATIONS_RAW.read(spark, data_dir))


def merge_station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the dimension from the typed history, upsert the raw station lists, and label each row's `action`."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(MERGED_DIMENSION).replace(
        _to_dimension_rows(get_latest_listings(STATION_LOG.read(spark, data_dir)))
    )
    return merge_stations(
        warehouse, curated_stations(STATIONS_RAW.read(spark, data_dir))
    )


def refresh_touched_days(
    spark: SparkSession, data_dir: str, since: datetime.datetime = INCREMENT_START
) -> DataFrame:
    """Publish the daily table as of `since`, apply readings ingested from then on, and flag the `refreshed` rows."""
    warehouse = Warehouse.scratch(spark)
    log = READING_LOG.read(spark, data_dir)
    table = warehouse.table(FACT_DAILY)
    table.replace(
        daily_facts(
            current_readings(log.filter(F.col("ingested_at") < timestamp(since)))
        )
    )
    affected = refresh_daily_since(warehouse, log, since)
    flagged = table.read().join(
        affected.withColumn("refreshed", F.lit(True)), _STATION_DAY, "left"
    )
    return flagged.fillna({"refreshed": False})


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first: datetime.date = FIRST_BACKFILL_DAY,
    last: datetime.date = LAST_BACKFILL_DAY,
) -> DataFrame:
    """Seed the hourly facts from the typed history, then backfill a date range from the raw log."""
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table(FACT_HOURLY)
    table.replace(hourly_facts(get_latest_readings(READING_LOG.read(spark, data_dir))))
    backfill_hourly(warehouse, OBSERVATIONS_RAW.read(spark, data_dir), first, last)
    return table.read()


def _to_dimension_rows(listings: DataFrame) -> DataFrame:
    return listings.select(
        F.col("station_id").cast("bigint"),
        *STATION_ATTRIBUTES,
        F.col("dt").alias("valid_from_dt"),
        "ingested_at",
    )
