"""The curated layer: typed rows, deduplicated to the latest version per key."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslake.functions.json_values import ARRAY, get_document_error
from obslake.functions.weather import MEASURES
from obslake.operators.checks import DataQualityError
from obslake.operators.latest import latest_per_key
from obslake.plans.unpack import (
    is_entry,
    is_faulty,
    list_faults,
    explode_station_lists,
    unpack_log,
    with_curated_columns,
)
from obslake.session import cached
from obslake.sources.warehouse import Table, TableSpec, Warehouse, days_of

READING_KEY = ("station_id", "observation_ts")

STG_OBSERVATIONS = TableSpec(
    "stg_observations",
    "curated",
    by_day=True,
    clustered_by=READING_KEY,
    by_station=True,
)
STG_STATIONS = TableSpec("stg_stations", "curated")
OBSERVATION_FAULTS = TableSpec("observation_faults", "quarantine", by_day=True)
INVALID_STATION_LISTS = TableSpec("station_lists", "quarantine")

# The measures only break ties between documents with the same ingestion time, making deduplication deterministic.
ENTRY_VERSION = ("ingested_at", *MEASURES)
STATION_LIST_VERSION = ("ingested_at", "payload")
STATION_ELEMENT_VERSION = ("ingested_at", "dt", "element_pos")


@dataclass(frozen=True)
class CurationRules:
    """Options for handling invalid input. By default it is quarantined and the job continues.

    strict: fail before publishing anything if any input is quarantined.
    keep_null_entries: treat a JSON null as a reading with all-null measures, which overwrites earlier versions.
    keep_bad_station_keys: keep entries under invalid station keys, with a null station id.
    accept_offsets: convert time keys with an offset, such as `+01:00`, to UTC.
    """

    strict: bool = False
    keep_null_entries: bool = False
    keep_bad_station_keys: bool = False
    accept_offsets: bool = False


DEFAULT_RULES = CurationRules()


def newest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest row per station and timestamp. Nulls are not filled from earlier versions."""
    return latest_per_key(entries, READING_KEY, ENTRY_VERSION)


def latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest version of each station's most recent reading, dropping older readings before the shuffle."""
    return latest_per_key(entries, ["station_id"], ["observation_ts", *ENTRY_VERSION])


@contextmanager
def curating(
    unpacked: DataFrame, rules: CurationRules
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the curated rows and faults from the output of `unpack_log`, in a single pass over the documents.

    Versions are deduplicated map-side, in the same aggregation as the few faults. Only that result is cached.
    """
    is_reading = is_entry(rules.keep_null_entries, rules.keep_bad_station_keys)
    has_fault = is_faulty()
    report_flags = F.when(is_reading & has_fault, F.lit([False, True])).when(
        is_reading | has_fault, F.array(has_fault)
    )
    # Count identical faults per input partition to avoid skew: one task would otherwise write every copy.
    fault = F.struct(
        "ingested_at",
        "fault",
        "time_key",
        "station_key",
        "bad_fields",
        F.spark_partition_id(),
    )
    aggregated = (
        unpacked.withColumn("is_report", F.explode(report_flags))
        .withColumn("report", F.when(F.col("is_report"), fault))
        .groupBy(*READING_KEY, "report")
        .agg(
            F.max(F.struct(*ENTRY_VERSION)).alias("newest"),
            F.count("*").alias("copies"),
        )
    )
    with cached(aggregated):
        readings = aggregated.filter(F.isnull("report")).select(
            *READING_KEY, "newest.*"
        )
        faults = aggregated.filter(F.isnotnull("report")).select(
            "report.*", F.explode(F.sequence(F.lit(1), "copies"))
        )
        yield with_curated_columns(readings), list_faults(faults)


def curated_observations(raw: DataFrame, keep_null_entries: bool = False) -> DataFrame:
    """Return the latest typed entry per station and timestamp in a raw log, preserving missing-value sentinels."""
    return with_curated_columns(
        newest_entries(unpack_log(raw).filter(is_entry(keep_null_entries)))
    )


def get_latest_list_per_day(raw: DataFrame) -> DataFrame:
    """Return each day's latest station list, even if it is invalid. Superseded lists are never parsed."""
    return latest_per_key(
        raw.select("ingested_at", "dt", "payload"), ["dt"], STATION_LIST_VERSION
    )


def get_latest_elements(elements: DataFrame) -> DataFrame:
    """Return the latest list element per station. Duplicates within a list resolve to the last occurrence."""
    return latest_per_key(
        elements.filter(F.col("station_id").isNotNull()),
        ["station_id"],
        STATION_ELEMENT_VERSION,
    )


def build_curated_stations(station_lists: DataFrame) -> DataFrame:
    """Build one curated row per station from `station_lists`, which must have one list per day."""
    latest = get_latest_elements(explode_station_lists(station_lists))
    return latest.select(
        "station_id", "station_name", "longitude", "latitude", "dt", "ingested_at"
    )


def curated_stations(raw: DataFrame) -> DataFrame:
    """Return one row per station in any day's latest list. Stations missing from later lists are retained."""
    return build_curated_stations(get_latest_list_per_day(raw))


def quarantine(table: Table, rejected: DataFrame, strict: bool) -> None:
    """Overwrite a quarantine table. In strict mode, raise `DataQualityError` if the result is not empty."""
    table.replace(rejected.hint("rebalance"))
    if strict and (count := table.read().count()):
        raise DataQualityError(f"{count} faults in the raw log; see {table.path}")


def quarantine_faults(warehouse: Warehouse, faults: DataFrame, strict: bool) -> None:
    """Append the `faults` not yet quarantined, so jobs that process the same documents do not create duplicates.

    Existing rows are never rewritten. In strict mode, any fault raises `DataQualityError` after the append.
    """
    table = warehouse.table(OBSERVATION_FAULTS)
    days = days_of(faults)
    if days:
        table.append(faults.exceptAll(table.read(days)) if table.exists() else faults)
    if days and strict:
        raise DataQualityError(
            f"{faults.count()} faults in the raw log; see {table.path}"
        )


def find_invalid_lists(station_lists: DataFrame) -> DataFrame:
    """Return the station lists whose payload is not a valid JSON array, with the error in `reason`."""
    return station_lists.withColumn(
        "reason", get_document_error(F.col("payload"), ARRAY)
    ).dropna(subset=["reason"])


def publish_observations(
    warehouse: Warehouse, raw: DataFrame, rules: CurationRules = DEFAULT_RULES
) -> None:
    """Overwrite the curated observations and their quarantine table, reading each document once."""
    with curating(unpack_log(raw, rules.accept_offsets), rules) as (readings, faults):
        quarantine(warehouse.table(OBSERVATION_FAULTS), faults, rules.strict)
        warehouse.table(STG_OBSERVATIONS).replace(readings)


def publish_stations(
    warehouse: Warehouse, raw: DataFrame, rules: CurationRules = DEFAULT_RULES
) -> None:
    """Overwrite the curated stations, quarantining each day's latest list if it is invalid."""
    with cached(get_latest_list_per_day(raw)) as station_lists:
        quarantine(
            warehouse.table(INVALID_STATION_LISTS),
            find_invalid_lists(station_lists),
            rules.strict,
        )
        warehouse.table(STG_STATIONS).replace(build_curated_stations(station_lists))
