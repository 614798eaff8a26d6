"""Ingest landed feed responses into the append-only raw logs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions.clock import format_hour
from obslake.functions.json_values import (
    ARRAY,
    OBJECT,
    array_length,
    get_document_error,
)
from obslake.operators.parallelism import spread
from obslake.plans.models import RawLogs
from obslake.session import cached
from obslake.sources.inputs import FEED_RESPONSES
from obslake.sources.warehouse import Table, TableSpec, Warehouse, days_of

FEEDS = ("observations", "stations")
QUARANTINE = "quarantine"

# Target table and stored columns for each destination.
DESTINATIONS = {
    "observations": TableSpec("observations", "raw", by_day=True),
    "stations": TableSpec("stations", "raw", by_day=True),
    QUARANTINE: TableSpec("responses", "quarantine", by_day=True),
}
_STORED_COLUMNS = {
    "observations": ("fetch_id", "ingested_at", "dt", "hour", "payload"),
    "stations": ("fetch_id", "ingested_at", "dt", "payload"),
    QUARANTINE: (
        "fetch_id",
        "feed",
        "http_status",
        "reason",
        "ingested_at",
        "dt",
        "payload",
    ),
}


def route_responses(responses: DataFrame) -> DataFrame:
    """Add ingestion metadata and a `destination` to each response: its feed, or quarantine with a `reason`.

    The reason is the first match among `unknown_feed`, `http_error`, `unreadable` and `wrong_shape`.
    Observations must be a JSON object and stations an array; their contents are not validated here.
    """
    feed = F.col("feed")
    status = F.col("http_status")
    fetched_at = F.col("fetched_at")
    reason = (
        F.when(feed.isNull() | ~feed.isin(*FEEDS), "unknown_feed")
        .when(status.isNull() | (status >= 400), "http_error")
        .otherwise(
            get_document_error(
                F.col("body"), F.when(feed == "observations", OBJECT).otherwise(ARRAY)
            )
        )
    )
    return responses.select(
        "fetch_id",
        "feed",
        "http_status",
        reason.alias("reason"),
        fetched_at.alias("ingested_at"),
        fetched_at.cast("date").alias("dt"),
        format_hour(fetched_at).alias("hour"),
        F.col("body").alias("payload"),
    ).withColumn(
        "destination", F.when(F.col("reason").isNull(), feed).otherwise(QUARANTINE)
    )


def ingest(warehouse: Warehouse, responses: DataFrame, feed: str | None = None) -> None:
    """Append responses to the raw logs and the quarantine table, optionally filtering to one `feed`.

    Ingestion is idempotent: fetch ids that are already stored are skipped before parsing, so an interrupted
    run is safe to retry. The id lookup reads only the date partitions that the responses cover.
    """
    destinations: Sequence[str] = tuple(DESTINATIONS)
    if feed is not None:
        responses, destinations = responses.filter(F.col("feed") == feed), (
            feed,
            QUARANTINE,
        )
    tables = {
        destination: warehouse.table(DESTINATIONS[destination])
        for destination in destinations
    }
    with cached(
        route_responses(_filter_new_responses(responses, tables.values()))
    ) as routed:
        for destination, table in tables.items():
            table.append(
                routed.filter(F.col("destination") == destination).select(
                    *_STORED_COLUMNS[destination]
                )
            )


def _filter_new_responses(responses: DataFrame, tables: Iterable[Table]) -> DataFrame:
    existing_tables = [table for table in tables if table.exists()]
    if not existing_tables:
        return spread(responses)
    fetch_dates = days_of(
        responses.select(F.col("fetched_at").cast("date").alias("dt"))
    )
    existing_ids = reduce(
        DataFrame.union,
        (table.read(fetch_dates).select("fetch_id") for table in existing_tables),
    )
    return spread(responses).join(existing_ids, "fetch_id", "left_anti")


def bootstrap_raw_logs(warehouse: Warehouse, source_logs: RawLogs) -> None:
    """Seed the warehouse's raw logs by copying `source_logs`. Logs that already exist are skipped."""
    for feed in FEEDS:
        table = warehouse.table(DESTINATIONS[feed])
        if not table.exists():
            df = source_logs(feed).withColumn("fetch_id", F.lit(None).cast("bigint"))
            table.replace(df.select(*_STORED_COLUMNS[feed]), grouped_by_day=True)


def get_stored_raw_logs(warehouse: Warehouse) -> RawLogs:
    """Return a reader for the raw logs written by `ingest`."""
    return lambda feed: warehouse.table(DESTINATIONS[feed]).read()


def ingest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed observation responses into an empty raw log and return it with payload lengths."""
    raw_log = _ingest_into_empty_log(spark, data_dir, "observations")
    return raw_log.withColumn("n_chars", F.length("payload").cast("bigint"))


def ingest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed station lists into an empty raw log and return it with station counts and payload lengths."""
    payload = F.col("payload")
    return _ingest_into_empty_log(spark, data_dir, "stations").withColumns(
        {
            "n_stations": array_length(payload).cast("bigint"),
            "n_chars": F.length(payload).cast("bigint"),
        }
    )


def _ingest_into_empty_log(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    ingest(warehouse, FEED_RESPONSES.read(spark, data_dir), feed)
    return get_stored_raw_logs(warehouse)(feed)
