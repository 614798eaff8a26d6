"""Streaming jobs over typed readings: daily summaries, delivery volume, silence alerts and finalised readings.

These jobs measure time by `ingested_at`, never the wall clock, so replaying history produces the same rows.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from obslake.functions.clock import (
    to_epoch_hour,
    epoch_hour_to_timestamp,
    make_hour_interval,
    seconds_between,
    timestamp,
)
from obslake.plans.curated import READING_KEY, STG_OBSERVATIONS, newest_entries
from obslake.plans.incremental import (
    refresh_daily,
    require_non_null_keys,
    upsert,
    upsert_partitions,
)
from obslake.plans.models import FACT_DAILY
from obslake.plans.typed_logs import deduplicate_deliveries, with_observation_date
from obslake.session import cached
from obslake.sources.inputs import READING_LOG
from obslake.sources.warehouse import (
    Batch,
    DayPartitions,
    TableSpec,
    Warehouse,
    days_of,
)
from obslake.streaming.running import advance_high_watermark, start_foreach_batch

DELIVERED_READINGS = TableSpec("reading_deliveries", "curated", by_day=True)
OPEN_READINGS = TableSpec("open_readings", "curated")
FINAL_READINGS = TableSpec("final_readings", "curated", by_day=True, by_station=True)
LATE_READINGS = TableSpec("late_readings", "quarantine")
DELIVERY_VOLUME = TableSpec("delivery_volume")
LAST_HEARD = TableSpec("last_heard", "alerts")
OPEN_SILENCES = TableSpec("open_silences", "alerts")
CLOSED_SILENCES = TableSpec("closed_silences", "alerts", by_day=True)

SILENCE_HOURS = 3
CORRECTION_HOURS = 24
# Every batch appends small files to the day partitions it touches, so they are compacted periodically.
_MAX_FOLDERS_PER_DAY = 32
_DELIVERY_KEY = (*READING_KEY, "ingested_at")

_log = logging.getLogger(__name__)


def start_daily_summaries(
    warehouse: Warehouse, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the daily table. A correction replaces the earlier value however late it arrives.

    A running minimum cannot retract a value, so deliveries are stored partitioned by observation date. Each
    batch recomputes the affected station-days from those deliveries and any curated readings for the same days.
    """
    deliveries_table, curated_table = map(
        warehouse.table, (DELIVERED_READINGS, STG_OBSERVATIONS)
    )

    def load_readings(days: DayPartitions) -> DataFrame:
        deliveries_df = deliveries_table.read(days)
        if not curated_table.exists():
            return deliveries_df
        return newest_entries(
            deliveries_df.unionByName(
                curated_table.read(days).select(*deliveries_df.columns)
            )
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        require_non_null_keys(batch_df, _DELIVERY_KEY, FACT_DAILY)
        deliveries_table.append(with_observation_date(batch_df), batch)
        deliveries_table.consolidate(_MAX_FOLDERS_PER_DAY)
        refresh_daily(warehouse, batch_df, load_readings)

    return start_foreach_batch(
        warehouse, FACT_DAILY.name, readings, process_batch, every
    )


def start_delivery_volume(
    warehouse: Warehouse, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain delivery counts per ingest hour: total, late (past the correction period) and future-dated.

    The aggregation state is only one row per hour, so no watermark is needed and late rows are always counted.
    """
    ingested_at = F.col("ingested_at")
    observation_ts = F.col("observation_ts")
    volume_df = readings.groupBy(
        epoch_hour_to_timestamp(to_epoch_hour(ingested_at)).alias("ingest_hour")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(
            ingested_at > observation_ts + make_hour_interval(CORRECTION_HOURS)
        ).alias("n_late"),
        F.count_if(ingested_at < observation_ts).alias("n_future"),
    )

    def upsert_batch(batch_df: DataFrame, _batch: Batch) -> None:
        upsert(warehouse.table(DELIVERY_VOLUME), batch_df, ["ingest_hour"])

    return start_foreach_batch(
        warehouse, DELIVERY_VOLUME.name, volume_df, upsert_batch, every
    )


def start_silence_alerts(
    warehouse: Warehouse, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Open an alert once a station has been silent for more than three hours; close it when data resumes.

    The state is each station's first and last contact time. Closed alerts are partitioned by end date.
    An out-of-order contact shortens, splits or removes the alert it falls within, so a batch only
    needs to read the alerts that ended on or after the date of its earliest row.
    """
    state_table, open_table, closed_table = map(
        warehouse.table, (LAST_HEARD, OPEN_SILENCES, CLOSED_SILENCES)
    )

    def process_batch(batch_df: DataFrame, _batch: Batch) -> None:
        require_non_null_keys(batch_df, ["station_id", "ingested_at"], LAST_HEARD)
        contacts_df = batch_df.select(
            "station_id", "ingested_at", F.lit(0).alias("step")
        )
        affected_days = []
        if state_table.exists():
            min_date = (
                batch_df.agg(F.min("ingested_at").cast("date")).first()[0]
                or datetime.date.max
            )
            affected_df = closed_table.read().filter(F.col("dt") >= min_date)
            affected_days = days_of(affected_df)
            contacts_df = contacts_df.union(
                _get_silence_boundaries(affected_df, "resumed_at")
            ).union(_get_silence_boundaries(state_table.read(), "first_heard"))
        with cached(_find_contact_gaps(contacts_df)) as gaps_df:
            ongoing_df = gaps_df.filter(F.isnull("resumed_at"))
            closed_df = _build_silence_alerts(
                gaps_df, until=F.col("resumed_at")
            ).withColumn("dt", F.col("resumed_at").cast("date"))
            closed_table.replace_days(closed_df, {*affected_days, *days_of(closed_df)})
            open_table.replace(
                _build_silence_alerts(
                    ongoing_df, until=ongoing_df.agg(F.max("last_heard")).scalar()
                )
            )
            # Write the state last, so a batch that fails earlier is retried from the same state.
            state_table.replace(
                ongoing_df.select("station_id", "first_heard", "last_heard")
            )

    return start_foreach_batch(
        warehouse, "silence_alerts", readings, process_batch, every
    )


def _get_silence_boundaries(df: DataFrame, resumed_at_col: str) -> DataFrame:
    """Unpivot each row into the contact that starts a silence (`step` 1) and the contact that ends one (`step` -1)."""
    return df.select(
        "station_id",
        F.stack(F.lit(2), "last_heard", F.lit(1), resumed_at_col, F.lit(-1)),
    )


def _find_contact_gaps(contacts_df: DataFrame) -> DataFrame:
    """Return each station's gaps that exceed the silence threshold, plus its latest contact.

    Contacts are aggregated by hour, since only an hour's first and last contact can bound such a gap.
    A negative running sum of `step` marks a period that is already known to contain no silence.
    """
    station_window = Window.partitionBy("station_id").orderBy("hour_no")
    return (
        contacts_df.groupBy(
            "station_id", to_epoch_hour(F.col("ingested_at")).alias("hour_no")
        )
        .agg(
            F.min("ingested_at").alias("first"),
            F.max("ingested_at").alias("last_heard"),
            F.sum("step").alias("step"),
        )
        .withColumns(
            {
                "resumed_at": F.lead("first").over(station_window),
                "first_heard": F.min("first").over(station_window),
                "was_silent": F.sum("step").over(station_window) >= 0,
            }
        )
        .filter(
            F.col("was_silent")
            & (
                F.isnull("resumed_at")
                | _exceeds_silence_threshold(until=F.col("resumed_at"))
            )
        )
        .select("station_id", "first_heard", "last_heard", "resumed_at")
    )


def _exceeds_silence_threshold(until: Column) -> Column:
    return until > F.col("last_heard") + make_hour_interval(SILENCE_HOURS)


def _build_silence_alerts(gaps_df: DataFrame, until: Column) -> DataFrame:
    silent_seconds = seconds_between(F.col("last_heard"), until).alias("silent_seconds")
    return gaps_df.filter(_exceeds_silence_threshold(until)).select(
        "station_id", "last_heard", "resumed_at", silent_seconds
    )


def start_final_readings(
    warehouse: Warehouse, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the latest on-time version of each reading once, as soon as its correction period has passed.

    Rows ingested after that deadline are quarantined. If the stream is ordered by `ingested_at`, the final
    table is append-only. An on-time row that is processed after its reading was finalised, as in a backlog
    of unordered files, is upserted with a warning, so the result does not depend on processing order.

    The only state is the table of readings still within their correction period. A Spark watermark lags one batch
    behind and would pass every reading of a backlog through the state store, at several times the cost.
    """
    open_table, final_table, late_table = map(
        warehouse.table, (OPEN_READINGS, FINAL_READINGS, LATE_READINGS)
    )
    deadline = F.col("observation_ts") + make_hour_interval(CORRECTION_HOURS)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        require_non_null_keys(batch_df, _DELIVERY_KEY, FINAL_READINGS)
        previous_watermark, current_watermark = map(
            timestamp, advance_high_watermark(warehouse, batch_df, batch)
        )
        is_late = deadline < F.col("ingested_at")
        on_time_df = batch_df.filter(~is_late)
        if open_table.exists():
            on_time_df = on_time_df.unionByName(open_table.read())
        late_table.append(batch_df.filter(is_late), batch)
        final_df = with_observation_date(
            deduplicate_deliveries(on_time_df.filter(deadline < current_watermark))
        )
        final_table.append(final_df.filter(deadline >= previous_watermark), batch)
        final_table.consolidate(_MAX_FOLDERS_PER_DAY)
        if not on_time_df.filter(deadline < previous_watermark).isEmpty():
            _log.warning(
                "Batch %d is out of order and revises final readings", batch.number
            )
            with cached(
                final_df.filter(deadline < previous_watermark)
            ) as out_of_order_df:
                upsert_partitions(
                    final_table, out_of_order_df, READING_KEY, ["ingested_at"]
                )
        # Write the state last, so a batch that fails earlier is retried from the same state.
        open_table.replace(
            deduplicate_deliveries(on_time_df.filter(deadline >= current_watermark))
        )

    return start_foreach_batch(
        warehouse, FINAL_READINGS.name, readings, process_batch, every
    )


def stream_station_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reading log into daily station summaries in which corrections replace earlier values."""
    warehouse = Warehouse.scratch(spark)
    start_daily_summaries(
        warehouse, READING_LOG.stream(spark, data_dir)
    ).awaitTermination()
    return warehouse.table(FACT_DAILY).read()


def stream_delivery_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reading log into hourly delivery counts, which show spikes, drops and backlog catch-ups."""
    warehouse = Warehouse.scratch(spark)
    start_delivery_volume(
        warehouse, READING_LOG.stream(spark, data_dir)
    ).awaitTermination()
    return warehouse.table(DELIVERY_VOLUME).read()


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reading log through silence detection and return both closed and open alerts."""
    warehouse = Warehouse.scratch(spark)
    start_silence_alerts(
        warehouse, READING_LOG.stream(spark, data_dir)
    ).awaitTermination()
    return all_silences(warehouse)


def stream_final_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reading log into `final` readings and `late` rows. Readings still open at the end count as final."""
    warehouse = Warehouse.scratch(spark)
    start_final_readings(
        warehouse, READING_LOG.stream(spark, data_dir)
    ).awaitTermination()
    return routed_readings(warehouse)


def all_silences(warehouse: Warehouse) -> DataFrame:
    """Return the closed and open alerts written by `start_silence_alerts`."""
    return (
        warehouse.table(CLOSED_SILENCES)
        .read()
        .drop("dt")
        .unionByName(warehouse.table(OPEN_SILENCES).read())
    )


def routed_readings(warehouse: Warehouse) -> DataFrame:
    """Return the output of `start_final_readings` with a `route` of `final` or `late`. Open readings count as final."""

    def read_with_route(spec: TableSpec, route: str) -> DataFrame:
        return (
            warehouse.table(spec)
            .read()
            .drop("dt")
            .select(F.lit(route).alias("route"), "*")
        )

    final_df = read_with_route(FINAL_READINGS, "final").unionByName(
        read_with_route(OPEN_READINGS, "final")
    )
    return final_df.unionByName(read_with_route(LATE_READINGS, "late"))
