"""Audits of the raw logs: volume, missed fetches, faults, schema drift and lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions.clock import (
    to_epoch_hour,
    epoch_hour_to_timestamp,
    parse_iso_time,
    format_hour,
)
from obslake.functions.json_values import (
    ARRAY,
    OBJECT,
    array_length,
    get_document_error,
    json_type,
)
from obslake.functions.weather import MEASURE_FIELDS
from obslake.operators.documents import explode_json, parse_documents
from obslake.operators.parallelism import spread
from obslake.plans.curated import (
    OBSERVATION_FAULTS,
    READING_KEY,
    get_latest_elements,
    get_latest_list_per_day,
    quarantine,
)
from obslake.plans.delivery import STATION_ATTRIBUTES
from obslake.plans.unpack import (
    list_faults,
    parse_station_key,
    explode_station_lists,
    unpack_log,
)
from obslake.session import materialize
from obslake.sources.inputs import OBSERVATIONS_RAW, STATIONS_RAW
from obslake.sources.warehouse import Warehouse


def compute_ingest_volume(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Count documents, characters, bytes, unusable documents and listed stations per feed, partition date and hour."""
    payload = F.col("payload")

    def normalize_feed(
        raw_log: DataFrame, feed: str, expected_type: str, hour: Column
    ) -> DataFrame:
        is_usable = (
            get_document_error(payload, expected_type).isNull().alias("is_usable")
        )
        return spread(raw_log).select(
            F.lit(feed).alias("feed"), "dt", hour.alias("hour"), payload, is_usable
        )

    station_lists = normalize_feed(
        stations, "stations", ARRAY, format_hour(F.col("ingested_at"))
    ).withColumn(
        "n_listed", F.when(F.col("is_usable"), array_length(payload)).otherwise(0)
    )
    return (
        normalize_feed(observations, "observations", OBJECT, F.col("hour"))
        .unionByName(station_lists, allowMissingColumns=True)
        .groupBy("feed", "dt", "hour")
        .agg(
            F.count("*").alias("n_documents"),
            F.sum(F.length(payload)).alias("n_chars"),
            F.sum(F.octet_length(payload)).alias("n_bytes"),
            F.sum((~F.col("is_usable")).cast("int")).alias("n_unusable"),
            F.sum("n_listed").alias("n_stations"),
        )
    )


def compute_hourly_coverage(raw_log: DataFrame) -> DataFrame:
    """Classify each hour in the log's ingest range as `fetched`, `recovered` from overlapping documents, or `lost`.

    `n_documents` counts the usable documents ingested in the hour, and `n_stations` the stations
    with an observation in it, regardless of arrival time. Each document is parsed once for both counts.
    """
    ingest_hour = to_epoch_hour(F.col("ingested_at"))
    fetch_event = F.struct(
        ingest_hour.alias("hour_no"), F.lit(None).cast("bigint").alias("station_id")
    )
    observation_event = F.struct(
        to_epoch_hour(F.col("observation_ts")).alias("hour_no"), "station_id"
    )
    events = F.array(
        F.when(F.col("opens_document"), fetch_event),
        F.when(F.col("is_entry"), observation_event),
    )
    hourly_counts = (
        _explode_raw_entries(raw_log)
        .select(F.inline(events))
        .dropna(subset=["hour_no"])
        .groupBy("hour_no", "station_id")
        .agg(F.count_if(F.isnull("station_id")).alias("n_documents"))
        .groupBy("hour_no")
        .agg(
            F.sum("n_documents").alias("n_documents"),
            F.count("station_id").alias("n_stations"),
        )
    )
    calendar = raw_log.agg(
        F.sequence(F.min(ingest_hour), F.max(ingest_hour)).alias("hours")
    )
    status = (
        F.when(F.col("n_documents") > 0, "fetched")
        .when(F.col("n_stations") > 0, "recovered")
        .otherwise("lost")
    )
    return (
        calendar.select(F.explode("hours").alias("hour_no"))
        .join(hourly_counts, "hour_no", "left")
        .fillna(0)
        .select(
            epoch_hour_to_timestamp(F.col("hour_no")).alias("hour_start"),
            "n_documents",
            "n_stations",
            status.alias("status"),
        )
    )


def profile_fields(raw_log: DataFrame) -> DataFrame:
    """Return the value count, station count, and first and last ingest time per entry field and JSON type."""
    entries = _explode_raw_entries(raw_log).filter("is_entry")
    return (
        explode_json(entries, F.col("entry"), key="field", value="content")
        .dropna(subset=["field"])
        .groupBy("field", json_type(F.col("content")).alias("json_type"))
        .agg(
            F.count("*").alias("n_values"),
            F.count_distinct("station_id").alias("n_stations"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
        .withColumn("is_known", F.col("field").isin(*MEASURE_FIELDS.values()))
    )


def reconcile_entry_counts(raw_log: DataFrame) -> DataFrame:
    """Count the station keys received for each observation date, broken down by outcome.

    `n_sent` is always the sum of `n_null`, `n_bad_key`, `n_superseded` and `n_curated`.
    `n_curated` equals the curated table's row count for that date.
    """
    has_station = F.isnotnull("station_id")
    n_entries = F.col("n_entries")
    is_curated = has_station & (n_entries > 0)
    return (
        unpack_log(raw_log)
        .filter(F.isnotnull("station_key"))
        .groupBy(*READING_KEY)
        .agg(F.count("*").alias("n_sent"), F.count_if("has_entry").alias("n_entries"))
        .groupBy(F.col("observation_ts").cast("date").alias("dt"))
        .agg(
            F.sum("n_sent").alias("n_sent"),
            F.sum(F.col("n_sent") - n_entries).alias("n_null"),
            F.sum(F.when(has_station, 0).otherwise(n_entries)).alias("n_bad_key"),
            F.sum(F.when(is_curated, n_entries - 1).otherwise(0)).alias("n_superseded"),
            F.count_if(is_curated).alias("n_curated"),
        )
    )


def classify_station_elements(raw_log: DataFrame) -> DataFrame:
    """Label each element of each distinct station list with its curation outcome.

    The `fate` column is `superseded_document`, `no_id`, `superseded_element`, or `current` for the elements
    that make up the curated table.
    """
    digest = F.sha2("payload", 256).alias("digest")
    list_key = ["dt", "ingested_at", "digest"]
    latest_lists = materialize(get_latest_list_per_day(raw_log).select("*", digest))
    distinct_lists = raw_log.select(
        "dt", "ingested_at", "payload", digest
    ).dropDuplicates(list_key)
    superseded = explode_station_lists(
        distinct_lists.join(latest_lists, list_key, "left_anti")
    )

    candidates = materialize(explode_station_lists(latest_lists))
    current_elements = get_latest_elements(candidates).select(
        "dt", "element_pos", F.lit("current").alias("fate")
    )
    drop_reason = F.when(F.isnull("station_id"), "no_id").otherwise(
        "superseded_element"
    )
    return (
        candidates.join(current_elements, ["dt", "element_pos"], "left")
        .withColumn("fate", F.coalesce("fate", drop_reason))
        .unionByName(superseded.withColumn("fate", F.lit("superseded_document")))
        .select(
            "dt",
            "ingested_at",
            "element_pos",
            "station_id",
            *STATION_ATTRIBUTES,
            "fate",
        )
    )


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume ingested per feed and hour."""
    return compute_ingest_volume(
        OBSERVATIONS_RAW.read(spark, data_dir), STATIONS_RAW.read(spark, data_dir)
    )


def fetch_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly fetch coverage, including whether missed hours were recovered from other documents."""
    return compute_hourly_coverage(OBSERVATIONS_RAW.read(spark, data_dir))


def observation_faults(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine and return every fault in the raw observations. With `strict`, any fault raises an error."""
    table = Warehouse.scratch(spark).table(OBSERVATION_FAULTS)
    quarantine(
        table, list_faults(unpack_log(OBSERVATIONS_RAW.read(spark, data_dir))), strict
    )
    return table.read().drop("dt")


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in observation entries to detect schema drift."""
    return profile_fields(OBSERVATIONS_RAW.read(spark, data_dir))


def station_feature_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each station list element reached the curated table, or why it was dropped."""
    return classify_station_elements(STATIONS_RAW.read(spark, data_dir))


def entry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw entry counts with curated row counts to show that no data is lost between layers."""
    return reconcile_entry_counts(OBSERVATIONS_RAW.read(spark, data_dir))


def _explode_raw_entries(raw_log: DataFrame) -> DataFrame:
    """Explode usable documents without applying a schema, leaving each `entry` as a VARIANT.

    Each usable document produces at least one row; `opens_document` flags the first.
    """
    parsed = parse_documents(
        spread(raw_log.select("ingested_at", "payload")), "payload", OBJECT
    ).filter(F.isnull("fault"))
    timestamp_rows = explode_json(
        parsed, F.col("document"), pos="time_pos", key="time_key", value="stations"
    )
    timestamp_rows = timestamp_rows.withColumn(
        "observation_ts", parse_iso_time(F.col("time_key"))
    )
    stations = F.when(F.isnotnull("observation_ts"), F.col("stations"))
    return (
        explode_json(
            timestamp_rows,
            stations,
            pos="station_pos",
            key="station_key",
            value="entry",
        )
        .withColumn("station_id", parse_station_key(F.col("station_key")))
        .withColumn("is_entry", F.isnotnull("station_id") & ~F.is_variant_null("entry"))
        .withColumn(
            "opens_document",
            F.zeroifnull("time_pos") + F.zeroifnull("station_pos") == 0,
        )
    )
