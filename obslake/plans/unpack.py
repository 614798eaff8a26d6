"""Parse and flatten raw JSON documents into typed rows, one per station entry or listed station."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.functions.clock import parse_iso_time, parse_offset_time
from obslake.functions.json_values import ARRAY, OBJECT, get_json_number, get_json_text
from obslake.functions.numbers import non_finite_to_null, whole_int
from obslake.functions.weather import MEASURE_FIELDS, MEASURES, WIND_CODE
from obslake.operators.documents import explode_json, parse_documents
from obslake.operators.parallelism import spread

# Up to 18 digits always fit in a bigint.
_STATION_KEY_PATTERN = r"\A[0-9]{1,18}\z"
_ENTRY_TYPE = (
    "struct<" + ", ".join(f"{field}: double" for field in MEASURE_FIELDS.values()) + ">"
)
_STATIONS_TYPE = f"map<string, {_ENTRY_TYPE}>"


def parse_station_key(key: Column) -> Column:
    """Parse a key of 1 to 18 ASCII digits as a station id. Return null for any other key."""
    return F.when(key.rlike(_STATION_KEY_PATTERN), key.try_cast("bigint"))


def unpack_observations(
    documents: DataFrame, accept_offsets: bool = False
) -> DataFrame:
    """Flatten `{time: {station: entry}}` payloads to their deepest valid level, without raising on malformed input.

    Returns one row per station key, plus one for each document or time key that yields no station keys, so
    `is_entry` and `list_faults` can both be evaluated from a single pass. `payload` is replaced by:

    time_key, station_key: the raw keys, parsed into `observation_ts` and `station_id` when valid.
    has_entry: whether the station key maps to a value other than JSON null.
    the eight measures: each a finite number or null.
    bad_fields: comma-separated names of the fields whose value is not a valid number.
    fault: the outermost validation error in the document or its keys.

    A time key with a UTC offset is invalid unless `accept_offsets` is set.
    """
    parse_time = parse_offset_time if accept_offsets else parse_iso_time
    time_key = F.col("time_key")
    observation_ts = F.col("observation_ts")
    stations = F.col("stations")
    entry, fault = F.col("entry"), F.col("fault")
    passthrough_columns = [name for name in documents.columns if name != "payload"]

    time_fault = F.when(
        time_key.isNotNull() & observation_ts.isNull(), "bad_time_key"
    ).when(
        time_key.isNotNull() & stations.isNull() & ~F.col("is_regular"),
        "bad_time_value",
    )
    station_fault = F.when(
        entry.isNotNull() & F.col("station_id").isNull(), "bad_station_key"
    )
    raw_values = {name: entry[field] for name, field in MEASURE_FIELDS.items()}
    measures = {
        name: whole_int(value) if name == WIND_CODE else non_finite_to_null(value)
        for name, value in raw_values.items()
    }
    bad_fields = [
        F.when(F.isnull(name) & raw_values[name].isNotNull(), field)
        for name, field in MEASURE_FIELDS.items()
    ]
    return (
        _parse_typed_documents(documents)
        .select(
            *passthrough_columns,
            fault,
            "is_regular",
            F.explode_outer("times").alias("time_key", "stations"),
        )
        .withColumn("observation_ts", parse_time(time_key))
        .withColumn("fault", F.coalesce(fault, time_fault))
        .select(
            "*",
            F.explode_outer(F.when(fault.isNull(), stations)).alias(
                "station_key", "entry"
            ),
        )
        .withColumns(
            {"station_id": parse_station_key(F.col("station_key")), **measures}
        )
        .select(
            *passthrough_columns,
            time_key,
            "station_key",
            observation_ts,
            "station_id",
            entry.isNotNull().alias("has_entry"),
            *MEASURES,
            F.concat_ws(",", *bad_fields).alias("bad_fields"),
            F.coalesce(fault, station_fault).alias("fault"),
        )
    )


def _parse_typed_documents(documents: DataFrame) -> DataFrame:
    """Add `fault` and `times`, the document parsed as a typed map in which NaN marks an invalid value.

    Nearly all documents match the expected schema of objects, unquoted numbers and nulls (`is_regular`).
    `from_json` parses those several times faster than VARIANT lookups, but it rejects anything else, so
    the rest fall back to per-value conversion. It also accepts duplicate keys, which is why every
    document is first parsed as a VARIANT too.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "refused"}
    wrapped_json = F.when(
        F.col("fault").isNull(), F.concat(F.lit('{"times":'), "payload", F.lit("}"))
    )
    parsed = F.from_json(
        wrapped_json, f"times map<string, {_STATIONS_TYPE}>, refused string", options
    )
    matches_schema = F.col("_typed.refused").isNull()
    times = F.when(matches_schema, F.col("_typed.times")).otherwise(
        _convert_document(F.col("document"))
    )
    return (
        parse_documents(documents, "payload", OBJECT)
        .withColumn("_typed", parsed)
        .withColumns({"is_regular": matches_schema, "times": times})
    )


def _convert_document(document: Column) -> Column:
    """Convert a VARIANT to a typed map. A time key maps to null only if its value is neither an object nor null."""

    def convert_entry(_key: Column, entry: Column) -> Column:
        measures = (
            get_json_number(entry, f"$.{field}").alias(field)
            for field in MEASURE_FIELDS.values()
        )
        return F.when(~F.is_variant_null(entry), F.struct(*measures))

    def convert_stations(_key: Column, stations: Column) -> Column:
        entries = F.when(F.is_variant_null(stations), F.create_map()).otherwise(
            variant_to_map(stations)
        )
        return F.transform_values(entries, convert_entry)

    def variant_to_map(value: Column) -> Column:
        return value.try_cast("map<string, variant>")

    return F.transform_values(variant_to_map(document), convert_stations)


def is_entry(
    keep_null_entries: bool = False, keep_bad_station_keys: bool = False
) -> Column:
    """Return a predicate matching the unpacked rows that are readings.

    With `keep_null_entries`, a JSON null counts as a reading with null measures. With
    `keep_bad_station_keys`, an entry with an invalid station key counts as a reading with a null `station_id`.
    """
    has_station = F.col("station_id").isNotNull()
    has_entry = F.col("has_entry")
    return (has_station & (has_entry | F.lit(keep_null_entries))) | (
        has_entry & F.lit(keep_bad_station_keys)
    )


def is_faulty() -> Column:
    """Return a predicate matching unpacked rows with errors. Readings with invalid measures also match `is_entry`."""
    return F.isnotnull("fault") | (F.col("bad_fields") != "")


def list_faults(unpacked: DataFrame) -> DataFrame:
    """Return one row per validation error in unpacked documents, with its reason, raw key path and ingestion date."""
    fault = F.col("fault")
    bad_fields = F.col("bad_fields")
    return unpacked.filter(is_faulty()).select(
        "ingested_at",
        F.coalesce(fault, F.lit("bad_number")).alias("reason"),
        "time_key",
        "station_key",
        F.explode_outer(F.when(fault.isNull(), F.split(bad_fields, ","))).alias(
            "field"
        ),
        F.col("ingested_at").cast("date").alias("dt"),
    )


def with_curated_columns(
    readings: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Project typed readings to the curated schema, followed by `extra_columns`.

    The date and hour come from the observation time, not the ingestion time.
    """
    return readings.select(
        "station_id",
        F.col("observation_ts").cast("date").alias("dt"),
        F.hour("observation_ts").alias("hour_of_day"),
        "observation_ts",
        *MEASURES,
        "ingested_at",
        *extra_columns,
    )


def unpack_log(raw_log: DataFrame, accept_offsets: bool = False) -> DataFrame:
    """Apply `unpack_observations` to a raw log or stream across all cores, passing through only `ingested_at`."""
    return unpack_observations(
        spread(raw_log.select("ingested_at", "payload")), accept_offsets
    )


def extract_observation_entries(raw_log: DataFrame) -> DataFrame:
    """Return every entry in a raw observation log or stream as a typed row, including all versions and duplicates."""
    return with_curated_columns(unpack_log(raw_log).filter(is_entry()))


def explode_station_lists(documents: DataFrame) -> DataFrame:
    """Explode each valid station list into one row per element, including JSON nulls.

    `payload` is replaced by `element_pos`, `station_id`, `station_name`, `longitude` and
    `latitude`, each null if missing or invalid. Other columns pass through.
    """
    feature = F.col("feature")
    parsed = parse_documents(documents, "payload", ARRAY)
    return (
        explode_json(parsed, F.col("document"), pos="element_pos", value="feature")
        .filter(F.col("element_pos").isNotNull())
        .select(
            *(name for name in documents.columns if name != "payload"),
            "element_pos",
            whole_int(get_json_number(feature, "$.properties.idEstacao")).alias(
                "station_id"
            ),
            get_json_text(feature, "$.properties.localEstacao").alias("station_name"),
            non_finite_to_null(
                get_json_number(feature, "$.geometry.coordinates[0]")
            ).alias("longitude"),
            non_finite_to_null(
                get_json_number(feature, "$.geometry.coordinates[1]")
            ).alias("latitude"),
        )
    )
