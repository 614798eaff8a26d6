"""Helpers for building small test inputs."""

from __future__ import annotations

import datetime
import json
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from obslake.functions.weather import MEASURES
from obslake.sources.inputs import INPUTS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_ts(day: float, hours: float = 0, seconds: float = 0) -> datetime.datetime:
    """Return a timestamp relative to the start of March 2024, where day 1 is 2024-03-01."""
    return datetime.datetime(2024, 3, 1) + datetime.timedelta(
        days=day - 1, hours=hours, seconds=seconds
    )


def make_date(day: int) -> datetime.date:
    """Return a date using the same day numbering as `make_ts`."""
    return make_ts(day).date()


def make_arrow_table(schema: str, rows: Iterable[Sequence[Any]]) -> pa.Table:
    """Rows as an Arrow table with a flat schema such as `id int, name string`."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Build a DataFrame from rows and a flat DDL schema."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_inputs(data_dir: Path, **tables: Iterable[Sequence[Any]]) -> str:
    """Write all input tables to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in INPUTS:
        pq.write_table(
            make_arrow_table(table.schema, tables.get(table.name, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def make_reading(
    station_id: int,
    time: datetime.datetime,
    ingested_at: datetime.datetime | None = None,
    **measures,
) -> tuple:
    """Build a reading log row. `ingested_at` defaults to 15 minutes after the event time."""
    ingested_at = ingested_at or time + datetime.timedelta(minutes=15)
    return station_id, time, *(dict.fromkeys(MEASURES) | measures).values(), ingested_at


def make_observation_document(ingested_at: datetime.datetime, payload: Any) -> tuple:
    """Build a raw observation log row. String payloads are used as is; anything else is serialized to JSON."""
    return (
        ingested_at,
        ingested_at.date(),
        f"{ingested_at:%H}",
        _serialize_payload(payload),
    )


def make_station_list(
    ingested_at: datetime.datetime, payload: Any, dt: datetime.date | None = None
) -> tuple:
    """Build a raw station log row. The partition date `dt` defaults to the ingestion date."""
    return ingested_at, dt or ingested_at.date(), _serialize_payload(payload)


def make_response(
    fetch_id: int, fetched_at: datetime.datetime, payload: dict | list
) -> tuple:
    """Build an HTTP 200 response row, from the stations feed for a list payload and the observations feed otherwise."""
    return (
        fetch_id,
        "stations" if isinstance(payload, list) else "observations",
        fetched_at,
        200,
        _serialize_payload(payload),
    )


def make_feature(
    station_id: Any, name: Any = "Somewhere", coordinates: Any = (-9.0, 38.0)
) -> dict[str, Any]:
    """Build a GeoJSON-style feature for a station list."""
    return {
        "properties": {"idEstacao": station_id, "localEstacao": name},
        "geometry": {"coordinates": coordinates},
    }


def _serialize_payload(payload: Any) -> str:
    return (
        payload if isinstance(payload, str) else json.dumps(payload, ensure_ascii=False)
    )
