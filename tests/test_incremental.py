"""Tests for crash safety, idempotency and write scope of merges, refreshes, backfills, compaction and export."""

import json
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from obslake.operators.checks import DataQualityError
from obslake.plans import incremental
from obslake.plans.compaction import ARCHIVED_LOG, COMPACTED_LOG, compact
from obslake.plans.curated import (
    OBSERVATION_FAULTS,
    STG_OBSERVATIONS,
    CurationRules,
    curated_observations,
)
from obslake.plans.delivery import hourly_facts
from obslake.plans.export import export_features
from obslake.plans.incremental import (
    backfill_hourly,
    merge_observations,
    merge_stations,
    refresh_daily,
)
from obslake.plans.models import FACT_DAILY, FACT_HOURLY
from obslake.plans.typed_logs import get_latest_readings, with_observation_date
from obslake.sources.inputs import OBSERVATIONS_RAW, READING_LOG, STATION_LOG
from obslake.sources.warehouse import Table, days_of
from tests.compare import assert_tables_equal, to_sorted_rows
from tests.rows import (
    make_ts,
    make_df,
    make_observation_document,
    make_date,
    make_reading,
)
from tests.stops import stopped_while_writing

HISTORY = [
    make_reading(station, make_ts(day), make_ts(5), temperatura=1.0)
    for station in (1, 2)
    for day in (1, 2)
]


@pytest.fixture
def raw(spark):
    entry = {"temperatura": 2}
    older = make_observation_document(make_ts(4), {"2024-03-02T00:00": {"1": entry}})
    newer = make_observation_document(
        make_ts(6), {"2024-03-02T00:00": {"2": entry}, "2024-03-03T00:00": {"2": entry}}
    )
    return make_df(spark, OBSERVATIONS_RAW.schema, [older, newer])


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_merge_is_atomic_and_idempotent(
    spark, warehouse, raw, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(incremental, "_MAX_BROADCAST_KEY_BYTES", broadcast_bytes)
    table = warehouse.table(STG_OBSERVATIONS)
    table.replace(get_latest_readings(make_df(spark, READING_LOG.schema, HISTORY)))
    initial_df = table.read()
    first_partition = table.folders()[0]
    with stopped_while_writing(STG_OBSERVATIONS):
        merge_observations(warehouse, raw)
    assert_tables_equal(table.read(), initial_df)

    merged_df = merge_observations(warehouse, raw)
    assert to_sorted_rows(
        merged_df.select("station_id", F.day("dt"), "temperatura", "action")
    ) == [
        *[(1, 1, 1.0, "kept"), (1, 2, 1.0, "kept")],
        *[(2, 1, 1.0, "kept"), (2, 2, 2.0, "updated"), (2, 3, 2.0, "inserted")],
    ]
    assert first_partition in table.folders()
    assert_tables_equal(
        merge_observations(warehouse, raw),
        merged_df.withColumn("action", F.lit("kept")),
    )


@pytest.mark.parametrize("buckets", [1, 3])
def test_merge_broadcasts_and_compares_only_partitions_with_existing_rows(
    spark, warehouse, raw, buckets
):
    warehouse.lay_out(buckets)
    warehouse.table(STG_OBSERVATIONS).replace(
        get_latest_readings(make_df(spark, READING_LOG.schema, HISTORY))
    )
    with (
        mock.patch.object(F, "broadcast", wraps=F.broadcast) as broadcast_spy,
        mock.patch.object(
            incremental, "label_changes", wraps=incremental.label_changes
        ) as label_changes_spy,
        mock.patch.object(incremental, "days_of", wraps=days_of) as days_of_spy,
    ):
        merged_df = merge_observations(warehouse, raw)
    days_of_spy.assert_not_called()
    assert to_sorted_rows(broadcast_spy.call_args.args[0].select("_key.*")) == [
        (1, make_ts(2)),
        (2, make_ts(2)),
    ]
    assert days_of(label_changes_spy.call_args.args[1]) == [make_date(2)]
    assert to_sorted_rows(merged_df.select("station_id", F.day("dt"), "action")) == [
        *[(1, 1, "kept"), (1, 2, "kept")],
        *[(2, 1, "kept"), (2, 2, "updated"), (2, 3, "inserted")],
    ]


def test_merge_handles_empty_input_duplicate_documents_and_null_target_key(
    spark, warehouse
):
    def merge(*documents):
        merged_df = merge_observations(
            warehouse, make_df(spark, OBSERVATIONS_RAW.schema, documents)
        )
        return to_sorted_rows(merged_df.select("station_id", F.day("dt"), "action"))

    def make_document(day):
        return make_observation_document(
            make_ts(6), {f"{make_date(day)}T00:00": {"1": {}, "2": None}}
        )

    history = [make_reading(None, make_ts(1)), make_reading(1, make_ts(1))] * 2
    warehouse.table(STG_OBSERVATIONS).replace(
        get_latest_readings(make_df(spark, READING_LOG.schema, history))
    )
    unchanged = [(None, 1, "kept"), (1, 1, "kept")]
    assert merge() == unchanged
    assert merge(
        make_document(2), make_document(2), (make_ts(6), make_date(6), "00", None)
    ) == [*unchanged, (1, 2, "inserted")]
    # In a rewritten partition, a null key matches no existing row.
    assert merge(make_document(1), make_document(1)) == [
        (None, 1, "inserted"),
        (1, 1, "updated"),
        (1, 2, "kept"),
    ]


def test_upsert_rejects_null_partition_date(spark, warehouse):
    table = warehouse.table(STG_OBSERVATIONS)
    table.replace(get_latest_readings(make_df(spark, READING_LOG.schema, HISTORY)))
    updates_df = get_latest_readings(
        make_df(
            spark,
            READING_LOG.schema,
            [make_reading(1, None, make_ts(6)), make_reading(1, make_ts(3))],
        )
    )
    with pytest.raises(ValueError, match="outside the days"):
        incremental.upsert_partitions(
            table, updates_df, ["station_id", "observation_ts"], ["ingested_at"]
        )
    assert table.version() == 1


@pytest.mark.parametrize(
    ("rules", "message"),
    [
        (CurationRules(keep_bad_station_keys=True), r"not_null\(station_id\)"),
        (CurationRules(strict=True), "1 faults"),
    ],
)
def test_merge_and_backfill_fail_on_null_key_or_strict_mode_fault(
    spark, warehouse, rules, message
):
    raw_df = make_df(
        spark,
        OBSERVATIONS_RAW.schema,
        [
            make_observation_document(
                make_ts(4), {"2024-03-02T00:00": {"1": {}, "x": {}}}
            )
        ],
    )
    with pytest.raises(DataQualityError, match=message):
        merge_observations(warehouse, raw_df, rules)
    with pytest.raises(DataQualityError, match=message):
        backfill_hourly(warehouse, raw_df, make_date(1), make_date(2), rules)
    assert (
        not warehouse.table(STG_OBSERVATIONS).exists()
        and not warehouse.table(FACT_HOURLY).exists()
    )
    assert to_sorted_rows(
        warehouse.table(OBSERVATION_FAULTS).read().select("reason")
    ) == [("bad_station_key",)]


def test_older_station_listing_never_overwrites_newer(spark, warehouse):
    def merge(*listings):
        rows = [
            (station, name, 0.0, 0.0, make_date(day), make_ts(ingest_day))
            for station, name, day, ingest_day in listings
        ]
        merged_df = merge_stations(warehouse, make_df(spark, STATION_LOG.schema, rows))
        return to_sorted_rows(merged_df.select("station_id", "station_name", "action"))

    assert merge((1, "Old", 5, 5), (2, "Old", 5, 5)) == [
        (1, "Old", "inserted"),
        (2, "Old", "inserted"),
    ]
    assert merge((1, "Loaded late", 4, 9), (2, None, 5, 6)) == [
        (1, "Old", "kept"),
        (2, None, "updated"),
    ]
    assert merge((1, "Loaded late", 4, 9), (2, None, 5, 6)) == [
        (1, "Old", "kept"),
        (2, None, "kept"),
    ]


def test_refresh_recomputes_corrected_minimum_and_writes_only_its_partition(
    spark, warehouse
):
    def refresh(increment):
        log_df = with_observation_date(
            make_df(spark, READING_LOG.schema, HISTORY + increment)
        )
        refresh_daily(
            warehouse,
            make_df(spark, READING_LOG.schema, increment),
            lambda days: log_df.filter(log_df.dt.isin(days)),
        )

    table = warehouse.table(FACT_DAILY)
    refresh(HISTORY)
    first_partition = table.folders()[0]
    for _ in range(2):
        refresh([make_reading(2, make_ts(2), make_ts(6), temperatura=9.0)])
        daily_rows = to_sorted_rows(
            table.read().select("station_id", F.day("dt"), "hours_present", "temp_min")
        )
        assert daily_rows == [
            (1, 1, 1, 1.0),
            (1, 2, 1, 1.0),
            (2, 1, 1, 1.0),
            (2, 2, 1, 9.0),
        ]
    assert first_partition in table.folders()


def test_backfill_overwrites_exactly_its_date_range(spark, warehouse, raw):
    table = warehouse.table(FACT_HOURLY)
    history = [*HISTORY, make_reading(1, make_ts(3), temperatura=1.0)]
    table.replace(
        hourly_facts(get_latest_readings(make_df(spark, READING_LOG.schema, history)))
    )
    last_partition = table.folders()[-1]
    with stopped_while_writing(FACT_HOURLY):
        backfill_hourly(warehouse, raw, make_date(1), make_date(2))
    for _ in range(2):
        backfill_hourly(warehouse, raw, make_date(1), make_date(2))
        hourly_rows = to_sorted_rows(
            table.read().select("station_id", F.day("dt"), "temperatura")
        )
        assert hourly_rows == [(1, 2, 2.0), (1, 3, 1.0), (2, 2, 2.0)]
    assert last_partition in table.folders()
    with pytest.raises(ValueError, match="after the last"):
        backfill_hourly(warehouse, raw, make_date(2), make_date(1))


def test_compaction_preserves_curated_rows_and_loses_no_documents(
    spark, warehouse, odd_data
):
    raw_df = OBSERVATIONS_RAW.read(spark, odd_data)
    compact(warehouse, raw_df)
    compacted_df = warehouse.table(COMPACTED_LOG).read()
    archived_df = warehouse.table(ARCHIVED_LOG).read()
    assert_tables_equal(
        curated_observations(compacted_df), curated_observations(raw_df)
    )
    assert_tables_equal(compacted_df.union(archived_df), raw_df.distinct())
    assert not archived_df.isEmpty()


def test_compaction_handles_duplicates_ties_empty_documents_and_null_keys(
    spark, warehouse
):
    def make_document(day, entries):
        return make_observation_document(make_ts(day), {"2024-03-01T00:00": entries})

    entry = {"temperatura": 20}
    superseded = make_document(1, {"1": {}})
    duplicated = make_document(2, {"1": entry, "2": None, "x": entry})
    tied = make_document(2, {"1": entry, "3": entry})
    # The malformed payloads are synthetic.
    empty_documents = [
        make_observation_document(make_ts(day), payload)
        for day, payload in ((3, "{}"), (4, "[]"), (5, '{"2024'), (6, ""))
    ]
    null_key_documents = [
        (None, *make_document(7, {"4": entry})[1:]),
        (make_ts(8), make_date(8), "00", None),
    ]
    raw_df = make_df(
        spark,
        OBSERVATIONS_RAW.schema,
        [
            superseded,
            duplicated,
            duplicated,
            tied,
            *empty_documents,
            *empty_documents,
            *null_key_documents,
        ],
    )

    report_df = compact(warehouse, raw_df).select(
        F.day("ingested_at"), "n_copies", "n_entries", "n_current", "keep"
    )
    assert to_sorted_rows(report_df) == [
        *[
            (None, 1, 1, 1, True),
            (1, 1, 1, 0, False),
            (2, 1, 2, 2, True),
            (2, 2, 1, 1, True),
        ],
        *[(day, 2, 0, 0, False) for day in (3, 4, 5, 6)],
        (8, 1, 0, 0, False),
    ]
    assert to_sorted_rows(warehouse.table(COMPACTED_LOG).read()) == sorted(
        [duplicated, tied]
    )
    assert to_sorted_rows(warehouse.table(ARCHIVED_LOG).read()) == [
        superseded,
        *empty_documents,
    ]


def test_compaction_splits_log_without_rereading_report(warehouse, raw):
    with mock.patch.object(
        Table, "read", autospec=True, side_effect=Table.read
    ) as read_spy:
        compact(warehouse, raw)
    # The only read loads the report that is returned.
    assert read_spy.call_count == 1


def test_export_writes_one_feature_per_line_and_overwrites_previous_export(
    spark, warehouse
):
    schema = (
        "station_id bigint, station_name string, longitude double, latitude double, ts_hour timestamp_ntz, "
        "temperatura double, wind_dir_label string, has_precip boolean"
    )
    export_features(
        warehouse,
        make_df(
            spark, schema, [(9, "Closed", None, None, make_ts(1), None, None, False)]
        ),
    )
    latest_df = make_df(
        spark, schema, [(1, 'Praça\n"A"', -9.0, 38.5, make_ts(1, 8), None, "N", True)]
    )
    export_dir = export_features(warehouse, latest_df)
    lines = [
        line
        for file in Path(export_dir).glob("part-*")
        for line in file.read_text(encoding="utf-8").splitlines()
    ]
    assert list(map(json.loads, lines)) == [
        {
            "type": "Feature",
            "geometry": {"type": "Point", "coordinates": [-9.0, 38.5]},
            "properties": {
                "idEstacao": 1,
                "localEstacao": 'Praça\n"A"',
                "time": "2024-03-01T08:00:00",
                "temperatura": None,
                "wind_dir_label": "N",
                "has_precip": True,
            },
        }
    ]
