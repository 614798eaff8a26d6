"""Test streaming queries with incremental input, mid-batch failures and restarts."""

import itertools
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from obslake.plans.curated import OBSERVATION_FAULTS, STG_OBSERVATIONS, STG_STATIONS
from obslake.plans.ingest import DESTINATIONS
from obslake.plans.models import (
    DIM_STATION,
    FACT_DAILY,
    FACT_LATEST,
    derive_model,
    make_raw_log_reader,
)
from obslake.plans.rebuild import rebuild
from obslake.sources.inputs import (
    FEED_RESPONSES,
    OBSERVATIONS_RAW,
    READING_LOG,
    STATIONS_RAW,
)
from obslake.sql_statements import load_statement
from obslake.streaming import documents, readings
from tests.compare import assert_tables_equal, to_sorted_rows, run_sql
from tests.odd_network import generate_edge_case_tables
from tests.rows import (
    make_arrow_table,
    make_ts,
    make_feature,
    make_observation_document,
    make_date,
    make_reading,
    make_station_list,
    write_inputs,
)
from tests.stops import stopped_while_writing


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that writes rows to a new input file and runs a stream over it.

    If `stop_at` is given, the stream is first interrupted while writing that table and then restarted.
    """
    file_numbers = itertools.count()

    def write_and_run(source, rows, start_stream, stop_at=None):
        folder = tmp_path / f"{source.name}.parquet"
        folder.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(source.schema, rows),
            folder / f"{next(file_numbers)}.parquet",
        )
        if stop_at:
            with stopped_while_writing(stop_at):
                start_stream(
                    warehouse, source.stream(spark, str(tmp_path))
                ).awaitTermination()
        start_stream(warehouse, source.stream(spark, str(tmp_path))).awaitTermination()

    return write_and_run


@pytest.fixture
def deliver_shuffled(deliver):
    """Return a function that streams an edge-case table in two random halves, optionally interrupting the second."""

    def run(source, start_stream, stop_at=None):
        rows = generate_edge_case_tables()[source.name]
        random.Random(5).shuffle(rows)
        deliver(source, rows[::2], start_stream)
        deliver(source, rows[1::2], start_stream, stop_at=stop_at)

    return run


def delete_last_commit(warehouse, stream_name):
    """Delete the latest checkpoint commit to simulate a crash after a batch's writes but before Spark commits it."""
    commits_dir = Path(warehouse.checkpoint_path(stream_name), "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_every_response_is_ingested_exactly_once(warehouse, deliver_shuffled):
    deliver_shuffled(
        FEED_RESPONSES, documents.start_ingest, stop_at=DESTINATIONS["stations"]
    )
    fetch_ids = [
        row.fetch_id
        for spec in DESTINATIONS.values()
        for row in warehouse.table(spec).read().collect()
    ]
    assert sorted(fetch_ids) == [
        row[0] for row in generate_edge_case_tables()[FEED_RESPONSES.name]
    ]


def test_unpacking_is_idempotent_on_batch_replay(
    warehouse, deliver, deliver_shuffled, odd_data
):
    deliver_shuffled(OBSERVATIONS_RAW, documents.start_unpacking)
    delete_last_commit(warehouse, documents.OBSERVATION_VERSIONS.name)
    deliver(OBSERVATIONS_RAW, [], documents.start_unpacking)
    assert_tables_equal(
        warehouse.table(documents.OBSERVATION_VERSIONS).read(),
        run_sql(load_statement("typed_entries"), odd_data),
    )


def test_curated_table_does_not_depend_on_arrival_order(
    warehouse, deliver_shuffled, odd_data
):
    deliver_shuffled(
        OBSERVATIONS_RAW, documents.start_curating, stop_at=STG_OBSERVATIONS
    )
    assert_tables_equal(
        warehouse.table(STG_OBSERVATIONS).read(),
        run_sql(load_statement("newest_entries"), odd_data),
    )


def test_station_dimension_does_not_depend_on_arrival_order(
    warehouse, deliver_shuffled, odd_data
):
    deliver_shuffled(
        STATIONS_RAW, documents.start_station_dimension, stop_at=STG_STATIONS
    )
    assert_tables_equal(
        warehouse.table(DIM_STATION).read(),
        run_sql(load_statement("station_dimension"), odd_data),
    )


def test_stations_missing_from_newer_snapshot_are_removed_or_fall_back_to_other_days(
    warehouse, deliver
):
    snapshots = [
        make_station_list(make_ts(1), [make_feature(1, "Earlier")]),
        make_station_list(
            make_ts(2), [make_feature(1), make_feature(2), make_feature(3)]
        ),
    ]
    deliver(STATIONS_RAW, snapshots, documents.start_station_dimension)
    newer_snapshot = make_station_list(make_ts(2, 5), [make_feature(3, "Newer")])
    deliver(
        STATIONS_RAW,
        [newer_snapshot],
        documents.start_station_dimension,
        stop_at=DIM_STATION,
    )
    dimension_df = warehouse.table(DIM_STATION).read()
    assert to_sorted_rows(dimension_df.select("station_id", "station_name")) == [
        (1, "Earlier"),
        (3, "Newer"),
    ]


def test_current_conditions_do_not_depend_on_arrival_order(
    spark, warehouse, deliver_shuffled, odd_data
):
    warehouse.table(DIM_STATION).replace(
        derive_model(DIM_STATION, make_raw_log_reader(spark, odd_data))
    )
    deliver_shuffled(
        OBSERVATIONS_RAW, documents.start_current_conditions, stop_at=FACT_LATEST
    )
    assert_tables_equal(
        warehouse.table(FACT_LATEST).read(),
        run_sql(load_statement("latest_facts"), odd_data),
    )


def test_hourly_volume_counts_each_delivery_once_across_batches(warehouse, deliver):
    deliver(
        READING_LOG,
        [
            make_reading(1, make_ts(10, 2)),
            make_reading(1, make_ts(1), make_ts(10, 2.5)),
        ],
        readings.start_delivery_volume,
    )
    second_batch = [
        make_reading(1, make_ts(11), make_ts(10, 2.1)),
        make_reading(1, make_ts(10, 3)),
    ]
    deliver(
        READING_LOG,
        second_batch,
        readings.start_delivery_volume,
        stop_at=readings.DELIVERY_VOLUME,
    )
    assert to_sorted_rows(warehouse.table(readings.DELIVERY_VOLUME).read()) == [
        (make_ts(10, 2), 3, 1, 1),
        (make_ts(10, 3), 1, 0, 0),
    ]


def test_alert_stays_open_during_outage_and_closes_once(warehouse, deliver):
    def process_batch(*arrivals, stop_at=None):
        rows = [
            make_reading(station_id, make_ts(1), make_ts(1, hour))
            for station_id, hour in arrivals
        ]
        deliver(READING_LOG, rows, readings.start_silence_alerts, stop_at=stop_at)
        tables = map(
            warehouse.table, (readings.OPEN_SILENCES, readings.CLOSED_SILENCES)
        )
        return [to_sorted_rows(table.read().drop("dt")) for table in tables]

    assert process_batch((1, 0), (2, 3)) == [[], []]
    assert process_batch((2, 4)) == [[(1, make_ts(1), None, 4 * 3600)], []]
    assert process_batch((1, 5), (1, 5), stop_at=readings.LAST_HEARD) == [
        [],
        [(1, make_ts(1), make_ts(1, 5), 5 * 3600)],
    ]
    out_of_order = (2, 0.5)
    assert process_batch(out_of_order) == [
        [],
        [(1, make_ts(1), make_ts(1, 5), 5 * 3600)],
    ]
    assert process_batch((1, 1), stop_at=readings.LAST_HEARD) == [
        [],
        [(1, make_ts(1, 1), make_ts(1, 5), 4 * 3600)],
    ]
    assert process_batch((1, 3), (1, -4)) == [
        [],
        [(1, make_ts(1, -4), make_ts(1), 4 * 3600)],
    ]


def test_reading_stays_open_only_until_correction_period_ends(warehouse, deliver):
    def process_batch(*rows, stop_at=None):
        deliver(READING_LOG, rows, readings.start_final_readings, stop_at=stop_at)
        tables = map(
            warehouse.table,
            (readings.OPEN_READINGS, readings.FINAL_READINGS, readings.LATE_READINGS),
        )
        return [
            sorted(row.temperatura for row in table.read().collect())
            for table in tables
        ]

    def make_version(station_id, day, delay_seconds, temperature):
        return make_reading(
            station_id,
            make_ts(day),
            make_ts(day, 0, delay_seconds),
            temperatura=temperature,
        )

    future_dated = make_version(2, 9, -8 * 86_400, 7.0)
    assert process_batch(
        make_version(1, 1, 60, 1.0), future_dated, make_version(3, 2, 0, 8.0)
    ) == [[1, 7, 8], [], []]
    assert process_batch(make_version(1, 1, 86_400, 2.0)) == [[2, 7, 8], [], []]
    assert process_batch(
        *[make_version(1, 1, 86_401, 3.0)] * 2, stop_at=readings.OPEN_READINGS
    ) == [[7, 8], [2], [3, 3]]
    delete_last_commit(warehouse, readings.FINAL_READINGS.name)
    on_time_but_out_of_order = make_version(1, 1, 120, 4.0), make_version(
        4, 1, 120, 5.0
    )
    assert process_batch(*on_time_but_out_of_order) == [[7, 8], [2, 5], [3, 3]]


@pytest.mark.parametrize(
    ("start", "result", "name"),
    [
        (
            readings.start_final_readings,
            readings.routed_readings,
            "final_and_late_readings",
        ),
        (readings.start_silence_alerts, readings.all_silences, "long_silences"),
        (
            readings.start_delivery_volume,
            lambda w: w.table(readings.DELIVERY_VOLUME).read(),
            "hourly_deliveries",
        ),
    ],
)
def test_interleaved_backlog_in_multiple_batches_matches_single_batch_result(
    spark, warehouse, tmp_path, odd_data, start, result, name
):
    rows = generate_edge_case_tables()[READING_LOG.name]
    random.Random(6).shuffle(rows)
    for part in range(3):
        pq.write_table(
            make_arrow_table(READING_LOG.schema, rows[part::3]),
            tmp_path / f"{part}.parquet",
        )
    stream_reader = spark.readStream.schema(READING_LOG.schema).option(
        "maxFilesPerTrigger", 1
    )
    query = start(warehouse, stream_reader.parquet(f"{tmp_path}/*.parquet"))
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    assert_tables_equal(result(warehouse), run_sql(load_statement(name), odd_data))


def test_streaming_into_rebuilt_warehouse_matches_full_rebuild(
    spark, warehouse, deliver, tmp_path
):
    def make_document(ingest_hour, hour, station_id, temperature):
        entries = {station_id: {"temperatura": temperature}}
        return make_observation_document(
            make_ts(1, ingest_hour), {f"{make_date(1)}T{hour:02}:00": entries}
        )

    history = [
        make_document(12, 11, 1, 10),
        make_document(13, 12, 1, 20),
        make_document(13, 12, 2, -99),
        make_document(13, 12, 3, -99),
        make_document(13, 12, 4, 1),
    ]
    # Cases: a late-arriving older hour, a tie that keeps the stored sentinel, a tie that replaces it, and a newer hour.
    updates = [(14, 3, 1, 5.0), (13, 12, 2, -100.0), (13, 12, 3, 7.0), (14, 13, 4, 2.0)]
    snapshots = [make_station_list(make_ts(1), [make_feature(1)])]
    initial_data_dir = write_inputs(
        tmp_path / "before", observations_raw=history, stations_raw=snapshots
    )
    rebuild(warehouse, make_raw_log_reader(spark, initial_data_dir))
    deliver(
        OBSERVATIONS_RAW,
        [make_document(*row) for row in updates],
        documents.start_current_conditions,
    )
    typed_rows = [
        make_reading(
            station_id, make_ts(1, hour), make_ts(1, ingest_hour), temperatura=value
        )
        for ingest_hour, hour, station_id, value in updates
    ]
    deliver(READING_LOG, typed_rows, readings.start_daily_summaries)

    history += [make_document(*row) for row in updates]
    full_data_dir = write_inputs(
        tmp_path / "after", observations_raw=history, stations_raw=snapshots
    )
    assert_tables_equal(
        warehouse.table(FACT_LATEST).read(),
        run_sql(load_statement("latest_facts"), full_data_dir),
    )
    assert_tables_equal(
        warehouse.table(FACT_DAILY).read(),
        run_sql(load_statement("daily_facts"), full_data_dir),
    )


def test_malformed_streamed_record_is_quarantined_once(warehouse, deliver):
    malformed_document = make_observation_document(
        make_ts(2), {"2024-03-01T00:00": {"1": {"pressao": "high"}}}
    )
    deliver(
        OBSERVATIONS_RAW,
        [malformed_document],
        documents.start_curating,
        stop_at=STG_OBSERVATIONS,
    )
    deliver(OBSERVATIONS_RAW, [], documents.start_unpacking)
    assert to_sorted_rows(
        warehouse.table(OBSERVATION_FAULTS).read().select("reason", "field")
    ) == [("bad_number", "pressao")]


def test_null_key_fails_stream_before_write(warehouse, deliver):
    with pytest.raises(Exception, match=r"failed not_null\(station_id\)"):
        deliver(
            READING_LOG,
            [make_reading(None, make_ts(1))],
            readings.start_daily_summaries,
        )
    assert not warehouse.table(FACT_DAILY).exists()
