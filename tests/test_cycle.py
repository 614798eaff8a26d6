"""Tests that full and incremental hourly cycles match a rebuild from the raw logs with new responses appended."""

import re

import pytest
from pyspark.sql import functions as F

from obslake.plans.curated import (
    OBSERVATION_FAULTS,
    STG_OBSERVATIONS,
    STG_STATIONS,
    CurationRules,
)
from obslake.plans.cycle import (
    apply_raw_logs,
    ingest_then_rebuild,
    ingest_then_update,
    run_cycle,
)
from obslake.plans.ingest import bootstrap_raw_logs, ingest
from obslake.plans.models import (
    DIM_STATION,
    FACT_DAILY,
    FACT_ENRICHED,
    FACT_HOURLY,
    FACT_LATEST,
    make_raw_log_reader,
)
from obslake.sources.inputs import FEED_RESPONSES, OBSERVATIONS_RAW, STATIONS_RAW
from obslake.sql_statements import load_statement
from obslake.streaming.documents import start_cycles
from tests.compare import assert_tables_equal, to_sorted_rows, run_sql
from tests.rows import (
    make_ts,
    make_feature,
    make_df,
    make_date,
    make_response,
    write_inputs,
)
from tests.stops import stopped_while_writing

TABLES = {
    OBSERVATION_FAULTS: "document_faults",
    STG_OBSERVATIONS: "newest_entries",
    STG_STATIONS: "newest_stations",
    DIM_STATION: "station_dimension",
    FACT_HOURLY: "hourly_facts",
    FACT_ENRICHED: "enriched_facts",
    FACT_DAILY: "daily_facts",
    FACT_LATEST: "latest_facts",
}


@pytest.fixture(scope="module")
def extended_data(spark, odd_data, tmp_path_factory):
    """Return a data directory containing the edge-case raw logs with the accepted responses appended."""

    def append_accepted(raw_log, statement_name):
        columns = ", ".join(raw_log.read(spark, odd_data).columns)
        return to_sorted_rows(
            run_sql(
                f"FROM {raw_log.name} UNION ALL SELECT {columns} FROM ({load_statement(statement_name)})",
                odd_data,
            )
        )

    return write_inputs(
        tmp_path_factory.mktemp("extended"),
        observations_raw=append_accepted(
            OBSERVATIONS_RAW, "accepted_observation_documents"
        ),
        stations_raw=append_accepted(STATIONS_RAW, "accepted_station_lists"),
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [(ingest_then_rebuild, FACT_LATEST), (ingest_then_update, FACT_DAILY)],
)
def test_cycle_matches_rebuild_from_extended_logs(
    spark, odd_data, extended_data, job, table
):
    assert_tables_equal(
        job(spark, odd_data), run_sql(load_statement(TABLES[table]), extended_data)
    )


def test_streaming_cycles_match_rebuild_after_failure_and_restart(
    spark, warehouse, odd_data, extended_data
):
    warehouse.lay_out(station_buckets=3)
    bootstrap_raw_logs(warehouse, make_raw_log_reader(spark, odd_data))
    apply_raw_logs(warehouse)
    with stopped_while_writing(FACT_ENRICHED):
        start_cycles(
            warehouse, FEED_RESPONSES.stream(spark, odd_data)
        ).awaitTermination()
    start_cycles(warehouse, FEED_RESPONSES.stream(spark, odd_data)).awaitTermination()
    for spec, statement_name in TABLES.items():
        actual_df = warehouse.table(spec).read()
        expected = run_sql(load_statement(statement_name), extended_data)
        assert_tables_equal(
            actual_df.drop("dt") if spec == OBSERVATION_FAULTS else actual_df, expected
        )


@pytest.fixture
def cycle(spark, warehouse):
    """Return a function that runs an incremental cycle with one reading per given day and the given station names."""

    def run(hour, station_by_day, name_by_station):
        observations = {
            f"{make_date(day)}T00:00": {station_id: {}}
            for day, station_id in station_by_day.items()
        }
        stations = [
            make_feature(station_id, name)
            for station_id, name in name_by_station.items()
        ]
        responses = [
            make_response(2 * hour, make_ts(9, hour), observations),
            make_response(2 * hour + 1, make_ts(9, hour), stations),
        ]
        run_cycle(
            warehouse,
            make_df(spark, FEED_RESPONSES.schema, responses),
            incremental=True,
        )

    return run


def test_rename_reverted_after_failed_cycle_leaves_no_stale_name(warehouse, cycle):
    cycle(1, {1: 1}, {1: "Right"})
    with stopped_while_writing(FACT_DAILY):
        cycle(2, {}, {1: "Wrong"})
    cycle(3, {}, {1: "Right"})
    assert to_sorted_rows(
        warehouse.table(FACT_ENRICHED).read().select("station_name")
    ) == [("Right",)]


def test_rewrites_historical_partitions_only_for_renamed_or_removed_stations(
    warehouse, cycle
):
    def get_unchanged_days(spec):
        return [
            int(path[-2:])
            for path in warehouse.table(spec).folders()
            if "/write=1-" in path
        ]

    cycle(1, {1: 1, 2: 2, 3: 3, 4: 4}, {1: None, 2: "Old name", 3: "Withdrawn"})
    cycle(2, {5: 1}, {1: None, 2: "New name"})
    assert [
        get_unchanged_days(spec) for spec in (STG_OBSERVATIONS, FACT_HOURLY, FACT_DAILY)
    ] == [[1, 2, 3, 4]] * 3
    assert get_unchanged_days(FACT_ENRICHED) == [1, 4]
    enriched_rows = [
        (make_date(1), 1, None),
        (make_date(2), 2, "New name"),
        (make_date(3), 3, None),
        (make_date(4), 4, None),
        (make_date(5), 1, None),
    ]
    for spec, expected in (
        (FACT_ENRICHED, enriched_rows),
        (FACT_LATEST, enriched_rows[1:]),
    ):
        assert (
            to_sorted_rows(
                warehouse.table(spec).read().select("dt", "station_id", "station_name")
            )
            == expected
        )


def test_late_reading_or_rename_does_not_rewrite_other_buckets_or_existing_faults(
    spark, warehouse
):
    def run_and_get_written_keys(*responses):
        tables = list(
            map(
                warehouse.table,
                (STG_OBSERVATIONS, FACT_HOURLY, FACT_ENRICHED, FACT_DAILY),
            )
        )
        versions = [table.version() for table in tables]
        run_cycle(
            warehouse,
            make_df(spark, FEED_RESPONSES.schema, responses),
            incremental=True,
        )
        written_dfs = (
            table.read(written_after=version)
            for table, version in zip(tables, versions, strict=True)
        )
        return [
            to_sorted_rows(df.select(F.day("dt"), "station_id")) for df in written_dfs
        ]

    warehouse.lay_out(station_buckets=64)
    history = {
        f"{make_date(day)}T00:00": {"1": {}, "2": {}, "3": {}, "x": {}}
        for day in (1, 2)
    }
    run_and_get_written_keys(
        make_response(1, make_ts(3), history),
        make_response(2, make_ts(3), [make_feature(1), make_feature(2)]),
    )
    existing_fault_dirs = warehouse.table(OBSERVATION_FAULTS).folders()

    assert (
        run_and_get_written_keys(
            make_response(
                3, make_ts(3, 5), {f"{make_date(1)}T00:00": {"1": {}, "y": {}}}
            )
        )
        == [[(1, 1)]] * 4
    )
    assert warehouse.table(OBSERVATION_FAULTS).folders()[:-1] == existing_fault_dirs
    assert warehouse.table(DIM_STATION).version() == 1
    assert run_and_get_written_keys(
        make_response(4, make_ts(4), [make_feature(2, "Renamed")])
    ) == [[], [], [(1, 2), (2, 2)], []]


def test_latest_facts_break_ingestion_time_ties_across_cycles(spark, warehouse):
    for fetch_id, temperature in enumerate([1, 3, 2]):
        responses = [
            make_response(
                fetch_id,
                make_ts(2),
                {"2024-03-01T00:00": {"1": {"temperatura": temperature}}},
            )
        ]
        run_cycle(
            warehouse,
            make_df(spark, FEED_RESPONSES.schema, responses),
            incremental=True,
        )
    assert to_sorted_rows(
        warehouse.table(FACT_LATEST).read().select("temperatura")
    ) == [(3,)]


def test_incremental_cycle_detects_unprocessed_data_and_rule_changes(spark, warehouse):
    def ingest_entry(day, entry):
        document = {f"{make_date(day)}T00:00": {"1": entry}}
        ingest(
            warehouse,
            make_df(
                spark,
                FEED_RESPONSES.schema,
                [make_response(day, make_ts(9, -day), document)],
            ),
        )

    def run_and_get_write_versions(**rules):
        apply_raw_logs(warehouse, CurationRules(**rules), incremental=True)
        return [
            int(re.search(r"write=(\d+)", path)[1])
            for path in warehouse.table(FACT_DAILY).folders()
        ]

    ingest_entry(1, {})
    assert run_and_get_write_versions() == [1]
    ingest_entry(2, {})
    ingest_entry(3, None)
    assert run_and_get_write_versions() == [1, 2]
    assert run_and_get_write_versions() == [1, 2]
    assert run_and_get_write_versions(keep_null_entries=True) == [4, 4, 4]
