"""Jobs that deduplicate readings shuffle the log as they scan it, without buffering an input partition in memory."""

import math
import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from obslake.audits import sensors
from obslake.functions.weather import MEASURES
from obslake.operators import parallelism
from obslake.plans import incremental
from obslake.plans.incremental import backfill_date_range
from obslake.plans.models import FACT_HOURLY
from obslake.plans.typed_logs import read_current_readings
from obslake.sources.inputs import READING_LOG
from obslake.sources.warehouse import Table
from obslake.streaming.readings import (
    FINAL_READINGS,
    OPEN_READINGS,
    start_final_readings,
    stream_final_readings,
)
from tests.compare import assert_tables_equal, to_sorted_rows
from tests.rows import make_ts, make_df, make_reading, write_inputs

ROWS_PER_TASK = 40


@pytest.fixture
def data(tmp_path):
    corrected = make_reading(1, make_ts(1), make_ts(1, 2), temperatura=70.0)
    log = [
        make_reading(1, make_ts(1), temperatura=10.0),
        corrected,
        corrected,
        make_reading(1, make_ts(5), temperatura=12.0),
    ]
    return write_inputs(tmp_path, reading_log=log)


@pytest.fixture
def steps_before_shuffle(capsys):
    """Return a function that lists the sorts and aggregates between a plan's first scan and the next shuffle."""

    def find_operators(df):
        capsys.readouterr()
        df.explain()
        plan_above_scan = capsys.readouterr().out.partition("Scan ")[0]
        return re.findall(
            "Sort|Aggregate", plan_above_scan[plan_above_scan.rindex("Exchange ") :]
        )

    return find_operators


@pytest.fixture
def written(steps_before_shuffle):
    """Record `steps_before_shuffle` for the first write to each of the hourly fact, final and open readings tables."""
    operators_by_table = {}
    original_write = Table._write

    def record_and_write(table, df, name):
        if (
            table.spec in (FACT_HOURLY, FINAL_READINGS, OPEN_READINGS)
            and table.spec not in operators_by_table
        ):
            operators_by_table[table.spec] = steps_before_shuffle(df)
        return original_write(table, df, name)

    with mock.patch.object(Table, "_write", record_and_write):
        yield operators_by_table


@pytest.fixture(params=[5, 20])
def stations(request, monkeypatch):
    """Return station IDs for a small or a large network. Both need more shuffle partitions than the session has."""
    monkeypatch.setattr(parallelism, "ROWS_PER_TASK", ROWS_PER_TASK)
    return range(request.param)


@pytest.fixture
def long_log(stations):
    """Return one day of readings, each delivered twice. The second delivery has a temperature spike at noon."""
    station_hours = [(station, hour) for station in stations for hour in range(24)]
    originals = [
        make_reading(station, make_ts(1, hour), humidade=50.0)
        for station, hour in station_hours
    ]
    return originals + [
        make_reading(
            station,
            make_ts(1, hour),
            make_ts(1, hour + 2),
            temperatura=30.0 if hour == 12 else 10.0,
        )
        for station, hour in station_hours
    ]


@pytest.fixture
def tasks_by_station(capsys):
    """Return a function that lists the partition count of each shuffle whose first key is `station_id`."""

    def get_partition_counts(df):
        capsys.readouterr()
        df.explain()
        counts = re.findall(
            r"Exchange hashpartitioning\(station_id#.*?, (\d+)\)",
            capsys.readouterr().out,
        )
        return list(map(int, counts))

    return get_partition_counts


@pytest.fixture
def many_partitions(spark):
    """Raise the shuffle partition count above 200, the most that Spark writes without buffering."""
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "300")
    yield
    spark.conf.set(conf_key, original_value)


def test_backfill_does_not_buffer_before_shuffle(spark, data, written):
    assert to_sorted_rows(backfill_date_range(spark, data).select("temperatura")) == [
        (12.0,),
        (70.0,),
    ]
    assert written == {FACT_HOURLY: []}


def test_implausible_readings_does_not_buffer_before_shuffle(
    spark, data, steps_before_shuffle
):
    violations_df = sensors.implausible_readings(spark, data)
    assert steps_before_shuffle(violations_df) == []
    assert to_sorted_rows(violations_df.select("rule", "value")) == [
        ("temperatura", 70.0)
    ]


def test_stream_final_readings_does_not_buffer_before_shuffle(spark, data, written):
    routed_df = stream_final_readings(spark, data)
    assert to_sorted_rows(routed_df.select("route", "temperatura")) == [
        ("final", 12.0),
        ("final", 70.0),
    ]
    assert written == {FINAL_READINGS: [], OPEN_READINGS: []}


def test_sensor_inventory_does_not_buffer_before_shuffle(
    spark, data, steps_before_shuffle
):
    inventory_df = sensors.sensor_inventory(spark, data)
    assert steps_before_shuffle(inventory_df) == []
    assert to_sorted_rows(
        inventory_df.filter("n_values > 0").select("measure", "n_values")
    ) == [("temperatura", 2)]


def test_spike_detection_partitions_scale_with_log_size(
    spark, tmp_path, stations, long_log, tasks_by_station
):
    input_dir = write_inputs(tmp_path, reading_log=long_log)
    violations_df = sensors.implausible_readings(spark, input_dir)
    assert tasks_by_station(violations_df) == [len(long_log) // ROWS_PER_TASK] * 2
    assert sorted(to_sorted_rows(violations_df)) == [
        (station, make_ts(1, 12), "spike", 30.0) for station in stations
    ]

    without_estimate_df = sensors.find_rule_violations(
        read_current_readings(spark, input_dir)
    )
    assert (
        min(tasks_by_station(without_estimate_df)) >= 24 * len(stations) / ROWS_PER_TASK
    )
    assert to_sorted_rows(without_estimate_df) == to_sorted_rows(violations_df)


def test_finalization_and_correction_partitions_scale_with_reading_count(
    spark,
    warehouse,
    tmp_path,
    monkeypatch,
    long_log,
    tasks_by_station,
    steps_before_shuffle,
):
    plan_summaries, original_write = [], Table._write

    def record_and_write(table, df, name):
        if table.spec == FINAL_READINGS and not df.isEmpty():
            plan_summaries.append((tasks_by_station(df)[0], steps_before_shuffle(df)))
        return original_write(table, df, name)

    monkeypatch.setattr(Table, "_write", record_and_write)
    monkeypatch.setattr(incremental, "_MAX_BROADCAST_KEY_BYTES", 0)
    originals = long_log[: len(long_log) // 2]
    corrections = long_log[len(long_log) // 2 :]
    for batch in ([*originals, make_reading(1, make_ts(9))], corrections):
        make_df(spark, READING_LOG.schema, batch).write.mode("append").parquet(
            f"{tmp_path}/reading_log.parquet"
        )
        start_final_readings(
            warehouse, READING_LOG.stream(spark, str(tmp_path))
        ).awaitTermination()

    assert plan_summaries == [
        (len(originals) // ROWS_PER_TASK, []),
        (len(long_log) // ROWS_PER_TASK, []),
    ]
    assert (
        sorted(to_sorted_rows(warehouse.table(FINAL_READINGS).read().drop("dt")))
        == corrections
    )


def test_sensor_inventory_partitions_scale_with_log_size(
    spark, tmp_path, stations, long_log, tasks_by_station
):
    input_dir = write_inputs(tmp_path, reading_log=long_log)
    inventory_df = sensors.sensor_inventory(spark, input_dir)
    assert tasks_by_station(inventory_df)[-1] == len(long_log) // ROWS_PER_TASK
    with_values_df = inventory_df.filter("n_values > 0").select(
        "station_id", "measure", "n_values"
    )
    assert sorted(to_sorted_rows(with_values_df)) == [
        (station, "temperatura", 24) for station in stations
    ]

    partition_sizes_df = (
        read_current_readings(spark, input_dir).groupBy(F.spark_partition_id()).count()
    )
    assert max(count for _, count in partition_sizes_df.collect()) <= ROWS_PER_TASK


@pytest.mark.parametrize(
    ("n_rows", "tasks"), [(200 * ROWS_PER_TASK, 200), (200 * ROWS_PER_TASK + 1, 300)]
)
def test_scan_is_buffered_only_when_log_needs_over_200_partitions(
    spark, tmp_path, monkeypatch, many_partitions, tasks_by_station, n_rows, tasks
):
    monkeypatch.setattr(parallelism, "ROWS_PER_TASK", ROWS_PER_TASK)
    log = [
        make_reading(1, make_ts(1, hour), temperatura=10.0) for hour in range(n_rows)
    ]
    inventory_df = sensors.sensor_inventory(
        spark, write_inputs(tmp_path, reading_log=log)
    )
    assert tasks_by_station(inventory_df)[-1] == tasks
    assert to_sorted_rows(
        inventory_df.filter("n_values > 0").select("measure", "n_values")
    ) == [("temperatura", n_rows)]


def test_sensor_inventory_does_not_shuffle_or_sort_measure_columns(
    spark, tmp_path, capsys
):
    log = [
        make_reading(station, make_ts(1), **{measure: 0})
        for station, measure in enumerate(MEASURES)
    ]
    log += [
        make_reading(9, make_ts(day), temperatura=5.0, humidade=50.0, pressao=990.0)
        for day in (1, 3)
    ]
    log += [
        make_reading(
            9,
            make_ts(3),
            make_ts(4),
            temperatura=-99.0,
            humidade=math.nan,
            pressao=math.inf,
            radiacao=1.0,
        )
    ] * 2
    input_dir = write_inputs(tmp_path, reading_log=log)
    inventory_df = sensors.sensor_inventory(spark, input_dir)

    inventory_df.explain("formatted")
    operator_inputs = re.findall(
        r"\) (?:Exchange|Sort)\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert [
        set(re.findall(r"(\w+)#", columns)) & set(MEASURES)
        for columns in operator_inputs
    ] == [set()] * 3

    expected = [
        (station, measure, 1, "active")
        for station, measure in [*enumerate(MEASURES), (9, "radiacao")]
    ]
    expected += [
        (9, measure, 1, "lapsed") for measure in ("temperatura", "humidade", "pressao")
    ]
    actual_df = inventory_df.filter("n_values > 0").select(
        "station_id", "measure", "n_values", "state"
    )
    assert to_sorted_rows(actual_df) == sorted(expected)
    assert_tables_equal(
        inventory_df,
        sensors.classify_sensor_states(read_current_readings(spark, input_dir)),
    )
