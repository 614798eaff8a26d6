"""Test boundary conditions of audits and time series against hand-calculated results."""

import math

import pytest

from obslake.audits import deliveries, freshness, previews, sensors
from obslake.functions.clock import timestamp
from obslake.plans.delivery import hourly_facts
from obslake.plans.typed_logs import (
    current_readings,
    get_latest_readings,
    station_hours,
)
from obslake.series import climate, hourly
from obslake.sources.inputs import READING_LOG
from tests.compare import to_sorted_rows
from tests.rows import make_ts, make_df, make_date, make_reading


@pytest.fixture
def log(spark):
    return lambda rows: make_df(spark, READING_LOG.schema, rows)


def make_temperature_readings(station_id, temps_by_hour):
    return [
        make_reading(station_id, make_ts(1, hour), temperatura=value)
        for hour, value in temps_by_hour.items()
    ]


def test_revisions_include_values_moved_between_measures_but_not_new_sentinels(log):
    moved_rows = [
        make_reading(1, make_ts(1), make_ts(2), temperatura=5.0),
        make_reading(1, make_ts(1), make_ts(3), radiacao=5.0),
    ]
    sentinel_rows = [
        make_reading(2, make_ts(1), make_ts(2)),
        make_reading(2, make_ts(1), make_ts(3), temperatura=-99.0, pressao=math.nan),
    ]
    revisions_df = deliveries.find_revised_values(
        log(moved_rows * 2 + sentinel_rows)
    ).select("station_id", "measure", "change")
    assert to_sorted_rows(revisions_df) == [
        (1, "radiacao", "filled"),
        (1, "temperatura", "withdrawn"),
    ]


def test_spike_requires_non_null_temperatures_within_one_hour_on_both_sides(log):
    rows = make_temperature_readings(1, {23: 1.0, 23.5: None, 24: 61.0, 25: 1.0})
    rows += make_temperature_readings(
        2, {0: 1.0, 1: 20.0, 2.01: 1.0}
    ) + make_temperature_readings(3, {0: 9.0, 1: 1.0, 2: 20.0})
    violations_df = sensors.find_rule_violations(current_readings(log(rows)))
    assert to_sorted_rows(violations_df) == [
        (1, make_ts(2), "spike", 61.0),
        (1, make_ts(2), "temperatura", 61.0),
    ]


def test_sensor_lapses_after_one_day_without_values_while_station_reports(log):
    rows = [
        make_reading(1, make_ts(1), pressao=990.0),
        make_reading(1, make_ts(1, 1), humidade=50.0),
        make_reading(1, make_ts(2, 1), radiacao=-99.0),
    ]
    states = dict(
        to_sorted_rows(
            sensors.classify_sensor_states(current_readings(log(rows))).select(
                "measure", "state"
            )
        )
    )
    assert (states["pressao"], states["humidade"], states["radiacao"]) == (
        "lapsed",
        "active",
        "absent",
    )


def test_current_conditions_are_fresh_for_exactly_three_hours(log):
    rows = [
        make_reading(station_id, make_ts(1, hour), humidade=1.0)
        for station_id, hour in enumerate([8.9, 9, 12, 12.1])
    ]
    latest_df = hourly_facts(
        get_latest_readings(
            log([*rows, make_reading(4, make_ts(1, 12), humidade=-99.0)])
        )
    )
    states = [
        row[-1]
        for row in to_sorted_rows(
            freshness.compute_freshness(latest_df, timestamp(make_ts(1, 12)))
        )
    ]
    assert states == ["stale", "fresh", "fresh", "future", "empty"]


def test_backfill_preview_reports_readings_that_would_be_lost(log):
    existing_rows = make_temperature_readings(1, {0: 1.0, 1: -99.0, 2: 1.0})
    incoming_rows = make_temperature_readings(1, {1: None, 2: None, 3: 1.0})
    preview_df = previews.preview_replacement(
        *(
            hourly_facts(get_latest_readings(log(rows)))
            for rows in (existing_rows, incoming_rows)
        )
    )
    assert to_sorted_rows(preview_df) == [
        (make_date(1), effect, 1, 1)
        for effect in ("confirmed", "lost", "new", "revised")
    ]


def test_interpolates_six_hour_gap_but_not_seven_hour_gap(log):
    series_df = hourly.interpolate_gaps(
        station_hours(
            log(make_temperature_readings(1, {0: 0.0, 3: -99.0, 7: 7.0, 15: 15.0}))
        )
    )
    assert to_sorted_rows(series_df) == [
        (1, make_ts(1, hour), hour, 0 < hour < 7) for hour in (*range(8), 15)
    ]


def test_mean_wind_wraps_around_north_and_opposite_winds_cancel(log):
    direction_codes = {1: [8, 2], 2: [3, 7], 3: [7, 7, 0]}
    rows = [
        make_reading(
            station_id, make_ts(1, hour), id_direcc_vento=code, intensidade_vento=4.0
        )
        for station_id in direction_codes
        for hour, code in enumerate(direction_codes[station_id])
    ]
    vectors_df = climate.compute_mean_wind_vectors(station_hours(log(rows))).select(
        "station_id", "bearing", "steadiness"
    )
    assert to_sorted_rows(vectors_df) == [
        (1, 0.0, pytest.approx(math.sqrt(0.5))),
        (2, None, 0.0),
        (3, 270.0, 1.0),
    ]


def test_degree_days_count_only_days_with_enough_plausible_temperatures(log):
    daily_temps = [[15.0] * 20 + [99.0], [20.0] * 24, [0.0] * 19]
    temps_by_hour = {
        24 * day + hour: value
        for day, values in enumerate(daily_temps)
        for hour, value in enumerate(values)
    }
    assert to_sorted_rows(
        climate.compute_degree_days(
            station_hours(log(make_temperature_readings(1, temps_by_hour)))
        )
    ) == [(1, make_date(1), 2, 3, 2, 15)]
