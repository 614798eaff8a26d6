"""Tests for audit and analysis jobs, using inputs small enough to verify by hand."""

import pytest

from obslake.audits import deliveries, documents, positions
from obslake.plans import history
from obslake.series import climate, hourly
from obslake.spatial import fields
from tests.compare import to_sorted_rows
from tests.rows import (
    make_ts,
    make_feature,
    make_observation_document,
    make_date,
    make_reading,
    make_station_list,
    write_inputs,
)


@pytest.fixture
def result(spark, tmp_path):
    return lambda job, **tables: to_sorted_rows(
        job(spark, write_inputs(tmp_path, **tables))
    )


def make_listing(station_id, day, name="A", longitude=10.0, latitude=45.0, load=1):
    return station_id, name, longitude, latitude, make_date(day), make_ts(load)


def test_completeness_counts_distinct_hours_on_days_any_station_reported(result):
    log = [
        make_reading(1, make_ts(1, 5), temperatura=1.0),
        make_reading(1, make_ts(1, 5.5), temperatura=2.0),
        make_reading(1, make_ts(1, 6)),
    ]
    log += [
        make_reading(1, make_ts(4), temperatura=-99.0, prec_acumulada=0.0),
        make_reading(2, make_ts(2)),
    ]
    assert result(deliveries.station_completeness, reading_log=log) == [
        (1, make_date(1), 2, 1, 0, 2 / 24),
        (1, make_date(2), 0, 0, 0, 0),
        (1, make_date(4), 1, 0, 1, 1 / 24),
        (2, make_date(2), 1, 0, 0, 1 / 24),
    ]


def test_outages_span_midnight_and_extend_to_latest_network_hour(result):
    log = [
        make_reading(1, make_ts(1, 22.5)),
        make_reading(1, make_ts(2, 1)),
        make_reading(2, make_ts(2, 3)),
        make_reading(2, make_ts(2, 4)),
    ]
    assert result(deliveries.station_outages, reading_log=log) == [
        (1, make_ts(1, 23), make_ts(2), 2, False),
        (1, make_ts(2, 2), make_ts(2, 4), 3, True),
    ]


def test_missed_fetch_is_recovered_only_by_later_non_null_entry(result):
    catch_up_payload = {
        "2024-03-01T01:00": {"1": {}, "2": {}},
        "2024-03-01T02:00": {"1": None},
    }
    raw_docs = [
        make_observation_document(make_ts(1, hour), payload)
        for hour, payload in ((0, {}), (2, "[]"), (3, catch_up_payload))
    ]
    assert result(documents.fetch_hour_coverage, observations_raw=raw_docs) == [
        (make_ts(1, 0), 1, 0, "fetched"),
        (make_ts(1, 1), 0, 2, "recovered"),
        (make_ts(1, 2), 0, 0, "lost"),
        (make_ts(1, 3), 1, 0, "fetched"),
    ]


def test_lineage_assigns_one_outcome_per_station_feature(result):
    older = make_station_list(make_ts(1), [make_feature(9)])
    newer = make_station_list(make_ts(1, 5), [make_feature(1), None, make_feature(1)])
    lineage = result(
        documents.station_feature_lineage, stations_raw=[older, older, newer, newer]
    )
    assert [(row[1].hour, row[2], row[3], row[-1]) for row in lineage] == [
        (0, 0, 9, "superseded_document"),
        (5, 0, 1, "superseded_element"),
        (5, 1, None, "no_id"),
        (5, 2, 1, "current"),
    ]


def test_station_history_adds_version_for_reverted_name_but_not_unlisted_day(result):
    log = [
        make_listing(1, 1),
        make_listing(1, 3),
        make_listing(1, 4, "B"),
        make_listing(1, 4, "a", load=2),
        make_listing(1, 6),
    ]
    assert [
        row[1:4] + row[-1:] for row in result(history.station_history, station_log=log)
    ] == [
        (make_date(1), make_date(4), "A", False),
        (make_date(4), make_date(6), "a", False),
        (make_date(6), None, "A", True),
    ]


def test_replay_carries_state_forward_when_only_older_readings_arrive(result):
    arrivals = [
        (make_ts(2, 5), make_ts(2, 6), 1.0),
        (make_ts(1), make_ts(3), 2.0),
        (make_ts(2, 5), make_ts(5), -99.0),
    ]
    log = [
        make_reading(1, observed_at, ingested_at, temperatura=value)
        for observed_at, ingested_at, value in arrivals
    ]
    assert result(history.replay_latest_by_day, reading_log=log) == [
        (1, make_date(2), make_ts(2, 5), make_ts(2, 6), 1, None),
        (1, make_date(3), make_ts(2, 5), make_ts(2, 6), 1, None),
        (1, make_date(5), make_ts(2, 5), make_ts(5), None, None),
    ]


def test_wind_rose_merges_both_north_codes_and_excludes_calm(result):
    winds = [(1, 2.0), (9, 4.0), (3, -99.0), (3, None), (5, 1.0), (0, 0.0)]
    log = [
        make_reading(1, make_ts(1, hour), id_direcc_vento=code, intensidade_vento=speed)
        for hour, (code, speed) in enumerate(winds)
    ]
    assert result(climate.wind_rose, reading_log=log) == [
        (1, "E", 2, 0.4, None, None, True),
        (1, "N", 2, 0.4, 3, 4, True),
        (1, "S", 1, 0.2, 1, 1, False),
    ]


TWO_STATIONS = [
    make_reading(1, make_ts(1, 0), temperatura=-2.0, prec_acumulada=0.5),
    make_reading(1, make_ts(1, 1), temperatura=6.0, prec_acumulada=1.0),
    make_reading(2, make_ts(1, 0), temperatura=6.0, prec_acumulada=0.0),
    make_reading(1, make_ts(32), temperatura=10.0),
]


def test_monthly_rollup_averages_daily_means_not_hourly_readings(result):
    assert result(climate.monthly_climate_rollup, reading_log=TWO_STATIONS) == [
        ("all", None, None, 3, 6, -2, 10, 1.5, 1, 1),
        ("month", make_date(1), None, 2, 4, -2, 6, 1.5, 1, 1),
        ("month", make_date(32), None, 1, 10, 10, 10, None, 0, 0),
        ("station_month", make_date(1), 1, 1, 2, -2, 6, 1.5, 1, 1),
        ("station_month", make_date(1), 2, 1, 6, 6, 6, 0, 0, 0),
        ("station_month", make_date(32), 1, 1, 10, 10, 10, None, 0, 0),
    ]


def test_daily_extremes_breaks_ties_by_lowest_id_and_excludes_dry_stations_from_wettest(
    result,
):
    extremes = result(
        climate.daily_extremes,
        reading_log=TWO_STATIONS[:3],
        station_log=[make_listing(2, 1)],
    )
    assert [row[1:] for row in extremes] == [
        ("coldest", 1, 1, None, -2),
        ("coldest", 2, 2, "A", 6),
        ("hottest", 1, 1, None, 6),
        ("hottest", 2, 2, "A", 6),
        ("wettest", 1, 1, None, 1.5),
    ]


def test_temperature_anomalies_flags_warm_outlier_but_not_single_sample_hour(result):
    log = [
        make_reading(1, make_ts(day, 12), temperatura=9.0 * (day == 9))
        for day in range(1, 10)
    ]
    log.append(make_reading(1, make_ts(10), temperatura=50.0))
    *_, normal, outlier, single_sample = result(
        hourly.temperature_anomalies, reading_log=log
    )
    assert [normal[2:], outlier[2:]] == [
        pytest.approx((0, 9, 1, 3, "none")),
        pytest.approx((9, 9, 1, 3, "warm")),
    ]
    assert single_sample[2:] == (50, 1, 50, None, "none")


def test_temperature_grid_weights_by_inverse_squared_distance_across_antimeridian(
    result,
):
    log = [
        make_reading(1, make_ts(1), temperatura=10.0),
        make_reading(2, make_ts(1), temperatura=20.0),
    ]
    listings = [
        make_listing(1, 1, longitude=179.95, latitude=0.0),
        make_listing(2, 1, longitude=-179.9, latitude=0.0),
    ]
    nodes = {
        row[1:3]: row[3:]
        for row in result(
            fields.daily_temperature_grid, reading_log=log, station_log=listings
        )
    }
    assert nodes.keys() == {(719, 0), (-720, -1), (-720, 0), (-720, 1), (-719, 0)}
    assert [*nodes[719, 0], *nodes[-720, 0], *nodes[-719, 0]] == pytest.approx(
        [1, 10, 2, (4 * 10 + 20) / 5, 1, 20]
    )


def test_clock_faults_uses_earliest_ingestion_time_per_reading(result):
    log = [
        make_reading(1, make_ts(5, 2), make_ts(5)),
        make_reading(1, make_ts(5, 2), make_ts(6)),
    ]
    log += [
        make_reading(2, make_ts(-395), make_ts(5)),
        make_reading(3, make_ts(5), make_ts(5)),
    ]
    assert result(deliveries.clock_faults, reading_log=log) == [
        (1, make_date(5), "ahead", 1, 7200, 7200),
        (2, make_date(5), "reset", 1, -400 * 86_400, -400 * 86_400),
    ]


def test_position_audit_reports_first_matching_problem(result):
    coordinates = [(10.0, 45.0)] * 2 + [
        (10.001, 45.0),
        (None, 45.0),
        (45.0, 10.0),
        (-99.0, -99.0),
        (0.0, 0.0),
        (10.1, 45.0),
    ]
    log = [
        make_listing(1, day, "A", *lon_lat)
        for day, lon_lat in enumerate(coordinates, 1)
    ]
    problems = [
        (row[1].day, row[2])
        for row in result(positions.station_position_audit, station_log=log)
    ]
    assert problems == [
        (4, "missing"),
        (5, "swapped"),
        (6, "off_globe"),
        (7, "zero"),
        (8, "elsewhere"),
    ]


def test_rain_depth_maxima_uses_clock_hour_windows_and_picks_earliest_on_ties(result):
    log = [
        make_reading(1, make_ts(1, hour), prec_acumulada=depth)
        for hour, depth in ((0, 2.0), (2, 1.0), (5, 2.0), (24, 1.5))
    ]
    assert [row[2:] for row in result(hourly.rain_depth_maxima, reading_log=log)] == [
        (1, 2, make_ts(1, 0)),
        (3, 3, make_ts(1, 2)),
        (6, 5, make_ts(1, 5)),
        (12, 5, make_ts(1, 5)),
        (24, 5, make_ts(1, 5)),
    ]
