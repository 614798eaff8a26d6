"""Test spatial jobs against brute-force results on dense station clusters, and the correction of injected breakpoints."""

import itertools
import math
import random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from obslake.plans.typed_logs import read_station_positions
from obslake.spatial import agreement, breaks, fields, layout
from obslake.spatial.neighbourhoods import to_points, find_neighbourhoods
from obslake.sql_statements import load_statement
from tests.compare import assert_tables_equal, to_sorted_rows, run_sql
from tests.rows import make_ts, make_date, make_reading, write_inputs


def make_listings(coordinates):
    return [
        (station_id, "", longitude, latitude, make_date(1), make_ts(1))
        for station_id, (longitude, latitude) in enumerate(coordinates)
    ]


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory):
    """Write two clusters 30 km apart (so the search radius splits them), plus co-located and scattered stations."""
    rng = random.Random(11)
    coordinates = [
        (rng.gauss(10, 0.01), rng.gauss(latitude, 0.01))
        for latitude in (45, 45.27)
        for _ in range(150)
    ]
    coordinates += [(10.1, 45.1)] * 80 + [
        (rng.uniform(9, 11), rng.uniform(44, 46)) for _ in range(120)
    ]
    coordinates += [
        (rng.uniform(-180, 180), rng.choice([-89.9, rng.uniform(-90, 90)]))
        for _ in range(40)
    ]
    readings = [
        make_reading(
            station_id,
            make_ts(1, hour),
            temperatura=rng.gauss(10, 5),
            prec_acumulada=float(rng.random() < 0.1),
        )
        for station_id in range(len(coordinates))
        for hour in rng.sample(range(6), 5)
    ]
    return write_inputs(
        tmp_path_factory.mktemp("crowded"),
        station_log=make_listings(coordinates),
        reading_log=readings,
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (layout.nearest_stations, "nearest_neighbours"),
        (layout.station_groups, "linked_groups"),
        (agreement.neighbour_check, "disagreeing_hours"),
        (fields.rain_systems, "connected_rain"),
    ],
)
def test_spatial_jobs_match_brute_force_on_dense_clusters(
    spark, crowded_data, job, name
):
    assert_tables_equal(
        job(spark, crowded_data), run_sql(load_statement(name), crowded_data)
    )


def test_split_tiles_produce_each_neighbour_pair_exactly_once(spark, crowded_data):
    points_df = to_points(read_station_positions(spark, crowded_data))
    pairs_df = (
        find_neighbourhoods(points_df, 30.0, crowd=4)
        .pairs()
        .toDF("station_id", "neighbour_id")
    )
    expected_sql = f"SELECT station_id, neighbour_id FROM ({load_statement('station_distances')}) WHERE distance_km <= 30"
    assert_tables_equal(
        pairs_df.union(pairs_df.select("neighbour_id", "station_id")),
        run_sql(expected_sql, crowded_data),
    )


def make_station_cluster(spark, n_stations, extent_degrees):
    stations_df = spark.range(n_stations).select(
        "id", 10 + F.rand(1) * extent_degrees * 1.4, 45 + F.rand(2) * extent_degrees
    )
    return to_points(stations_df.toDF("station_id", "longitude", "latitude"))


def test_dense_cluster_is_linked_without_enumerating_all_pairs(spark):
    neighbourhoods = find_neighbourhoods(
        make_station_cluster(spark, 20_000, 0.05), 30.0
    )
    assert neighbourhoods.links(
        neighbourhoods.stations, F.lit(0)
    ).distinct().count() <= math.comb(8, 2)
    tile_counts = (
        neighbourhoods.placements.filter("_is_own")
        .groupBy("_cube", "_part")
        .count()
        .collect()
    )
    assert (
        sum(tile["count"] for tile in tile_counts) == 20_000
        and max(tile["count"] for tile in tile_counts) < 4500
    )


def test_shuffled_rows_scale_linearly_with_station_count_in_60_km_cluster(spark):
    small_count, large_count = (
        find_neighbourhoods(
            make_station_cluster(spark, size, 0.54), 30.0
        ).placements.count()
        for size in (1000, 4000)
    )
    assert large_count <= 4.2 * small_count <= 4.2 * 8 * 1000


def test_homogenisation_corrects_injected_breakpoints_and_preserves_unaffected_stations(
    spark, tmp_path
):
    rng, n_days = random.Random(12), 40
    baseline_temps = [rng.gauss(10, 4) for _ in range(n_days + 1)]
    level_shifts = {(0, 12): 3.0, (0, 28): -5.0, (1, 20): 2.0, (7, 15): 4.0}
    coordinates = [(10 + station_id / 100, 45.0) for station_id in range(7)] + [
        (100.0, 0.0)
    ]

    def get_sensor_offset(station_id, day):
        return station_id + sum(
            shift
            for (shifted_id, start_day), shift in level_shifts.items()
            if shifted_id == station_id and day >= start_day
        )

    def simulate_temperature(station_id, day, hour):
        return (
            baseline_temps[day]
            + get_sensor_offset(station_id, day)
            + 4 * math.sin(hour * math.pi / 12)
            + rng.gauss(0, 0.5)
        )

    readings = [
        make_reading(
            station_id,
            make_ts(day, hour),
            temperatura=simulate_temperature(station_id, day, hour),
        )
        for station_id in range(len(coordinates))
        for day in range(1, n_days + 1)
        for hour in range(24)
        if station_id != 6 or not 5 <= day < 11
    ]
    data_dir = write_inputs(
        tmp_path, station_log=make_listings(coordinates), reading_log=readings
    )
    series_df = breaks.homogenise_temperature_series(spark, data_dir)
    assert to_sorted_rows(series_df.filter("is_break").select("station_id", "dt")) == [
        (0, make_date(12)),
        (0, make_date(28)),
        (1, make_date(20)),
    ]
    daily_rows = series_df.collect()
    assert len(daily_rows) == len(readings) / 24
    for row in daily_rows:
        day = (row.dt - make_date(0)).days
        if row.station_id in (0, 1):
            assert row.temp_homogenised == pytest.approx(
                baseline_temps[day] + get_sensor_offset(row.station_id, n_days), abs=0.5
            )
        else:
            assert row.temp_homogenised == row.temp_avg


def test_constant_series_has_null_correlation_regardless_of_partial_aggregation(
    spark, tmp_path
):
    rng = random.Random(13)
    constants = [round(rng.uniform(-30, 30), 1) for _ in range(12)]
    readings = [
        make_reading(
            station_id,
            make_ts(1, hour),
            temperatura=rng.gauss(10, 5) if value is None else value,
        )
        for station_id, value in enumerate([None, *constants])
        for hour in rng.sample(range(240), 200)
    ]
    data_dir = write_inputs(
        tmp_path, station_log=make_listings([(10.0, 45.0)] * 13), reading_log=readings
    )
    assert [
        row.correlation
        for row in agreement.neighbour_correlation(spark, data_dir).collect()
    ] == [None] * 78


def test_all_breakpoints_in_dense_cluster_are_detected_in_single_pass(spark, tmp_path):
    rng, n_stations = random.Random(14), 80
    breakpoint_days = {
        station_id: rng.randint(6, 10) for station_id in range(0, n_stations, 8)
    }
    readings = [
        make_reading(
            station_id,
            make_ts(day, hour),
            temperatura=rng.gauss(10, 0.5)
            + 3 * (day >= breakpoint_days.get(station_id, math.inf)),
        )
        for station_id, day, hour in itertools.product(
            range(n_stations), range(1, 15), range(24)
        )
    ]
    data_dir = write_inputs(
        tmp_path,
        station_log=make_listings([(10.0, 45.0)] * n_stations),
        reading_log=readings,
    )
    with mock.patch.object(
        breaks, "_without_echoes", wraps=breaks._without_echoes
    ) as detection_pass_spy:
        series_df = breaks.homogenise_temperature_series(spark, data_dir)
    assert to_sorted_rows(
        series_df.filter("is_break").select("station_id", F.day("dt"))
    ) == list(breakpoint_days.items())
    assert detection_pass_spy.call_count == 1
