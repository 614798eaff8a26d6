"""Tests for the ML models: accuracy on held-out days, absence of data leakage, and valid output on edge cases."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from obslake.functions.clock import timestamp
from obslake.learning import faults, prediction, profiles
from obslake.learning.kmeans import fit_kmeans, standardise
from obslake.learning.linear import LinearModel
from obslake.learning.prediction import SCORE_FROM
from obslake.plans.typed_logs import read_station_hours
from obslake.spatial import breaks
from obslake.sql_statements import load_statement
from tests.compare import assert_tables_equal, to_sorted_rows, run_sql
from tests.rows import make_ts, make_df, make_date, make_reading, write_inputs

STATION_HOURS_CTE = f"WITH hours AS ({load_statement('station_hours')})"


def test_temperature_forecast_beats_persistence_baseline(spark, medium_data):
    scored = prediction.temperature_forecast(spark, medium_data).toPandas().dropna()
    assert len(scored) > 500
    assert (scored.predicted - scored.actual).abs().mean() < 0.75 * (
        scored.temperatura - scored.actual
    ).abs().mean()


def test_rain_probability_beats_base_rate(spark, medium_data):
    sql = f"{STATION_HOURS_CTE} SELECT avg((prec_acumulada > 0)::INTEGER) FROM hours WHERE dt < '{SCORE_FROM}'"
    base_rate = run_sql(sql, medium_data)[0][0].as_py()
    scored = prediction.rain_next_hour(spark, medium_data).toPandas().dropna()
    actual = scored.actual.astype(float)
    assert 100 < actual.sum() < len(actual) - 100
    assert ((scored.probability - actual) ** 2).mean() < 0.8 * (
        (base_rate - actual) ** 2
    ).mean()


def test_humidity_imputation_beats_station_mean(spark, medium_data):
    sql = f"{STATION_HOURS_CTE} SELECT station_id, avg(humidade) AS usual FROM hours WHERE dt < '{SCORE_FROM}' GROUP BY ALL"
    scored = (
        prediction.humidity_imputation(spark, medium_data)
        .toPandas()
        .merge(run_sql(sql, medium_data).to_pandas())
    )
    scored = scored.dropna()
    assert len(scored) > 500
    assert (scored.estimate - scored.humidade).abs().mean() < 0.8 * (
        scored.usual - scored.humidade
    ).abs().mean()


@pytest.mark.parametrize(
    ("job", "given", "later", "needed", "limits"),
    [
        (
            prediction.temperature_forecast,
            "own.temperatura, later.temperatura AS actual",
            3,
            "temperatura",
            (-200, 200),
        ),
        (
            prediction.rain_next_hour,
            "own.prec_acumulada > 0 AS has_precip, later.prec_acumulada > 0 AS actual",
            1,
            "prec_acumulada",
            (0, 1),
        ),
        (prediction.humidity_imputation, "own.humidade", 0, "temperatura", (0, 100)),
    ],
)
def test_predicts_every_scoring_hour_in_edge_case_data(
    spark, odd_data, job, given, later, needed, limits
):
    sql = f"""
        {STATION_HOURS_CTE} SELECT own.station_id, own.ts_hour, {given}
        FROM hours AS own
        LEFT JOIN hours AS later
            ON later.station_id = own.station_id AND later.ts_hour = own.ts_hour + to_hours({later})
        WHERE own.dt >= '{SCORE_FROM}' AND own.{needed} IS NOT NULL
    """
    scored = job(spark, odd_data).toArrow()
    assert_tables_equal(scored.select(scored.column_names[:-1]), run_sql(sql, odd_data))
    assert all(
        limits[0] <= value <= limits[1] for value in scored.columns[-1].to_pylist()
    )


@pytest.mark.parametrize(
    ("job", "model"),
    [
        (prediction.forecast_temperature, prediction.TEMPERATURE_MODEL),
        (prediction.forecast_rain, prediction.RAIN_MODEL),
    ],
)
def test_future_data_does_not_leak_into_stored_model_or_forecast(
    spark, warehouse, small_data, job, model
):
    hours_df = read_station_hours(spark, small_data)
    is_within_cutoff = F.col("ts_hour") <= timestamp(make_ts(21, 1))
    # `actual` is the future measurement itself, so it is the only column expected to change.
    full_data_forecast_df = (
        job(warehouse, hours_df, SCORE_FROM).where(is_within_cutoff).drop("actual")
    )
    weights = LinearModel.load(warehouse.table(model)).weights
    assert_tables_equal(
        job(warehouse, hours_df.where(is_within_cutoff), SCORE_FROM).drop("actual"),
        full_data_forecast_df,
    )
    assert weights and LinearModel.load(
        warehouse.table(model)
    ).weights == pytest.approx(weights)


def test_humidity_model_is_unaffected_by_changing_or_removing_scoring_rows(
    spark, warehouse, small_data
):
    def fit_weights(df):
        prediction.estimate_humidity(warehouse, df, SCORE_FROM)
        return LinearModel.load(warehouse.table(prediction.HUMIDITY_MODEL)).weights

    hours_df = read_station_hours(spark, small_data)
    is_training = F.col("dt") < SCORE_FROM
    perturbed_df = hours_df.withColumn(
        "prec_acumulada", F.when(is_training, F.col("prec_acumulada")).otherwise(9.0)
    )
    assert [fit_weights(perturbed_df), fit_weights(hours_df.where(is_training))] == [
        pytest.approx(fit_weights(hours_df))
    ] * 2


def test_humidity_estimate_ignores_scoring_period_humidity(
    spark, warehouse, small_data
):
    hours_df = read_station_hours(spark, small_data)
    masked_df = hours_df.withColumn(
        "humidade", F.when(F.col("dt") < SCORE_FROM, F.col("humidade"))
    )
    estimates = [
        prediction.estimate_humidity(warehouse, df, SCORE_FROM)
        for df in (hours_df, masked_df)
    ]
    assert_tables_equal(*(df.drop("humidade") for df in estimates))


@pytest.mark.parametrize(
    "job",
    [
        prediction.temperature_forecast,
        prediction.rain_next_hour,
        prediction.humidity_imputation,
        profiles.station_climate_clusters,
        faults.sensor_fault_scores,
    ],
)
def test_single_reading_without_history_gives_finite_result(spark, tmp_path, job):
    data = write_inputs(
        tmp_path,
        reading_log=[
            make_reading(
                1, make_ts(22), temperatura=5.0, humidade=50.0, prec_acumulada=0.0
            )
        ],
    )
    [row] = job(spark, data).collect()
    assert math.isfinite(row[-1])


def clustering_cost(points, labels):
    scaled = (points - points.mean(axis=0)) / points.std(axis=0)
    return sum(
        scaled[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def get_cluster_labels(spark, points):
    points_df = make_df(spark, "x double, y double", points.tolist())
    labels_df = points_df.select(fit_kmeans(points_df, standardise(points_df, "xy"), 4))
    return np.array([row[0] for row in labels_df.collect()])


def test_kmeans_matches_brute_force_optimum(spark):
    points = np.random.default_rng(1).standard_t(2, size=(7, 2))
    min_cost = min(
        clustering_cost(points, np.array([0, *labels]))
        for labels in itertools.product(range(4), repeat=6)
    )
    assert clustering_cost(points, get_cluster_labels(spark, points)) == pytest.approx(
        min_cost
    )


def test_kmeans_finds_small_distant_cluster_in_large_dataset(spark):
    true_labels = np.repeat(range(4), [1500, 1000, 500, 5])
    points = np.array([(0, 0), (8, 0), (0, 8), (60, 60)])[
        true_labels
    ] + np.random.default_rng(2).normal(size=(len(true_labels), 2))
    assert clustering_cost(
        points, get_cluster_labels(spark, points)
    ) <= 1.01 * clustering_cost(points, true_labels)


def test_rounding_error_in_constant_feature_does_not_split_clusters(spark, tmp_path):
    readings = [
        make_reading(
            station, make_ts(1, hour), temperatura=10.0 * (station % 4), humidade=70.1
        )
        for station in range(24)
        for hour in range(3 + 5 * station)
    ]
    stations_df = profiles.station_climate_clusters(
        spark, write_inputs(tmp_path, reading_log=readings)
    )
    assert to_sorted_rows(stations_df.select("temp_avg", "cluster").distinct()) == [
        (0, 0),
        (10, 1),
        (20, 2),
        (30, 3),
    ]


def test_climate_features_match_sql_and_all_four_clusters_occur(spark, odd_data):
    sql = f"""
        {STATION_HOURS_CTE}, ranges AS (SELECT station_id, dt, max(temperatura) - min(temperatura) AS span FROM hours GROUP BY ALL)
        SELECT station_id, avg(temperatura) AS temp_avg, range_avg, avg(humidade) AS hum_avg
        FROM hours JOIN (SELECT station_id, avg(span) AS range_avg FROM ranges GROUP BY ALL) USING (station_id)
        GROUP BY ALL HAVING temp_avg IS NOT NULL AND hum_avg IS NOT NULL
    """
    stations = profiles.station_climate_clusters(spark, odd_data).toArrow()
    assert_tables_equal(stations.drop_columns("cluster"), run_sql(sql, odd_data))
    assert set(stations["cluster"].to_pylist()) == {0, 1, 2, 3}


def test_flags_exactly_the_injected_sensor_faults(spark, tmp_path):
    rng = random.Random(4)

    def make_measures(station, day, hour):
        diurnal_cycle = math.sin(hour * math.pi / 12)
        wind = rng.uniform(1, 6)
        values = {
            "temperatura": round(10 + 4 * diurnal_cycle + rng.gauss(0, 0.4), 1),
            "humidade": 70 - 15 * diurnal_cycle + rng.gauss(0, 2),
            "pressao": rng.gauss(1010, 1),
            "intensidade_vento": wind,
            "intensidade_vento_km": 3.6 * wind,
        }
        injected_faults = {
            (0, 5): {"temperatura": 9.9},
            (1, 9): {"intensidade_vento_km": wind},
            (2, 2): {"pressao": 900.0 + diurnal_cycle},
        }
        return values | injected_faults.get((station, day), {})

    station_hours = itertools.product(range(6), range(1, 21), range(24))
    data = write_inputs(
        tmp_path,
        reading_log=[
            make_reading(s, make_ts(day, h), **make_measures(s, day, h))
            for s, day, h in station_hours
        ],
    )
    scores = faults.sensor_fault_scores(spark, data).collect()
    assert len(scores) == 6 * 20
    assert sorted(
        (row.station_id, row.dt, row.main_cause.split("_")[0])
        for row in scores
        if row.is_suspect
    ) == [
        (0, make_date(5), "temperature"),
        (1, make_date(9), "wind"),
        (2, make_date(2), "pressure"),
    ]


def test_detects_all_faults_with_few_false_positives_in_changing_weather(
    spark, tmp_path
):
    rng, n_stations, n_days = random.Random(15), 8, 60
    injected_faults = {
        (0, 10): {"temperatura": 9.9},
        (1, 30): {"intensidade_vento_km": 1.0},
        (2, 50): {"pressao": 900.0},
    }
    readings, temperature, pressure, wind, cloud = [], 0.0, 0.0, 0.0, 0.0
    for hour in range(24 * n_days):
        # Simulate weather fronts every few days: about +/- 5 degrees, 10 hPa and 3 m/s, from clear skies to rain.
        temperature, pressure, wind, cloud = (
            0.98 * x + rng.gauss(0, 0.2) for x in (temperature, pressure, wind, cloud)
        )
        solar_factor = math.sin((hour - 6) * math.pi / 12) / (1 + math.exp(2 * cloud))
        for station in range(n_stations):
            wind_speed = abs(4 + 3 * wind + rng.gauss(0, 1))
            measures = {
                "temperatura": round(
                    10
                    + station
                    + 5 * temperature
                    + 7 * solar_factor
                    + rng.gauss(0, 0.4),
                    1,
                ),
                "humidade": min(
                    100.0, 75 + 10 * cloud - 25 * solar_factor + rng.gauss(0, 2)
                ),
                "pressao": 1010 + 10 * pressure,
                "radiacao": max(0.0, 2500 * solar_factor),
                "prec_acumulada": max(0.0, 3 * (cloud - 1) + rng.gauss(0, 0.3)),
                "intensidade_vento": wind_speed,
                "intensidade_vento_km": 3.6 * wind_speed,
            }
            readings.append(
                make_reading(
                    station,
                    make_ts(1, hour),
                    **measures | injected_faults.get((station, hour // 24 + 1), {}),
                )
            )
    scores_df = faults.sensor_fault_scores(
        spark, write_inputs(tmp_path, reading_log=readings)
    )
    flagged = {
        (row.station_id, (row.dt - make_date(0)).days)
        for row in scores_df.where("is_suspect").collect()
    }
    assert (
        injected_faults.keys() <= flagged
        and len(flagged - injected_faults.keys()) <= 0.02 * n_stations * n_days
    )


@pytest.mark.parametrize(
    ("job", "figure", "min_hours"),
    [
        (faults.sensor_fault_scores, "score", 0),
        (breaks.homogenise_temperature_series, "temp_homogenised", 20),
    ],
)
def test_every_station_day_in_edge_case_data_gets_finite_value(
    spark, odd_data, job, figure, min_hours
):
    sql = f"{STATION_HOURS_CTE} SELECT station_id, dt FROM hours GROUP BY ALL HAVING count(*) FILTER (abs(temperatura) <= 60) >= "
    station_days = job(spark, odd_data).toArrow()
    assert_tables_equal(
        station_days.select(["station_id", "dt"]),
        run_sql(sql + str(min_hours), odd_data),
    )
    assert all(map(math.isfinite, station_days[figure].to_pylist()))
