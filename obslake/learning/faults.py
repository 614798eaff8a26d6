"""Multivariate anomaly scoring of station-days, to detect sensor faults that rule-based checks miss."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obslake.functions.numbers import clamp, non_finite_to_null
from obslake.functions.weather import KMH_PER_MS, WIND_CODE
from obslake.plans.typed_logs import read_station_hours
from obslake.session import materialize

# Minimum hourly values per day needed to compute a feature; with fewer, its z-score is 0.
_MIN_HOURS = 16
# Clip z-scores when estimating the covariance so that faults do not distort the baseline.
_TRAINING_DEVIATION_CAP = 4.0
_RIDGE_PENALTY = 0.1
_IQR_PER_SIGMA = 1.349


class _DailyFeature(NamedTuple):
    """A daily aggregate expression, its required measure and the minimum scale used for its z-score."""

    figure: Column
    measure: str
    least_spread: float


def _build_daily_features() -> dict[str, _DailyFeature]:
    def build_variation_feature(measure: str, resolution: float) -> _DailyFeature:
        return _DailyFeature(F.log(F.stddev_pop(measure) + resolution), measure, 0.15)

    wind_unit_mismatch = F.max(
        F.abs(F.col("intensidade_vento_km") - KMH_PER_MS * F.col("intensidade_vento"))
    )
    return {
        "temperature_level": _DailyFeature(F.avg("temperatura"), "temperatura", 2.0),
        "temperature_variation": build_variation_feature("temperatura", 0.1),
        "temperature_jump": _DailyFeature(F.max("step"), "temperatura", 0.5),
        "temperature_repeats": _DailyFeature(
            F.avg((F.col("step") == 0).cast("int")), "temperatura", 0.05
        ),
        "humidity_level": _DailyFeature(F.avg("humidade"), "humidade", 5.0),
        "humidity_variation": build_variation_feature("humidade", 1.0),
        "pressure_level": _DailyFeature(F.avg("pressao"), "pressao", 5.0),
        "pressure_variation": build_variation_feature("pressao", 0.5),
        "wind_level": _DailyFeature(
            F.avg("intensidade_vento"), "intensidade_vento", 1.0
        ),
        "wind_units": _DailyFeature(wind_unit_mismatch, "intensidade_vento_km", 0.5),
        "wind_direction_variation": build_variation_feature(WIND_CODE, 3.0),
        "sunlight": _DailyFeature(F.avg("radiacao"), "radiacao", 150.0),
        "rain": _DailyFeature(F.asinh(F.sum("prec_acumulada")), "prec_acumulada", 1.5),
    }


def score_station_days(
    station_hours_df: DataFrame, threshold: float = 8.0
) -> DataFrame:
    """Return `n_hours`, a fault `score`, its `main_cause` and an `is_suspect` flag per station and date.

    Each day has thirteen features derived from all eight measures, expressed as robust z-scores around the
    station's median. The score is their Mahalanobis distance under the network-wide covariance, which captures
    unusual combinations even when each feature is normal on its own. A typical day scores about 3.
    """
    features = _build_daily_features()
    z_scores_df = materialize(_compute_robust_z_scores(station_hours_df, features))
    precision_matrix = np.linalg.inv(
        _compute_covariance(z_scores_df, len(features))
        + _RIDGE_PENALTY * np.eye(len(features))
    )

    z_scores = F.col("deviations")
    weighted_z_scores = F.transform(
        F.array(*map(F.lit, precision_matrix)),
        lambda row: _sum_array(_multiply_elementwise(row, z_scores)),
    )
    contributions = F.col("parts")
    score = F.col("score")
    main_cause = F.get(
        F.lit(list(features)),
        F.array_position(contributions, F.array_max(contributions)).cast("int") - 1,
    )
    return (
        z_scores_df.withColumn(
            "parts", _multiply_elementwise(weighted_z_scores, z_scores)
        )
        .withColumn("score", F.sqrt(F.abs(_sum_array(contributions))))
        .select(
            "station_id",
            "dt",
            "n_hours",
            score,
            F.when(score > 0, main_cause).alias("main_cause"),
            (score >= threshold).alias("is_suspect"),
        )
    )


def sensor_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fault score and top contributing feature for each station-day."""
    return score_station_days(read_station_hours(spark, data_dir))


def _compute_robust_z_scores(
    station_hours_df: DataFrame, features: dict[str, _DailyFeature]
) -> DataFrame:
    """Compute per-station robust z-scores of the daily features as the array column `deviations`."""
    station_window = Window.partitionBy("station_id")
    prev_hour_temperature = F.max("temperatura").over(
        station_window.orderBy("hour_no").rangeBetween(-1, -1)
    )
    feature_exprs = (
        non_finite_to_null(
            F.when(F.count(feature.measure) >= _MIN_HOURS, feature.figure)
        ).alias(name)
        for name, feature in features.items()
    )

    def compute_z_score(name: str) -> Column:
        q1, median, q3 = (F.get(f"{name}_quartiles", index) for index in range(3))
        scale = F.greatest(
            (q3 - q1) / _IQR_PER_SIGMA, F.lit(features[name].least_spread)
        )
        return F.zeroifnull((F.col(name) - median) / scale)

    return (
        station_hours_df.withColumn(
            "step", F.abs(F.col("temperatura") - prev_hour_temperature)
        )
        .groupBy("station_id", "dt")
        .agg(F.count("*").alias("n_hours"), *feature_exprs)
        .withColumns(
            {
                f"{name}_quartiles": F.percentile(name, [0.25, 0.5, 0.75]).over(
                    station_window
                )
                for name in features
            }
        )
        .select(
            "station_id",
            "dt",
            "n_hours",
            F.array(*map(compute_z_score, features)).alias("deviations"),
        )
    )


def _compute_covariance(z_scores_df: DataFrame, num_features: int) -> np.ndarray:
    clipped_z_scores = F.transform(
        "deviations",
        lambda value: clamp(value, -_TRAINING_DEVIATION_CAP, _TRAINING_DEVIATION_CAP),
    )
    rows = (
        z_scores_df.filter(F.col("n_hours") >= _MIN_HOURS)
        .select(clipped_z_scores.alias("capped"))
        .select("capped", F.posexplode("capped").alias("index", "value"))
        .groupBy("index")
        .agg(
            *(
                F.avg(F.col("value") * F.get("capped", other_index))
                for other_index in range(num_features)
            )
        )
        .collect()
    )
    return np.array(sorted(rows))[:, 1:] if rows else np.eye(num_features)


def _multiply_elementwise(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _sum_array(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
