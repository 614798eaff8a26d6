"""Temperature, rain and humidity models, trained on the hours before a cutoff date and scored on the rest.

Each task uses one small model for the whole network. Station-specific behaviour is captured by features
derived from the station's own time series, so stations that opened after training can be scored too.
"""

from __future__ import annotations

import datetime
import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obslake.functions.clock import to_epoch_hour, hour_of_day, timestamp
from obslake.functions.numbers import clamp
from obslake.functions.weather import implausible_to_null
from obslake.learning.linear import LinearModel, fit_least_squares, fit_logistic
from obslake.plans.typed_logs import read_station_hours
from obslake.session import materialize
from obslake.sources.warehouse import TableSpec, Warehouse

TEMPERATURE_MODEL = TableSpec("temperature_forecast", "models")
RAIN_MODEL = TableSpec("rain_next_hour", "models")
HUMIDITY_MODEL = TableSpec("humidity_imputation", "models")

SCORE_FROM = datetime.date(2024, 3, 21)
FORECAST_HOURS = 3
# Cap on temperature differences, so that outliers cannot skew a fit or a forecast.
_MAX_DIFFERENCE = 10
_STANDARD_PRESSURE = 1013.25
_WET_HOURS_AROUND = 2
_TYPICAL_HUMIDITY = 70.0


def forecast_temperature(
    warehouse: Warehouse, station_hours: DataFrame, score_from: datetime.date
) -> DataFrame:
    """Train, store and apply a model that forecasts temperature three hours ahead from past data only.

    The change is predicted from the station's average change at this hour of day over the past week
    and from its recent trend. Stations without that history fall back to a cyclical hour-of-day encoding.
    """
    temperature = F.col("temperatura")
    hour_no = F.col("hour_no")
    usual_change = F.col("usual_change")
    past_week_window = (
        Window.partitionBy("station_id", "hour")
        .orderBy(hour_no)
        .rangeBetween(-7 * 24, -24)
    )
    hour_angle = F.when(usual_change.isNull(), F.col("hour") * (2 * math.pi / 24))
    changes_df = (
        station_hours.filter(temperature.isNotNull())
        .withColumns(
            {
                "hour": hour_of_day(hour_no),
                "actual": _get_value_at_offset(temperature, FORECAST_HOURS),
                "last_step": _clamp_difference(
                    temperature - _get_value_at_offset(temperature, -1)
                ),
                "trend": _clamp_difference(
                    temperature - _get_value_at_offset(temperature, -FORECAST_HOURS)
                ),
            }
        )
        .withColumn("change", _clamp_difference(F.col("actual") - temperature))
        .withColumns(
            {
                f"usual_{name}": F.avg(name).over(past_week_window)
                for name in ("change", "last_step", "trend")
            }
        )
    )
    features = {
        "usual_change": usual_change,
        "unusual_step": F.col("last_step") - F.col("usual_last_step"),
        "unusual_trend": F.col("trend") - F.col("usual_trend"),
        "newcomer_cos": F.cos(hour_angle),
        "newcomer_sin": F.sin(hour_angle),
    }
    features_df = _with_features(
        changes_df, ["temperatura", "actual", "change"], features
    )

    model_table = warehouse.table(TEMPERATURE_MODEL)
    cutoff_hour = to_epoch_hour(timestamp(score_from))
    train_df = features_df.filter(
        (hour_no + FORECAST_HOURS < cutoff_hour) & F.isnotnull("change")
    )
    fit_least_squares(train_df, list(features), "change").store(model_table)
    predicted = (temperature + LinearModel.load(model_table).prediction()).alias(
        "predicted"
    )
    return features_df.filter(hour_no >= cutoff_hour).select(
        "station_id", "ts_hour", temperature, "actual", predicted
    )


def forecast_rain(
    warehouse: Warehouse, station_hours: DataFrame, score_from: datetime.date
) -> DataFrame:
    """Train, store and apply a model of next-hour rain probability based on recent rain, humidity and pressure."""
    precipitation = F.col("prec_acumulada")
    hour_no = F.col("hour_no")
    rain_flag = (precipitation > 0).cast("int")
    # Discretise the features so that `fit_logistic` can aggregate identical examples.
    features = {
        "wet_now": rain_flag,
        "intensity": F.rint(F.log1p(clamp(precipitation, 0, 20))),
        "wet_before": _get_value_at_offset(rain_flag, -1),
        "wet_lately": _aggregate_over_hours(F.sum, rain_flag, -7, -2),
        "moisture": F.rint((implausible_to_null("humidade") - _TYPICAL_HUMIDITY) / 10),
        "pressure": F.rint((implausible_to_null("pressao") - _STANDARD_PRESSURE) / 5),
    }
    labelled_df = station_hours.filter(precipitation.isNotNull()).withColumns(
        {
            "has_precip": precipitation > 0,
            "actual": _get_value_at_offset(rain_flag, 1).cast("boolean"),
        }
    )
    features_df = _with_features(labelled_df, ["has_precip", "actual"], features)

    model_table = warehouse.table(RAIN_MODEL)
    cutoff_hour = to_epoch_hour(timestamp(score_from))
    train_df = features_df.filter((hour_no + 1 < cutoff_hour) & F.isnotnull("actual"))
    fit_logistic(train_df, list(features), "actual").store(model_table)
    probability = LinearModel.load(model_table).probability().alias("probability")
    return features_df.filter(hour_no >= cutoff_hour).select(
        "station_id", "ts_hour", "has_precip", "actual", probability
    )


def estimate_humidity(
    warehouse: Warehouse, station_hours: DataFrame, score_from: datetime.date
) -> DataFrame:
    """Train, store and apply a humidity imputation model that uses no humidity readings from `score_from` on.

    The baseline is the station's historical mean humidity, or the network mean if it has no history.
    The model adds a residual predicted from temperature, rain, solar radiation and pressure.
    """
    temperature = implausible_to_null("temperatura")
    hour_no = F.col("hour_no")
    rain_flag = (F.col("prec_acumulada") > 0).cast("int")
    cutoff_hour = to_epoch_hour(timestamp(score_from))
    is_before_cutoff = hour_no < cutoff_hour

    def get_historical_mean(value: Column) -> Column:
        return F.avg(F.when(is_before_cutoff, value)).over(
            Window.partitionBy("station_id")
        )

    features = {
        "above_day": _clamp_difference(
            temperature - _aggregate_over_hours(F.avg, temperature, -23, 0)
        ),
        "above_usual": _clamp_difference(
            temperature - get_historical_mean(temperature)
        ),
        "wet_now": rain_flag,
        "wet_around": _aggregate_over_hours(
            F.avg, rain_flag, -_WET_HOURS_AROUND, _WET_HOURS_AROUND
        ),
        "sunlight": clamp(F.col("radiacao") / 1000, 0, 5),
        "pressure": implausible_to_null("pressao")
        - get_historical_mean(implausible_to_null("pressao")),
    }
    baseline_df = station_hours.withColumn(
        "usual", get_historical_mean(implausible_to_null("humidade"))
    ).filter(F.isnotnull("temperatura"))
    features_df = _with_features(baseline_df, ["humidade", "usual"], features)

    model_table = warehouse.table(HUMIDITY_MODEL)
    # Exclude the hours just before the cutoff to avoid leakage: their features look ahead into the scoring period.
    train_df = features_df.filter(hour_no + _WET_HOURS_AROUND < cutoff_hour)
    train_df = train_df.withColumn(
        "excess", implausible_to_null("humidade") - F.col("usual")
    )
    fit_least_squares(
        train_df.filter(F.isnotnull("excess")), list(features), "excess"
    ).store(model_table)
    network_mean = (
        features_df.filter(is_before_cutoff)
        .agg(F.avg(implausible_to_null("humidade")))
        .scalar()
    )
    estimate = (
        F.coalesce("usual", network_mean, F.lit(_TYPICAL_HUMIDITY))
        + LinearModel.load(model_table).prediction()
    )
    scored_df = features_df.filter(~is_before_cutoff).select(
        "station_id", "ts_hour", "humidade", estimate.alias("estimate")
    )
    return scored_df.withColumn("estimate", clamp(F.col("estimate"), 0, 100))


def temperature_forecast(
    spark: SparkSession, data_dir: str, score_from: datetime.date = SCORE_FROM
) -> DataFrame:
    """Return the predicted and actual temperature three hours ahead for each hour from `score_from` on."""
    return forecast_temperature(
        Warehouse.scratch(spark), read_station_hours(spark, data_dir), score_from
    )


def rain_next_hour(
    spark: SparkSession, data_dir: str, score_from: datetime.date = SCORE_FROM
) -> DataFrame:
    """Return the next-hour rain probability and the actual outcome for each hour from `score_from` on."""
    return forecast_rain(
        Warehouse.scratch(spark), read_station_hours(spark, data_dir), score_from
    )


def humidity_imputation(
    spark: SparkSession, data_dir: str, score_from: datetime.date = SCORE_FROM
) -> DataFrame:
    """Impute hourly humidity from the other measurements, starting at `score_from`, to cover sensor failures."""
    return estimate_humidity(
        Warehouse.scratch(spark), read_station_hours(spark, data_dir), score_from
    )


def _aggregate_over_hours(
    agg_func: Callable[[Column], Column], value: Column, start: int, end: int
) -> Column:
    """Aggregate `value` per station over a range window of `start` to `end` hours relative to the current row."""
    return agg_func(value).over(
        Window.partitionBy("station_id").orderBy("hour_no").rangeBetween(start, end)
    )


def _get_value_at_offset(value: Column, offset: int) -> Column:
    """Return the station's value exactly `offset` hours (not rows) after the current row."""
    return _aggregate_over_hours(F.max, value, offset, offset)


def _clamp_difference(difference: Column) -> Column:
    return clamp(difference, -_MAX_DIFFERENCE, _MAX_DIFFERENCE)


def _with_features(
    df: DataFrame, passthrough_cols: list[str], features: Mapping[str, Column]
) -> DataFrame:
    """Materialize the features once for both training and scoring, filling nulls with the neutral value 0."""
    feature_cols = (
        F.zeroifnull(expr.cast("double")).alias(name) for name, expr in features.items()
    )
    return materialize(
        df.select("station_id", "hour_no", "ts_hour", *passthrough_cols, *feature_cols)
    )
