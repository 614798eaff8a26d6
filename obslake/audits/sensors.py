"""Audits of sensor values: implausible readings, and stuck or missing sensors."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obslake.functions.clock import epoch_hour_to_timestamp, make_hour_interval
from obslake.functions.weather import KMH_PER_MS, MEASURES, PLAUSIBLE_RANGES, measured
from obslake.operators.sequences import with_adjacent, with_run_start
from obslake.plans.curated import READING_KEY
from obslake.plans.typed_logs import read_current_readings, read_station_hours
from obslake.sources.inputs import READING_LOG

WIND_UNIT_TOLERANCE_KMH = 0.55
SPIKE_THRESHOLD_DEGREES = 8.05


def find_rule_violations(readings: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Return one row per reading and violated `rule`, with the invalid `value`.

    Range rules are named after their measure. `wind_units` means that the two wind speeds are inconsistent, and
    `spike` that a temperature is far above, or far below, both adjacent values within an hour.
    Pass `n_rows`, an upper estimate of the row count, to avoid recomputing `readings` just to count them.
    """
    wind_diff = F.abs(
        F.col("intensidade_vento_km") - KMH_PER_MS * F.col("intensidade_vento")
    )
    values_by_rule = {
        name: F.when(~F.col(name).between(*limits), F.col(name))
        for name, limits in PLAUSIBLE_RANGES.items()
    }
    values_by_rule["wind_units"] = F.when(
        wind_diff > WIND_UNIT_TOLERANCE_KMH, F.col("intensidade_vento_km")
    )
    # Pack these violations into one mostly null column to keep rows narrow in the spike detection sort.
    violations = F.when(
        F.coalesce(*values_by_rule.values()).isNotNull(),
        _build_violations_array(values_by_rule),
    ).alias("findings")
    checked = readings.select(
        *READING_KEY,
        "temperatura",
        F.isnotnull("temperatura").alias("is_known"),
        violations,
    )

    temperature = F.col("temperatura")
    prev_diff = temperature - F.col("previous")
    next_diff = temperature - F.col("next")
    is_spike = (
        (prev_diff > SPIKE_THRESHOLD_DEGREES) & (next_diff > SPIKE_THRESHOLD_DEGREES)
    ) | (
        (prev_diff < -SPIKE_THRESHOLD_DEGREES) & (next_diff < -SPIKE_THRESHOLD_DEGREES)
    )
    all_violations = F.concat(
        F.coalesce("findings", F.array()),
        _build_violations_array({"spike": F.when(is_spike, temperature)}),
    )
    return (
        with_adjacent(
            checked,
            ["station_id", "is_known"],
            "observation_ts",
            "temperatura",
            make_hour_interval(1),
            n_rows,
        )
        .filter(is_spike | F.isnotnull("findings"))
        .select(*READING_KEY, F.inline(all_violations))
        .filter(F.isnotnull("value"))
    )


def _build_violations_array(values_by_rule: Mapping[str, Column]) -> Column:
    return F.array(
        *(
            F.struct(F.lit(rule).alias("rule"), value.cast("double").alias("value"))
            for rule, value in values_by_rule.items()
        )
    )


def find_constant_runs(
    station_hours: DataFrame, measure: str = "temperatura", min_hours: int = 6
) -> DataFrame:
    """Find runs of at least `min_hours` consecutive hours in which `measure` is constant.

    Nearly all runs are one hour long, so each is derived from its last row instead of with a group-by.
    """
    run_start = F.col("run_start")
    run_continues = (
        F.lead(run_start)
        .over(Window.partitionBy("station_id").orderBy("hour_no"))
        .eqNullSafe(run_start)
    )
    n_hours = (F.col("hour_no") - run_start + 1).cast("long")
    return (
        with_run_start(
            station_hours.filter(F.isnotnull(measure)),
            ["station_id"],
            "hour_no",
            same=[measure],
        )
        .withColumn("n_hours", n_hours)
        .filter(F.col("n_hours") >= min_hours)
        .withColumn("goes_on", run_continues)
        .filter(~F.col("goes_on"))
        .withColumns(
            {
                "first_hour": epoch_hour_to_timestamp(run_start),
                "last_hour": F.col("ts_hour"),
            }
        )
        .select("station_id", "first_hour", "last_hour", "n_hours", measure)
    )


def classify_sensor_states(
    readings: DataFrame,
    lapse_hours: int = 24,
    has_value: Callable[[str], Column] = F.isnotnull,
) -> DataFrame:
    """Return the value count, fill rate, first and last timestamp, and sensor `state` per station and measure.

    A sensor is `absent` if it has no values, `lapsed` if the station continued reporting for more than
    `lapse_hours` after the sensor's last value, and otherwise `active`.
    `has_value` takes a measure name and returns a predicate for whether a reading has a value for it.
    """

    def summarize_measure(name: str) -> Column:
        n_values = F.count_if(has_value(name))
        measured_at = F.when(has_value(name), F.col("observation_ts"))
        has_lapsed = F.max("observation_ts") > F.max(measured_at) + make_hour_interval(
            lapse_hours
        )
        return F.struct(
            F.lit(name).alias("measure"),
            n_values.alias("n_values"),
            (n_values / F.count("*")).alias("share"),
            F.min(measured_at).alias("first_ts"),
            F.max(measured_at).alias("last_ts"),
            F.when(n_values == 0, "absent")
            .when(has_lapsed, "lapsed")
            .otherwise("active")
            .alias("state"),
        )

    summaries = readings.groupBy("station_id").agg(
        F.array(*map(summarize_measure, MEASURES)).alias("summaries")
    )
    return summaries.select("station_id", F.inline("summaries"))


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report implausible values that remain after cleaning, one row per reading and violated rule."""
    return find_rule_violations(
        read_current_readings(spark, data_dir),
        n_rows=READING_LOG.read(spark, data_dir).count(),
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report temperature sensors that repeat the same value for six hours or more."""
    return find_constant_runs(read_station_hours(spark, data_dir))


def sensor_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which sensors each station has and which have stopped reporting; the station lists record neither.

    Only the presence of a value matters, so measures are packed into a bitmask before the shuffle and sort.
    """
    measure_bits = {name: 1 << index for index, name in enumerate(MEASURES)}
    presence_mask = sum(
        F.isnotnull(measured(F.col(name))).cast("int") * bit
        for name, bit in measure_bits.items()
    )
    readings = read_current_readings(spark, data_dir, present=presence_mask)
    return classify_sensor_states(
        readings,
        has_value=lambda name: F.col("present").bitwiseAND(measure_bits[name]) != 0,
    )
