"""Approximate daily percentiles, distinct counts and heavy hitters, each from one sketch per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions.weather import CONTINUOUS_MEASURES
from obslake.plans.curated import READING_KEY
from obslake.plans.incremental import upsert
from obslake.plans.typed_logs import read_current_readings
from obslake.sources.inputs import READING_LOG
from obslake.sources.warehouse import TableSpec, Warehouse

DELIVERY_SKETCHES = TableSpec("delivery_sketches")

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# With a KLL sketch of this size, a percentile's rank has a standard error of about 0.1 percent.
_QUANTILE_SKETCH_SIZE = 1000
# 2**15 HyperLogLog registers give a standard error of 0.6 percent.
_REGISTER_BITS = 15
# With this many counters, the error in a station's count is below 0.1 percent of the day's rows.
_TRACKED_STATIONS = 4000


def estimate_daily_quantiles(readings: DataFrame) -> DataFrame:
    """Return exact count, min and max, and approximate percentiles (always observed values) per date and measure."""

    def build_summary(measure: str) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("n_values"),
            F.min(measure).alias("min_value"),
            F.max(measure).alias("max_value"),
            F.kll_sketch_agg_double(measure, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )

    return (
        readings.groupBy("dt")
        .agg(F.array(*map(build_summary, CONTINUOUS_MEASURES)).alias("summaries"))
        .select("dt", F.inline("summaries"))
        .filter(F.col("n_values") > 0)
        .withColumns(
            {
                name: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
                for name, q in QUANTILES.items()
            }
        )
        .drop("sketch")
    )


def store_delivery_sketches(warehouse: Warehouse, reading_log: DataFrame) -> None:
    """Upsert one row of sketches per ingest date. `reading_log` must contain all rows for the dates it covers."""
    sketches = reading_log.groupBy(_ingest_date()).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("station_id", _REGISTER_BITS).alias("stations"),
        F.hll_sketch_agg(F.xxhash64(*READING_KEY), _REGISTER_BITS).alias("readings"),
    )
    upsert(warehouse.table(DELIVERY_SKETCHES), sketches, ["ingest_dt"])


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stations and readings per ingest date and trailing week, using only the sketches."""
    sketch_cols = ("stations", "readings")
    daily_counts = sketches.select(
        "ingest_dt",
        "n_rows",
        *(F.hll_sketch_estimate(name).alias(f"{name}_day") for name in sketch_cols),
    )
    weekly_counts = (
        sketches.withColumn("age", F.explode(F.lit(list(range(7)))))
        .groupBy(F.date_add("ingest_dt", "age").alias("ingest_dt"))
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_week")
                for name in sketch_cols
            )
        )
    )
    return daily_counts.join(weekly_counts, "ingest_dt")


def find_heavy_hitters(reading_log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all stations with at least `min_share` of an ingest date's rows, and none below half that share."""
    top_k = F.call_function(
        "approx_top_k",
        F.col("station_id"),
        F.lit(int(2 / min_share)),
        F.lit(_TRACKED_STATIONS),
    )
    return (
        reading_log.groupBy(_ingest_date())
        .agg(F.count("*").alias("day_rows"), top_k.alias("top"))
        .select(
            "ingest_dt", "day_rows", F.inline("top").alias("station_id", "est_rows")
        )
        .filter(F.col("est_rows") >= 0.75 * min_share * F.col("day_rows"))
        .select("ingest_dt", "station_id", "day_rows", "est_rows")
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate network-wide daily percentiles of each measure to monitor distribution drift."""
    return estimate_daily_quantiles(read_current_readings(spark, data_dir))


def approx_distinct_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct stations and readings ingested per day and trailing week from stored daily sketches."""
    warehouse = Warehouse.scratch(spark)
    store_delivery_sketches(warehouse, READING_LOG.read(spark, data_dir))
    return estimate_distinct_counts(warehouse.table(DELIVERY_SKETCHES).read())


def approx_heavy_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters: stations that account for about one percent or more of a day's rows."""
    return find_heavy_hitters(READING_LOG.read(spark, data_dir))


def _ingest_date() -> Column:
    return F.col("ingested_at").cast("date").alias("ingest_dt")
