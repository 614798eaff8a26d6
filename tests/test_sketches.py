"""Test sketch estimates against exact results."""

import bisect

import pytest
from pyspark.sql import functions as F

from obslake.functions.clock import timestamp
from obslake.functions.weather import CONTINUOUS_MEASURES
from obslake.sketches import monitoring
from obslake.sources.inputs import READING_LOG
from obslake.sql_statements import load_statement
from tests.compare import to_sorted_rows, run_sql
from tests.rows import make_ts, make_df, make_date, make_reading


@pytest.fixture(scope="module")
def wide_data(spark, tmp_path_factory):
    """Write more distinct stations and values per day than any sketch holds, with a few stations near the heavy-hitter thresholds."""
    folder = tmp_path_factory.mktemp("wide")
    row_id = F.col("id")
    bucket = row_id % 1000
    station_id = (
        F.when(bucket < 333, -1)
        .when(bucket < 344, -2)
        .when(bucket < 348, -3)
        .otherwise(row_id % 70_001)
    )
    spark.range(150_000).select(
        station_id.alias("station_id"),
        (timestamp(make_ts(1)) + F.make_dt_interval(secs=row_id % 70_001)).alias(
            "observation_ts"
        ),
        F.exp(F.randn(1)).alias("temperatura"),
        (
            timestamp(make_ts(2))
            + F.make_dt_interval(days=(row_id / 50_000).cast("int") * 4)
        ).alias("ingested_at"),
    ).write.parquet(str(folder / "partial"))
    full_schema_df = spark.read.schema(READING_LOG.schema).parquet(
        str(folder / "partial")
    )
    full_schema_df.write.parquet(f"{folder}/reading_log.parquet")
    return str(folder)


@pytest.fixture(params=["odd_data", "wide_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data
):
    unpivot_sql = f"({load_statement('current_readings')}) UNPIVOT (value FOR measure IN ({', '.join(CONTINUOUS_MEASURES)}))"
    exact_rows = to_sorted_rows(
        run_sql(
            f"SELECT dt, measure, list(value ORDER BY value) FROM {unpivot_sql} GROUP BY ALL",
            data,
        )
    )
    estimates = to_sorted_rows(monitoring.approx_measure_quantiles(spark, data))
    for row, (dt, measure, values) in zip(estimates, exact_rows, strict=True):
        assert row[:5] == (dt, measure, len(values), values[0], values[-1])
        for estimate, quantile in zip(
            row[5:], monitoring.QUANTILES.values(), strict=True
        ):
            lower_rank = bisect.bisect_left(values, estimate)
            upper_rank = bisect.bisect_right(values, estimate)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (quantile + 0.01) * len(values)
                and upper_rank >= (quantile - 0.01) * len(values)
            )


def test_distinct_counts_are_within_five_percent(spark, data):
    sql = """
        SELECT day, count(*) FILTER (age = 0), count(DISTINCT station_id) FILTER (age = 0),
            count(DISTINCT (station_id, observation_ts)) FILTER (age = 0),
            count(DISTINCT station_id), count(DISTINCT (station_id, observation_ts))
        FROM (
            SELECT *, ingested_at::DATE + age::INTEGER AS day FROM (SELECT *, unnest(range(7)) AS age FROM reading_log)
        )
        GROUP BY day HAVING min(age) = 0
    """
    estimates = to_sorted_rows(monitoring.approx_distinct_deliveries(spark, data))
    for row, exact_row in zip(
        estimates, to_sorted_rows(run_sql(sql, data)), strict=True
    ):
        assert row[:2] == exact_row[:2] and row[2:] == pytest.approx(
            exact_row[2:], rel=0.05, abs=2
        )


def test_reports_heavy_hitters_and_omits_low_volume_stations(spark, data):
    sql = """
        SELECT ingested_at::DATE AS day, station_id, count(*), (sum(count(*)) OVER (PARTITION BY day))::BIGINT
        FROM reading_log GROUP BY day, station_id
    """
    heavy_hitters = {
        row[:2]: row[2:]
        for row in to_sorted_rows(monitoring.approx_heavy_stations(spark, data))
    }
    for day, station_id, n_rows, daily_total in to_sorted_rows(run_sql(sql, data)):
        if counts := heavy_hitters.pop((day, station_id), None):
            assert n_rows >= 0.005 * daily_total and counts == (
                daily_total,
                pytest.approx(n_rows, abs=0.005 * daily_total),
            )
        else:
            assert n_rows < 0.01 * daily_total
    assert not heavy_hitters


def test_stored_sketches_merge_across_days(spark, warehouse):
    for day, station_ids in ((1, [1, 2]), (7, [2, 3]), (8, [3]), (8, [3, 3])):
        log_df = make_df(
            spark,
            READING_LOG.schema,
            [
                make_reading(station_id, make_ts(1), make_ts(day))
                for station_id in station_ids
            ],
        )
        monitoring.store_delivery_sketches(warehouse, log_df)
    counts_df = monitoring.estimate_distinct_counts(
        warehouse.table(monitoring.DELIVERY_SKETCHES).read()
    )
    weekly_counts_df = counts_df.select("ingest_dt", "n_rows", "stations_week")
    assert to_sorted_rows(weekly_counts_df) == [
        (make_date(1), 2, 2),
        (make_date(7), 2, 3),
        (make_date(8), 2, 2),
    ]
