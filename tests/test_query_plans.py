"""Test the physical plan properties that jobs need in order to scale to 1000x the data."""

import re
from unittest import mock

import pytest

from obslake.audits import deliveries, documents, keys, positions, sensors
from obslake.operators.lookup import left_lookup
from obslake.plans import curated, history, publish
from obslake.plans.typed_logs import observed_on
from obslake.series import climate, hourly
from obslake.session import cached
from obslake.sources.inputs import OBSERVATIONS_RAW, READING_LOG, STATION_LOG
from obslake.spatial import fields, layout
from tests.rows import make_date


@pytest.fixture
def plan(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with automatic broadcast joins disabled."""

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield explain
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize(
    "job",
    [
        documents.fetch_hour_coverage,
        documents.payload_field_census,
        documents.station_feature_lineage,
        keys.unique_key_audit,
        keys.station_reference_audit,
        positions.station_position_audit,
        deliveries.reading_revisions,
        deliveries.arrival_delays,
        deliveries.station_outages,
        sensors.implausible_readings,
        history.enrich_as_of,
        history.replay_latest_by_day,
        climate.daily_extremes,
        layout.nearest_stations,
        fields.daily_temperature_grid,
    ],
)
def test_plan_has_no_cross_join_forced_broadcast_python_udf_or_global_window(
    spark, small_data, plan, job
):
    # The only allowed Python UDF is the fallback parser, which receives only JSON that Spark's own parser rejects.
    plan_text = plan(job(spark, small_data)).replace(
        "ArrowEvalPython [second_json_reading", ""
    )
    assert not re.search(
        "CartesianProduct|NestedLoop|BroadcastExchange|EvalPython", plan_text
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan_text)


def test_curation_parses_documents_once_and_drops_old_versions_before_shuffle(
    spark, small_data, plan
):
    plan_text = plan(publish.curate_with_null_entries(spark, small_data))
    assert len(re.findall(r"parseJson.{0,20}concat\(\[, payload", plan_text)) == 1
    assert (
        plan_text.count("from_json")
        == plan_text.count("Exchange hashpartitioning")
        == 1
    )
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan_text
    )


def test_publish_scans_documents_once_and_caches_only_aggregated_entries(
    spark, warehouse, small_data, plan
):
    def explain_and_cache(df):
        plans.append(plan(df))
        row_counts.append(df.count())
        return cached(df)

    plans, row_counts = [], []
    with mock.patch.object(curated, "cached", explain_and_cache):
        curated.publish_observations(
            warehouse, OBSERVATIONS_RAW.read(spark, small_data)
        )
    [plan_text], [row_count] = plans, row_counts
    assert (
        plan_text.count("FileScan")
        == plan_text.count("from_json")
        == plan_text.count("Exchange hashpartitioning")
        == 1
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*partial_max", plan_text)
    tables = map(
        warehouse.table, (curated.STG_OBSERVATIONS, curated.OBSERVATION_FAULTS)
    )
    assert row_count <= sum(table.read().count() for table in tables)


def test_series_prunes_columns_and_reduces_to_hourly_before_sorting_by_station(
    spark, small_data, plan
):
    plan_text = plan(hourly.rain_spells(spark, small_data))
    [read_schema] = re.findall("ReadSchema: struct<(.*)>", plan_text)
    assert re.findall(r"(\w+):", read_schema) == [
        "station_id",
        "observation_ts",
        "prec_acumulada",
        "ingested_at",
    ]
    shuffle_keys = [
        re.findall(r"(\w+)#", exprs)
        for exprs in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan_text)
    ]
    assert shuffle_keys == [["station_id"], ["station_id", "hour_no"]]


def test_facts_are_shuffled_only_if_dimension_is_too_large_to_broadcast(
    spark, small_data, plan
):
    facts_df = READING_LOG.read(spark, small_data)
    dimension_df = STATION_LOG.read(spark, small_data).select("station_id", "dt")
    assert "Exchange hashpartitioning" not in plan(
        left_lookup(facts_df, dimension_df, "station_id")
    )
    plan_text = plan(
        left_lookup(facts_df, dimension_df, "station_id", max_broadcast_bytes=100)
    )
    assert "SortMergeJoin" in plan_text and re.search(
        r"BroadcastExchange.*\n.*Filter.*station_id#\d+L IN", plan_text
    )


def test_refresh_date_filter_is_pushed_down_to_scan(spark, small_data, plan):
    plan_text = plan(
        observed_on(READING_LOG.read(spark, small_data), [make_date(20), make_date(22)])
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(observation_ts,2024-03-20.*LessThan.*2024-03-22T23",
        plan_text,
    )


def test_wet_hours_are_not_broadcast_even_when_small_on_disk(spark, small_data, plan):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    with mock.patch.object(
        fields, "with_component", wraps=fields.with_component
    ) as with_component_spy:
        systems_df = fields.rain_systems(spark, small_data)
    _, _, edges_df = with_component_spy.call_args.args
    joins = re.findall(
        r"(\w+Join) \[clique\w*#\d+L, hour_no#", plan(edges_df) + plan(systems_df)
    )
    assert joins == ["SortMergeJoin"] * 3


def test_stuck_sensor_runs_use_sorted_series_without_aggregation(
    spark, small_data, plan
):
    plan_text = plan(sensors.stuck_sensor_runs(spark, small_data))
    assert (
        "Aggregate" not in plan_text
        and plan_text.count("Exchange hashpartitioning") == 2
    )
