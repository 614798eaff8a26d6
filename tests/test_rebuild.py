"""Test rebuilds: dependency order, blocking on failed data quality checks, and resuming after an interruption."""

import json
import os

import pytest

from obslake.operators.checks import DataQualityError
from obslake.plans.curated import STG_STATIONS, CurationRules
from obslake.plans.models import (
    DIM_STATION,
    FACT_ENRICHED,
    MODELS,
    make_raw_log_reader,
    select_models,
)
from obslake.plans.rebuild import (
    RebuildBlockedError,
    check_models,
    get_failing_rows_spec,
    rebuild,
)
from obslake.sources.warehouse import Warehouse
from obslake.sql_statements import load_statement
from tests.compare import assert_tables_equal, to_sorted_rows, run_sql
from tests.rows import (
    make_ts,
    make_feature,
    make_observation_document,
    make_station_list,
    write_inputs,
)
from tests.stops import stopped_while_writing


def test_models_are_in_dependency_order():
    for index, model in enumerate(MODELS):
        assert set(model.upstream) <= {
            earlier_model.table for earlier_model in MODELS[:index]
        }


def test_models_are_selected_by_name_with_or_without_upstream():
    def get_selected_names(**options):
        return [
            model.table.name
            for model in select_models(["fact_station_daily"], **options)
        ]

    assert get_selected_names() == ["fact_station_daily"]
    assert get_selected_names(with_upstream=True) == [
        "stg_observations",
        "fact_observation_hourly",
        "fact_station_daily",
    ]
    with pytest.raises(ValueError, match="Unknown models"):
        select_models(["fact_weekly"])


def test_failed_check_stores_failing_rows_and_skips_later_models(
    spark, warehouse, tmp_path
):
    document = make_observation_document(
        make_ts(2),
        {"2024-03-01T00:00": {"1": {}, "x": {"humidade": 1}, "y": {"humidade": 2}}},
    )
    data_dir = write_inputs(
        tmp_path,
        observations_raw=[document],
        stations_raw=[make_station_list(make_ts(1), [make_feature(1)])],
    )
    with pytest.raises(
        RebuildBlockedError,
        match=r"fact_observation_hourly failed not_null\(station_id\)",
    ) as exc_info:
        rebuild(
            warehouse,
            make_raw_log_reader(spark, data_dir),
            rules=CurationRules(keep_bad_station_keys=True),
        )

    assert [outcome.status for outcome in exc_info.value.outcomes] == ["passed"] * 3 + [
        "failed"
    ] + ["skipped"] * 3
    assert [os.path.exists(warehouse.path(model.table)) for model in MODELS] == [
        True
    ] * 4 + [False] * 3
    failing_df = warehouse.table(get_failing_rows_spec(MODELS[3])).read()
    assert to_sorted_rows(failing_df.select("humidade", "failed_checks")) == [
        (2.0, ["not_null(station_id)"])
    ]
    check_models(warehouse, MODELS[:3])
    with pytest.raises(DataQualityError, match="fact_observation_hourly"):
        check_models(warehouse, MODELS[:4])


def test_station_list_with_null_date_blocks_entire_delivery_layer(
    spark, warehouse, tmp_path
):
    data_dir = write_inputs(
        tmp_path, stations_raw=[(make_ts(1), None, json.dumps([make_feature(1)]))]
    )
    with pytest.raises(
        RebuildBlockedError, match=r"stg_stations failed not_null\(dt\) on 1 rows"
    ):
        rebuild(warehouse, make_raw_log_reader(spark, data_dir))
    assert not os.path.exists(f"{warehouse.root}/delivery")


def test_interrupted_rebuild_resumes_at_partially_written_table(
    spark, warehouse, odd_data
):
    with stopped_while_writing(FACT_ENRICHED):
        rebuild(warehouse, make_raw_log_reader(spark, odd_data), run_id="night")
    committed_folders = [warehouse.table(model.table).folders() for model in MODELS[:4]]
    assert (
        warehouse.table(FACT_ENRICHED).unused_folders()
        and not warehouse.table(FACT_ENRICHED).exists()
    )

    outcomes = rebuild(
        Warehouse(spark, warehouse.root),
        make_raw_log_reader(spark, odd_data),
        run_id="night",
    )
    assert [outcome.attempt for outcome in outcomes] == [1, 1, 1, 1, 2, 2, 2]
    assert [
        warehouse.table(model.table).folders() for model in MODELS[:4]
    ] == committed_folders
    assert_tables_equal(
        warehouse.table(FACT_ENRICHED).read(),
        run_sql(load_statement("enriched_facts"), odd_data),
    )


def test_resume_rebuilds_tables_modified_by_another_job(spark, warehouse, small_data):
    models = select_models([DIM_STATION.name], with_upstream=True)
    raw_reader = make_raw_log_reader(spark, small_data)
    rebuild(warehouse, raw_reader, models, run_id="night")
    stations_table = warehouse.table(STG_STATIONS)
    original_dimension_df = warehouse.table(DIM_STATION).read()
    stations_table.replace(stations_table.read().limit(1))
    assert [
        outcome.attempt
        for outcome in rebuild(warehouse, raw_reader, models, run_id="night")
    ] == [2, 2]
    assert_tables_equal(warehouse.table(DIM_STATION).read(), original_dimension_df)
