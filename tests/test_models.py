"""Tests for the curated and delivery models against hand-calculated results."""

import pytest

from obslake.operators.checks import DataQualityError
from obslake.plans import delivery
from obslake.plans.curated import (
    OBSERVATION_FAULTS,
    STG_OBSERVATIONS,
    STG_STATIONS,
    INVALID_STATION_LISTS,
    CurationRules,
    curated_observations,
    curated_stations,
    publish_observations,
    publish_stations,
)
from obslake.sources.inputs import OBSERVATIONS_RAW, STATIONS_RAW
from tests.compare import to_sorted_rows
from tests.rows import (
    make_ts,
    make_feature,
    make_df,
    make_observation_document,
    make_date,
    make_station_list,
)

EVENING = "2024-03-01T23:00"


@pytest.fixture
def documents(spark):
    """Return a factory that builds a raw observation log from (ingestion hour on 2 March, payload) pairs."""
    return lambda *pairs: make_df(
        spark,
        OBSERVATIONS_RAW.schema,
        [make_observation_document(make_ts(2, h), p) for h, p in pairs],
    )


@pytest.fixture
def lists(spark):
    return lambda *rows: make_df(spark, STATIONS_RAW.schema, rows)


def test_latest_entry_replaces_whole_row_and_uses_observation_date(documents):
    raw_df = documents(
        (2, {f"{EVENING}:00": {"007": {"temperatura": "-99"}}}),
        (1, {EVENING: {"7": {"temperatura": 11.5, "humidade": 80}}}),
    )
    assert to_sorted_rows(curated_observations(raw_df)) == [
        (7, make_date(1), 23, make_ts(1, 23), None, -99.0, *[None] * 6, make_ts(2, 2))
    ]


def test_ties_are_broken_by_greatest_measures_in_column_order(documents):
    entries = [
        {"temperatura": 30},
        {"intensidadeVentoKM": -99, "temperatura": 2},
        {"intensidadeVentoKM": -99},
    ]
    raw_df = documents(*((1, {EVENING: {"7": entry}}) for entry in entries))
    assert to_sorted_rows(curated_observations(raw_df).select("temperatura")) == [
        (2.0,)
    ]


def test_json_null_overwrites_reading_only_with_keep_null_entries(documents):
    raw_df = documents(
        (1, {EVENING: {"7": {"temperatura": 1}}}),
        (2, {EVENING: {"7": None, "8": None}}),
        (3, {EVENING: None}),
    )
    assert to_sorted_rows(
        curated_observations(raw_df).select("station_id", "temperatura")
    ) == [(7, 1.0)]
    with_nulls_df = curated_observations(raw_df, keep_null_entries=True)
    assert to_sorted_rows(with_nulls_df.select("station_id", "temperatura")) == [
        (7, None),
        (8, None),
    ]


def test_large_document_is_fully_parsed(documents):
    entry = {"temperatura": 1.5, "remark": "x" * 400}
    raw_df = documents(
        (1, {EVENING: {str(station): entry for station in range(50_000)}})
    )
    assert curated_observations(raw_df).filter("temperatura = 1.5").count() == 50_000


def test_faults_are_quarantined_at_outermost_invalid_level(warehouse, documents):
    # The malformed documents are synthetic.
    entries = {
        "7": {"humidade": "wet", "idDireccVento": 1.5, "pressao": 1e3, "other": "x"},
        "x": {"pressao": "?"},
        "y": None,
    }
    raw_df = documents(
        (1, "{cut"),
        (1, []),
        (1, {"soon": {"x": 1}, "2024-03-01T22:00": [], EVENING: entries}),
    )
    with pytest.raises(DataQualityError, match="7 faults"):
        publish_observations(warehouse, raw_df, CurationRules(strict=True))
    assert not warehouse.table(STG_OBSERVATIONS).exists()

    publish_observations(warehouse, raw_df)
    assert to_sorted_rows(
        warehouse.table(STG_OBSERVATIONS).read().select("station_id", "pressao")
    ) == [(7, 1000.0)]
    assert to_sorted_rows(
        warehouse.table(OBSERVATION_FAULTS).read().drop("ingested_at", "dt")
    ) == [
        ("bad_number", EVENING, "7", "humidade"),
        ("bad_number", EVENING, "7", "idDireccVento"),
        ("bad_station_key", EVENING, "x", None),
        ("bad_time_key", "soon", None, None),
        ("bad_time_value", "2024-03-01T22:00", None, None),
        ("unreadable", None, None, None),
        ("wrong_shape", None, None, None),
    ]


def test_accept_offsets_allows_time_keys_with_utc_offset(warehouse, documents):
    raw_df = documents((1, {"2024-03-02T00:00+01:00": {"7": {}}}))
    publish_observations(
        warehouse, raw_df, CurationRules(strict=True, accept_offsets=True)
    )
    assert to_sorted_rows(
        warehouse.table(STG_OBSERVATIONS).read().select("dt", "observation_ts")
    ) == [(make_date(1), make_ts(1, 23))]


def test_uses_only_latest_station_list_per_day_even_if_shorter_or_malformed(
    warehouse, lists
):
    raw_df = lists(
        make_station_list(
            make_ts(1, 2), [make_feature(1, "Survives"), make_feature(2, "Old name")]
        ),
        make_station_list(
            make_ts(2, 2),
            [make_feature(2, "Superseded"), make_feature(3, "Superseded")],
        ),
        make_station_list(
            make_ts(2, 9),
            [
                make_feature(2, "First of two"),
                None,
                make_feature(None),
                make_feature("2", None, ["1.5"]),
            ],
        ),
        make_station_list(make_ts(3, 2), [make_feature(4, "Superseded")]),
        make_station_list(make_ts(3, 9), "[cut"),  # Synthetic malformed payload.
    )
    publish_stations(warehouse, raw_df)
    assert to_sorted_rows(warehouse.table(STG_STATIONS).read()) == [
        (1, "Survives", -9.0, 38.0, make_date(1), make_ts(1, 2)),
        (2, None, 1.5, None, make_date(2), make_ts(2, 9)),
    ]
    assert to_sorted_rows(
        warehouse.table(INVALID_STATION_LISTS).read().select("dt", "reason")
    ) == [(make_date(3), "unreadable")]
    with pytest.raises(DataQualityError):
        publish_stations(warehouse, raw_df, CurationRules(strict=True))


def test_curation_prefers_latest_ingestion_and_dimension_prefers_latest_date(lists):
    on_time = make_station_list(make_ts(2), [make_feature(1, "Timely")])
    late = make_station_list(make_ts(9), [make_feature(1, "Late")], dt=make_date(1))
    assert to_sorted_rows(
        curated_stations(lists(on_time, late)).select("station_name")
    ) == [("Late",)]
    combined_df = curated_stations(lists(on_time)).union(curated_stations(lists(late)))
    assert to_sorted_rows(delivery.station_dimension(combined_df)) == [
        (1, "Timely", -9.0, 38.0, make_date(2), None, True)
    ]


def test_daily_and_latest_facts_for_single_day(documents, lists):
    payload = {
        "2024-03-01T10:00": {
            "1": {"temperatura": 10, "precAcumulada": 0.5},
            str(2**32 + 1): {"idDireccVento": 9},
        },
        "2024-03-01T10:30": {"1": {"temperatura": 14, "precAcumulada": 1}},
        "2024-03-01T11:00": {
            "1": {"temperatura": -99, "precAcumulada": 2, "idDireccVento": -99}
        },
    }
    correction = {"2024-03-01T10:00": {"1": {"temperatura": 8, "precAcumulada": -99}}}
    hourly_df = delivery.hourly_facts(
        curated_observations(documents((1, payload), (2, correction)))
    )
    assert to_sorted_rows(delivery.daily_facts(hourly_df)) == [
        (make_date(1), 1, 3, 11.0, 8.0, 14.0, 3.0, *[None] * 4),
        (make_date(1), 2**32 + 1, 1, *[None] * 8),
    ]
    stations_df = curated_stations(
        lists(make_station_list(make_ts(1), [make_feature(1, "One"), make_feature(2)]))
    )
    latest_df = delivery.latest_facts(
        delivery.enriched_facts(hourly_df, delivery.station_dimension(stations_df))
    )
    actual_df = latest_df.select(
        "station_id",
        "hour",
        "temperatura",
        "station_name",
        "wind_dir_label",
        "has_precip",
    )
    assert to_sorted_rows(actual_df) == [
        (1, 11, None, "One", None, True),
        (2**32 + 1, 10, None, None, "N", False),
    ]
