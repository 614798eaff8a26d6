"""Tests for response ingestion: routing, retries, landed files and dry runs."""

import datetime
import os

from obslake.audits.previews import preview_ingest
from obslake.plans.curated import curated_observations
from obslake.plans.ingest import DESTINATIONS, QUARANTINE, ingest
from obslake.sources.inputs import FEED_RESPONSES, OBSERVATIONS_RAW, read_landed_files
from tests.compare import to_sorted_rows
from tests.rows import make_ts, make_df, make_observation_document, make_date
from tests.stops import stopped_while_writing

# The rejected response bodies are synthetic.
RESPONSES = [
    (1, "observations", make_ts(1, 8), 200, " {}\n"),
    (2, "observations", make_ts(1, 8), 399, " {}\n"),
    (3, "stations", make_ts(2), 200, "[null]"),
    (4, "stations", make_ts(2), 400, "[]"),
    (5, "stations", make_ts(2), None, None),
    (6, "stations", make_ts(2), 200, '{"features": []}'),
    (7, "observations", make_ts(2), 200, "<html>"),
    (8, "warnings", make_ts(2), 500, "{}"),
]


def test_retrying_interrupted_ingest_creates_no_duplicates(spark, warehouse):
    ingest(warehouse, make_df(spark, FEED_RESPONSES.schema, RESPONSES[:1]))
    responses_df = make_df(spark, FEED_RESPONSES.schema, RESPONSES)
    with stopped_while_writing(DESTINATIONS[QUARANTINE]):
        ingest(warehouse, responses_df)
    ingest(warehouse, responses_df)

    observations_df, stations_df, quarantine_df = (
        warehouse.table(spec).read() for spec in DESTINATIONS.values()
    )
    assert to_sorted_rows(observations_df) == [
        (fetch_id, make_ts(1, 8), make_date(1), "08", " {}\n") for fetch_id in (1, 2)
    ]
    assert to_sorted_rows(stations_df) == [(3, make_ts(2), make_date(2), "[null]")]
    reasons = ["http_error", "http_error", "wrong_shape", "unreadable", "unknown_feed"]
    assert to_sorted_rows(quarantine_df.select("fetch_id", "reason")) == list(
        enumerate(reasons, start=4)
    )


def test_landed_files_use_modification_time_and_are_ingested_once(
    spark, warehouse, tmp_path
):
    path = tmp_path / "landed" / "march" / "list.json"
    payload = '[\n  {"name": "Praça"}\n]\n'
    path.parent.mkdir(parents=True)
    path.write_text(payload, encoding="utf-8")
    os.utime(path, (0, make_ts(10, 2.5).replace(tzinfo=datetime.UTC).timestamp()))
    for _ in range(2):
        ingest(
            warehouse,
            read_landed_files(spark, str(tmp_path / "landed"), "stations"),
            "stations",
        )
    assert to_sorted_rows(
        warehouse.table(DESTINATIONS["stations"]).read().drop("fetch_id")
    ) == [(make_ts(10, 2.5), make_date(10), payload)]


def test_dry_run_reports_effect_of_each_reading(spark):
    def make_document(hour, temperatures):
        entries = {
            station: {"temperatura": value} for station, value in temperatures.items()
        }
        return make_observation_document(
            make_ts(1, hour), {"2024-03-01T00:00": entries}
        )

    curated_df = curated_observations(
        make_df(
            spark,
            OBSERVATIONS_RAW.schema,
            [make_document(2, {1: 5, 2: 5, 3: 5, 4: 5, 5: 5})],
        )
    )
    incoming = [
        (200, make_document(3, {1: 5, 2: 6, 3: None, 9: 5})),
        (200, make_document(1, {4: 6})),
        (500, make_document(3, {5: 6})),
    ]
    responses = [
        (index, "observations", row[0], status, row[-1])
        for index, (status, row) in enumerate(incoming)
    ]
    changes_df = preview_ingest(
        make_df(spark, FEED_RESPONSES.schema, responses), curated_df
    )
    expected = {"confirmed": 1, "new": 1, "revised": 2, "stale": 1}
    assert to_sorted_rows(changes_df) == [
        (make_date(1), effect, count, count) for effect, count in expected.items()
    ]
