"""Fuzz tests that compare the parsing of randomly mutated synthetic documents with Python's JSON parser."""

import datetime
import json
import math
import random
import re
from collections import Counter

from obslake.audits.documents import ingest_metrics, observation_faults
from obslake.functions.json_limits import rewrite_within_limits
from obslake.functions.weather import MEASURE_FIELDS, MEASURES, WIND_CODE
from obslake.plans import ingest, publish
from obslake.plans.unpack import extract_observation_entries
from obslake.sources.inputs import OBSERVATIONS_RAW
from tests.compare import to_sorted_rows
from tests.rows import (
    make_ts,
    make_df,
    make_observation_document,
    make_station_list,
    write_inputs,
)

VALID_PAYLOAD = (
    '{"2024-03-01T10:00": {"12": {"temperatura": 1.5, "idDireccVento": 3, "a": 1, "b": [0]}, "13": null}, '
    '"2024-03-01T11:00": {"12": {"humidade": 70, "pressao": -99.0}, "1": {}}}'
)
MUTATION_TOKENS = (
    *"{}[]\",:\\ \t\n\f\0-+.eE0123'/#\u00a0\ufeff",
    *(
        "null",
        "true",
        "NaN",
        "-Infinity",
        '"NaN"',
        '"INF"',
        '""',
        '"7"',
        "{}",
        "[]",
        "[{}]",
        "/**/",
        "\\u0031",
    ),
    *(
        "1e400",
        "1e-400",
        "-0",
        "9" * 45,
        "0." + "3" * 45,
        '"a"',
        '"12"',
        '"temperatura"',
        '"times"',
        '"refused"',
    ),
)
JSON_NUMBER_PATTERN = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", re.ASCII)


def mutate_text(text, rng):
    """Insert, replace or remove a character or a whole token."""
    parts = (
        re.findall(r'"[^"]*"|[-\w.]+|.', text, re.DOTALL)
        if rng.random() < 0.6
        else list(text)
    )
    position = rng.randint(0, len(parts))
    parts[position : position + rng.randint(0, 1)] = rng.choices(
        MUTATION_TOKENS, k=rng.choice([0, 1, 1, 1])
    )
    return "".join(parts)


def members(value):
    return value if isinstance(value, dict) else {}


def parse_strict_json(text):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("a key is repeated")
        return dict(pairs)

    def reject_constant(constant):
        raise ValueError(f"{constant} is not JSON")

    try:
        return json.loads(
            text,
            object_pairs_hook=reject_duplicate_keys,
            parse_constant=reject_constant,
            parse_float=str,
        )
    except ValueError:
        return None


def parse_time_key(key):
    try:
        time = datetime.datetime.fromisoformat(key)
    except ValueError:
        return None
    return (
        time
        if not time.tzinfo
        and key in (time.isoformat("T", "minutes"), time.isoformat("T", "seconds"))
        else None
    )


def measure(entry, name):
    text = str(members(entry).get(MEASURE_FIELDS[name]))
    if not JSON_NUMBER_PATTERN.fullmatch(text) or not math.isfinite(
        value := float(text)
    ):
        return None
    return (
        value
        if name != WIND_CODE or (value.is_integer() and -(2**31) <= value < 2**31)
        else None
    )


def test_extracts_exactly_the_valid_entries_from_mutated_documents(spark):
    rng = random.Random(21)
    payloads = [mutate_text(VALID_PAYLOAD, rng) for _ in range(10_000)]
    payloads += [
        mutate_text(payload, rng)
        for payload in payloads
        if parse_strict_json(payload)
        for _ in range(3)
    ]
    documents = [
        make_observation_document(make_ts(2, 0, index), payload)
        for index, payload in enumerate(payloads)
    ]
    expected = Counter(
        (
            ingested_at,
            parse_time_key(time_key),
            int(key),
            *(measure(entry, name) for name in MEASURES),
        )
        for ingested_at, _, _, payload in documents
        for time_key, stations in members(parse_strict_json(payload)).items()
        for key, entry in members(stations).items()
        if parse_time_key(time_key)
        and re.fullmatch("[0-9]{1,18}", key)
        and entry is not None
    )
    entries_df = extract_observation_entries(
        make_df(spark, OBSERVATIONS_RAW.schema, documents)
    )
    actual = Counter(
        to_sorted_rows(
            entries_df.select("ingested_at", "observation_ts", "station_id", *MEASURES)
        )
    )
    mismatched_timestamps = {
        row[0] for row in (actual - expected) + (expected - actual)
    }
    assert [
        payload
        for ingested_at, _, _, payload in documents
        if ingested_at in mismatched_timestamps
    ] == []
    assert len(payloads) / 10 < len({row[0] for row in expected}) < len(payloads) * 0.9


def test_rewrite_within_limits_matches_python_parser():
    rng = random.Random(22)
    for payload in (mutate_text(VALID_PAYLOAD, rng) for _ in range(10_000)):
        assert parse_strict_json(
            rewrite_within_limits(payload) or ""
        ) == parse_strict_json(payload), payload


def test_valid_documents_exceeding_parser_limits_keep_all_readings(spark, tmp_path):
    oversized_members = [
        f'"{"k" * 50_001}": 1, "{"k" * 50_002}": 2',
        f'"note": "{"s" * 21_000_000}"',
        f'"humidade": 70.{"0" * 1100}',
        f'"deep": {"[" * 100_000}{"]" * 100_000}',
        f'"deep": {"[" * 1001}{{"a": 1, "a": 2}}{"]" * 1001}',
        f'"pressao": {"9" * 1100}',
    ]
    valid_ids = [0, 1, 2, 3, 5]
    template = '{"2024-03-01T0%d:00": {"1": {"temperatura": %d}, "2": {%s}}}'
    payloads = [template % (n, n, member) for n, member in enumerate(oversized_members)]
    stations_payload = f'[{{"properties": {{"idEstacao": 1, {oversized_members[0]}}}}}, {{{oversized_members[3]}}}]'
    data = write_inputs(
        tmp_path,
        observations_raw=[
            make_observation_document(make_ts(2, n), payload)
            for n, payload in enumerate(payloads)
        ],
        stations_raw=[make_station_list(make_ts(2), stations_payload)],
        feed_responses=[
            (n, "observations", make_ts(2), 200, payload)
            for n, payload in enumerate(payloads)
        ],
    )
    assert to_sorted_rows(
        ingest.ingest_observations(spark, data).select("fetch_id")
    ) == list(zip(valid_ids))
    curated_df = publish.curate_observations(spark, data).select(
        "station_id", "hour_of_day", "temperatura", "humidade"
    )
    assert to_sorted_rows(curated_df) == [(1, n, n, None) for n in valid_ids] + [
        (2, n, None, 70 if n == 2 else None) for n in valid_ids
    ]
    faults_df = observation_faults(spark, data).select("ingested_at", "reason")
    assert to_sorted_rows(faults_df) == [
        (make_ts(2, 4), "unreadable"),
        (make_ts(2, 5), "bad_number"),
    ]
    assert to_sorted_rows(
        publish.curate_stations(spark, data).select("station_id")
    ) == [(1,)]
    station_metrics_df = ingest_metrics(spark, data).filter("feed = 'stations'")
    assert to_sorted_rows(station_metrics_df.select("n_unusable", "n_stations")) == [
        (0, 2)
    ]
