"""Edge-case test data for a small station network. All of it, including the malformed JSON, is synthetic."""

from __future__ import annotations

import datetime
import json
import math
import random

from obslake.functions.weather import CONTINUOUS_MEASURES, MEASURE_FIELDS
from tests.rows import (
    make_ts,
    make_feature,
    make_observation_document,
    make_date,
    make_reading,
    make_station_list,
)

POSITIONS = {
    # A dense cluster with two co-located stations, a negative id and an id that needs a bigint.
    1: (-9.10, 38.70),
    2: (-9.10, 38.70),
    -3: (-9.15, 38.75),
    2**40: (-9.02, 38.66),
    # A chain of closely spaced stations extending from the cluster.
    5: (-9.10, 38.82),
    6: (-9.10, 38.90),
    7: (-9.10, 38.98),
    # Both sides of the antimeridian.
    10: (179.96, -16.5),
    11: (-179.97, -16.52),
    12: (180.0, -16.6),
    13: (-180.0, -16.6),
    # At and near the North Pole.
    20: (30.0, 90.0),
    21: (-150.0, 89.93),
    # An isolated station, and two with invalid or missing coordinates.
    30: (0.0, 0.0),
    31: (-99.0, -99.0),
    32: (None, math.nan),
}
UNLISTED_STATION, BUSY_STATION = 99, 1

_INVALID_PAYLOADS = (
    "",
    " ",
    "null",
    "12",
    '"text"',
    "<html>Service unavailable</html>",
    '{"a": 1',
    '{"a": 1,}',
    '{"a": NaN}',
    "{'a': 1}",
    '{"a": 01}',
    '{"a": "line\nbreak"}',
    '{"a": {"b": 1, "b": 2}}',
    '[{"a": 1, "\\u0061": 2}]',
    "{} x",
    "{}{}",
    "{},{}",
    "[]]",
    "[1],2",
    "{} // note",
)
_EMPTY_PAYLOADS = ("{}", "[]", " \n{ }\t", "\r\n[ ] ")
_EDGE_CASE_NUMBERS = (
    *(None, -99, -99.1, 0, 3.0, 2.5, 1e3, 2**31, -(2**31), True, [1], {"value": 1}),
    *(
        "12.5",
        "-99",
        "4",
        "1e2",
        "",
        " 1",
        "1,5",
        "+1",
        ".5",
        "1d",
        "NaN",
        "Infinity",
        "1e999",
    ),
)
_EDGE_CASE_TIME_KEYS = (
    *(
        "2024-03-23T01:00:00",
        "2024-03-23T01:30:15",
        "2024-03-10T02:30",
        "2024-02-29T00:00",
        "1969-12-31T23:30",
    ),
    *(
        "2024-02-30T00:00",
        "2024-03-23T24:00",
        "2024-03-23T01:00:60",
        "2024-03-23T01:00Z",
        "2024-03-23 01:00",
    ),
    *(
        "2024-03-23T01:00:00+01:00",
        "2024-03-23T01:00:00.5",
        "2024-03-23T01:00\n",
        "2024-03-23",
        "",
        "now",
    ),
)
_EDGE_CASE_STATION_KEYS = (
    "001",
    "0",
    "9" * 18,
    "9" * 19,
    "-3",
    "+1",
    " 1",
    "1\n",
    "1.0",
    "A1",
    "",
    "١",
)
_STATION_NAMES = (
    "Praça",
    "PRAÇA",
    " Praça ",
    'The "Mast"',
    "back\\slash",
    "two\nlines",
    "🌧",
    "￮",
    "",
    None,
)


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate rows for all five input tables, keyed by table name."""
    rng = random.Random(7)
    observations = _generate_observation_documents(rng)
    stations = _generate_station_lists(rng)
    return {
        "observations_raw": observations,
        "stations_raw": stations,
        "feed_responses": _generate_responses(rng, observations, stations),
        "reading_log": _generate_readings(rng),
        "station_log": _generate_listings(rng),
    }


def _generate_observation_documents(rng: random.Random) -> list[tuple]:
    def generate_entry(edge_case_rate: float) -> object:
        if rng.random() < 0.15:
            return rng.choice([None, {}, "offline", [1], 7]) if edge_case_rate else None
        fields = [*MEASURE_FIELDS.values(), "Temperatura", "with.dot"]
        return {
            field: (
                rng.choice(_EDGE_CASE_NUMBERS)
                if rng.random() < edge_case_rate
                else rng.choice([-99, 0, 1, 2, 9])
            )
            for field in rng.sample(fields, 8)
        }

    def generate_payload(hour: int, edge_case_rate: float) -> dict:
        time_keys = [f"{make_ts(23, hour - lag):%Y-%m-%dT%H:%M}" for lag in range(3)]
        station_keys = [
            "1",
            "2",
            "5",
            "10",
            "31",
            "32",
            str(2**40),
            str(UNLISTED_STATION),
        ]
        if edge_case_rate:
            time_keys, station_keys = time_keys + rng.sample(
                _EDGE_CASE_TIME_KEYS, 3
            ), station_keys + rng.sample(_EDGE_CASE_STATION_KEYS, 3)
        payload = {
            time: {key: generate_entry(edge_case_rate) for key in station_keys}
            for time in time_keys
        }
        return payload | (
            {time_keys[1]: rng.choice([None, {}, [], [{"1": {}}], "", 3])}
            if edge_case_rate
            else {}
        )

    hours = [hour for hour in range(-2, 52) if hour not in (7, 20, 21, 22, 23)]
    documents = [
        make_observation_document(make_ts(23, hour + 0.25), generate_payload(hour, 0))
        for hour in hours
    ]
    documents += [
        make_observation_document(make_ts(23, hour + 0.25), generate_payload(hour, 0.3))
        for hour in hours[::2]
    ]
    documents += [
        make_observation_document(make_ts(23, 7), text) for text in _INVALID_PAYLOADS
    ]
    documents += [
        make_observation_document(make_ts(23, 8), text) for text in _EMPTY_PAYLOADS
    ]
    exponent_payload = (
        '{"2024-03-23T03:00": {"1": {"pressao": 1e999, "humidade": 5E1}}}'
    )
    documents.append(make_observation_document(make_ts(25, 3), exponent_payload))
    return documents + rng.sample(documents, 12)


def _generate_station_lists(rng: random.Random) -> list[tuple]:
    def generate_feature() -> object:
        if rng.random() < 0.1:
            return rng.choice(
                [
                    None,
                    {},
                    5,
                    [],
                    {"properties": None},
                    {"properties": {"idEstacao": 7}},
                ]
            )
        station_id = rng.choice(
            [1, 2, 5, 6, 10, 31, 32, 40, "41", 42.0, 4.5, "x", 2**40, None, True]
        )
        coordinates = rng.choice(
            [[-9.1, 38.7], [1, 2, 3], ["-9.5", "x"], [8.5], [None, 1.5], None, {"0": 1}]
        )
        return make_feature(
            station_id,
            rng.choice([*_STATION_NAMES, 12, 1.5, False, {"a": 1}, ["a"]]),
            coordinates,
        )

    rows = [
        make_station_list(
            make_ts(day, hour), [generate_feature() for _ in range(rng.randint(1, 9))]
        )
        for day in range(12, 27)
        for hour in (2, 9, 9)
    ]
    rows.append(
        make_station_list(
            make_ts(27),
            [make_feature(6, "Filed late"), make_feature(43, "Filed late")],
            dt=make_date(13),
        )
    )
    rows += [
        make_station_list(make_ts(-index), text)
        for index, text in enumerate(_INVALID_PAYLOADS + _EMPTY_PAYLOADS)
    ]
    rows.append(make_station_list(make_ts(26, 10), json.dumps([make_feature(1)])[:-1]))
    return rows + rng.sample(rows, 6)


def _generate_responses(
    rng: random.Random, observations: list[tuple], stations: list[tuple]
) -> list[tuple]:
    bodies = [("observations", row[-1].replace("-23T", "-25T")) for row in observations]
    bodies += [("stations", row[-1]) for row in stations]
    bodies += [
        ("observations", None),
        ("stations", None),
        ("Stations", "[]"),
        ("", "{}"),
    ]
    status_codes = [200] * 12 + [304, 399, 400, 503, None]
    return [
        (
            fetch_id,
            feed,
            make_ts(26, rng.randint(0, 50)),
            rng.choice(status_codes),
            body,
        )
        for fetch_id, (feed, body) in enumerate(bodies, start=-1)
    ]


def _generate_readings(rng: random.Random) -> list[tuple]:
    def generate_measures(station_id: int, hour: float) -> dict:
        wind_speed = round(rng.uniform(0, 9), 1)
        values = {
            "temperatura": round(
                4
                + station_id % 5
                - 6 * math.cos(hour * math.pi / 12)
                + rng.gauss(0, 1),
                1,
            ),
            "humidade": float(rng.randint(40, 101)),
            "pressao": round(rng.gauss(1010, 5), 1),
            "radiacao": float(rng.randint(-1, 900)),
            "prec_acumulada": (
                rng.choice([0.0, 0.1, 0.2, 2.5]) if hour % 50 < 9 else 0.0
            ),
            "intensidade_vento": wind_speed,
            "intensidade_vento_km": round(3.6 * wind_speed, 1),
            "id_direcc_vento": rng.choice([*range(-1, 11), -99, None]),
        }
        for name in CONTINUOUS_MEASURES:
            if rng.random() < 0.04:
                values[name] = rng.choice(
                    [None, -99.0, -99.1, math.nan, math.inf, -math.inf, -0.0, 45.0]
                )
        return values | (
            {"temperatura": 3.3, "humidade": None} if station_id == 7 else {}
        )

    rows = []
    for station_id in (*POSITIONS, UNLISTED_STATION):
        hour, end_hour = rng.randint(0, 12), 17 * 24 - rng.choice([0, 0, 2, 40])
        while (
            hour := hour
            + (rng.choice([2, 3, 4, 7, 8, 50]) if rng.random() < 0.012 else 1)
        ) < end_hour:
            event_time, values = make_ts(8, hour), generate_measures(station_id, hour)
            rows.append(make_reading(station_id, event_time, **values))
            for delay in rng.sample(
                [3600, 7200, 86_400, 86_400.000001, 300_000],
                rng.choice([0, 0, 0, 0, 1, 2]),
            ):
                redelivered_values = rng.choice(
                    [values, generate_measures(station_id, hour), {}]
                )
                rows.append(
                    make_reading(
                        station_id,
                        event_time,
                        make_ts(8, hour, delay),
                        **redelivered_values,
                    )
                )
    rows += [
        make_reading(
            BUSY_STATION,
            make_ts(21, 20, 61.5 * step + 0.25),
            **generate_measures(1, 20),
        )
        for step in range(3000)
    ]
    clock_error_times = {
        2: datetime.datetime(2000, 1, 1),
        5: datetime.datetime(1969, 12, 31, 23, 30),
        6: make_ts(28),
    }
    for station_id, event_time in clock_error_times.items():
        rows.append(
            make_reading(
                station_id,
                event_time,
                make_ts(15, 0, 0.5),
                **generate_measures(station_id, 0),
            )
        )
    rows += [
        make_reading(100, make_ts(24, hour), temperatura=1.0)
        for hour in (0, 3, 6 + 1e-9)
    ]
    rows += rng.sample(rows, 200)
    rng.shuffle(rows)
    return rows


def _generate_listings(rng: random.Random) -> list[tuple]:
    rows = []
    for station_id, position in (POSITIONS | {40: (-9.3, 38.7)}).items():
        for day in rng.sample(range(10, 24), 9):
            for _ in range(rng.choice([1, 1, 3])):
                name = rng.choice(_STATION_NAMES) if rng.random() < 0.4 else "Usual"
                coordinates = rng.choice(
                    [position] * 6
                    + [position[::-1], (0.0, 0.0), (None, 1.0), (5.0, 5.0)]
                )
                rows.append(
                    (
                        station_id,
                        name,
                        *coordinates,
                        make_date(day),
                        make_ts(rng.choice([day, day, 30])),
                    )
                )
        rows.append(
            (
                station_id,
                rng.choice(_STATION_NAMES),
                *position,
                make_date(24),
                make_ts(24),
            )
        )
    return rows + rng.sample(rows, 20)
