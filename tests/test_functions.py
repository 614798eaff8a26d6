"""Edge-case tests for the column expressions."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from obslake.functions import clock, geo, json_values, numbers, weather
from tests.rows import make_ts, make_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of `cases` to its value."""

    def assert_cases(function, data_type, cases):
        result_df = make_df(
            spark, f"value {data_type}", [[value] for value in cases]
        ).select(function(F.col("value")))
        assert (
            dict(zip(cases, (row[0] for row in result_df.collect()), strict=True))
            == cases
        )

    return assert_cases


def test_parse_iso_time_accepts_only_valid_times_without_offset(check):
    cases = {
        "2024-03-10T02:30": make_ts(10, 2.5),
        "2024-02-29T23:59:59": make_ts(1, 0, -1),
        None: None,
    }
    invalid = [
        "2023-02-29T00:00",
        "2024-03-01T24:00",
        "2024-03-01T01:00Z",
        "2024-03-01 01:00",
        "2024-3-1T1:00",
        "",
    ]
    check(clock.parse_iso_time, "string", cases | dict.fromkeys(invalid))


def test_parse_offset_time_converts_to_utc(check):
    cases = {
        "2024-03-02T00:30": make_ts(2, 0.5),
        "2024-03-02T00:30Z": make_ts(2, 0.5),
        "2024-03-02T00:30+01:00": make_ts(1, 23.5),
        "2024-03-02T00:30:10-00:30": make_ts(2, 1, 10),
        "2024-03-02T00:30+25:00": None,
        "2024-03-02T00:30ZZ": None,
    }
    check(clock.parse_offset_time, "string", cases)


def test_epoch_hours_ignore_session_time_zone_and_support_pre_1970_times(check):
    pre_epoch = datetime.datetime(1969, 12, 31, 23)
    cases = {
        make_ts(10, 2.99): make_ts(10, 2),
        make_ts(10, 3): make_ts(10, 3),
        pre_epoch.replace(minute=59): pre_epoch,
    }
    check(
        lambda ts: clock.epoch_hour_to_timestamp(clock.to_epoch_hour(ts)),
        "timestamp_ntz",
        cases,
    )
    check(
        lambda ts: clock.epoch_hour_to_date(clock.to_epoch_hour(ts)),
        "timestamp_ntz",
        {ts: ts.date() for ts in cases},
    )
    check(
        lambda text: clock.to_utc_wall_clock(text.cast("timestamp")),
        "string",
        {f"{ts}Z": ts for ts in cases},
    )


def test_seconds_between_floors_positive_and_negative_intervals(check):
    cases = {
        make_ts(1, 0, 0.999999): 0,
        make_ts(1, 0, 1): 1,
        make_ts(1, 0, -0.000001): -1,
        make_ts(11): 864_000,
    }
    check(
        lambda ts: clock.seconds_between(clock.timestamp(make_ts(1)), ts),
        "timestamp_ntz",
        cases,
    )


def test_document_must_be_single_strict_json_value_of_expected_type(check):
    # The malformed payloads are synthetic.
    malformed = [
        None,
        "",
        '{"a":1',
        '{"a":NaN}',
        '{"a":1,"a":1}',
        "{} x",
        "{},{}",
        "{}]",
        "{'a':1}",
        "﻿{}",
    ]
    cases = dict.fromkeys(malformed, "unreadable") | dict.fromkeys(
        ["[]", "null", '"{}"'], "wrong_shape"
    )
    check(
        lambda text: json_values.get_document_error(text, json_values.OBJECT),
        "string",
        cases | {"\n {} ": None},
    )


def test_numbers_may_be_quoted_but_must_use_json_syntax(check):
    def parse_number(text):
        return numbers.non_finite_to_null(
            json_values.get_json_number(F.parse_json(text), "$")
        )

    invalid = [
        "true",
        "null",
        "[1]",
        '" 1"',
        '"+1"',
        '"1d"',
        '"0x1p0"',
        '"NaN"',
        "1e999",
        '""',
    ]
    check(
        parse_number,
        "string",
        {"12.30": 12.3, '"-1e2"': -100.0, "1" + "0" * 40: 1e40}
        | dict.fromkeys(invalid),
    )


def test_json_type_identifies_every_type(check):
    cases = {
        '"1"': "string",
        "false": "boolean",
        "null": "null",
        "{}": "object",
        '[1, "a"]': "array",
        None: None,
    }
    number_literals = ["1", "1.5", "1e3", "9" * 20, "9" * 50]
    check(
        lambda text: json_values.json_type(F.parse_json(text)),
        "string",
        cases | dict.fromkeys(number_literals, "number"),
    )


def test_get_json_text_reads_only_scalars(check):
    cases = {
        '" a "': " a ",
        '"{}"': "{}",
        "12": "12",
        "true": "true",
        "null": None,
        "{}": None,
        "[1]": None,
    }
    check(
        lambda text: json_values.get_json_text(F.parse_json(text), "$"), "string", cases
    )


def test_whole_int_rejects_fractions_and_overflow(check):
    check(
        numbers.whole_int,
        "double",
        {3.0: 3, 3.5: None, -(2.0**31): -(2**31), 2.0**31: None, math.inf: None},
    )


def test_only_exact_sentinel_and_non_finite_values_count_as_missing(check):
    check(
        weather.measured,
        "double",
        {-99.0: None, -99.1: -99.1, -990.0: -990.0, math.nan: None, -math.inf: None},
    )


def test_wind_codes_one_and_nine_are_both_north(check):
    labels = [None, None, "N", "NE", "E", "SE", "S", "SW", "W", "NW", "N", None]
    check(
        weather.compass_point, "int", dict(enumerate(labels, start=-1)) | {None: None}
    )


def test_null_precipitation_counts_as_dry(check):
    check(weather.is_wet, "double", {0.0: False, 0.1: True, -1.0: False, None: False})


def test_great_circle_distance_wraps_across_antimeridian(check):
    def degrees_from_antimeridian(longitude):
        km = geo.great_circle_km(
            geo.make_point(longitude, F.lit(0.0)),
            geo.make_point(F.lit(180.0), F.lit(0.0)),
        )
        return F.round(F.degrees(km / geo.EARTH_RADIUS_KM), 6)

    check(
        degrees_from_antimeridian,
        "double",
        {179.0: 1.0, -179.0: 1.0, -180.0: 0.0, 0.0: 180.0},
    )
