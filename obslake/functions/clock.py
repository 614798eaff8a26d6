"""Time arithmetic on UTC wall-clock timestamps (`timestamp_ntz`).

Spark's `date_trunc`, `date_format` and `unix_timestamp` convert these values using the session time
zone, which shifts hours around DST transitions. These helpers are independent of the session time zone.
"""

from __future__ import annotations

import datetime
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime.datetime(1970, 1, 1)
_ISO_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?\z"
_UTC_OFFSET_PATTERN = r"(Z|[+-](0\d|1[0-8]):[0-5]\d)\z"


def timestamp(value: datetime.date) -> Column:
    """Convert a date or naive datetime to a `timestamp_ntz` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_iso_time(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm[:ss]`, returning null for UTC offsets, other formats and invalid times."""
    return F.when(text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_offset_time(text: Column) -> Column:
    """Parse like `parse_iso_time`, but accept a trailing `Z` or an offset such as `+01:00` and convert to UTC."""
    offset = F.regexp_extract(text, _UTC_OFFSET_PATTERN, 1).try_cast(
        "interval hour to minute"
    )
    return parse_iso_time(F.regexp_replace(text, _UTC_OFFSET_PATTERN, "")) - F.coalesce(
        offset, make_hour_interval(0)
    )


def format_iso_time(ts: Column) -> Column:
    """Format a timestamp as `yyyy-MM-ddTHH:mm:ss`, with fractional seconds only if nonzero."""
    return F.translate(ts.cast("string"), " ", "T")


def format_hour(ts: Column) -> Column:
    """Format the hour of day as a zero-padded string, `00` to `23`."""
    return F.lpad(F.hour(ts).cast("string"), 2, "0")


def to_epoch_hour(ts: Column) -> Column:
    """Convert `ts` to whole hours since the Unix epoch, so consecutive hours differ by one."""
    return F.unix_date(ts.cast("date")).cast("bigint") * 24 + F.hour(ts)


def hour_of_day(epoch_hour: Column) -> Column:
    """Return the hour of day, 0 to 23, of an epoch hour."""
    return F.pmod(epoch_hour, F.lit(24)).cast("int")


def epoch_hour_to_date(epoch_hour: Column) -> Column:
    """Return the date of an epoch hour."""
    return F.date_from_unix_date(F.floor(epoch_hour / 24).cast("int"))


def epoch_hour_to_timestamp(epoch_hour: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return timestamp(EPOCH) + F.make_dt_interval(F.lit(0), epoch_hour.cast("int"))


def make_hour_interval(hours: int) -> Column:
    """Build an interval of the given number of hours."""
    return F.make_dt_interval(F.lit(0), F.lit(hours))


def is_on_dates(ts: Column, dates: Collection[datetime.date]) -> Column:
    """Check whether `ts` falls on one of `dates`. Adds a range predicate, since only that is pushed down to Parquet."""
    if not dates:
        return F.lit(False)
    end = datetime.datetime.combine(max(dates), datetime.time.max)
    return ts.between(timestamp(min(dates)), timestamp(end)) & ts.cast("date").isin(
        list(dates)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, rounded towards negative infinity."""
    return F.floor((end - start).cast("decimal(19,6)")).cast("bigint")


def to_utc_wall_clock(instant: Column) -> Column:
    """Convert a time-zone-aware timestamp to a `timestamp_ntz` in UTC."""
    return timestamp(EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(
        instant
    )
