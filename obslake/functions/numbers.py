"""Helpers for cleaning invalid numeric values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def non_finite_to_null(value: Column) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value.cast("double")) < math.inf, value)


def whole_int(value: Column) -> Column:
    """Cast to int, returning null if the value has a fractional part or overflows."""
    return F.when(value == F.rint(value), value.try_cast("int"))


def sentinel_to_null(value: Column, sentinel: float) -> Column:
    """Replace values exactly equal to `sentinel` with null."""
    return F.when(value != sentinel, value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the range [`low`, `high`], preserving nulls."""
    return (
        F.when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )
