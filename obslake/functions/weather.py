"""Weather station measures and feed conventions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from obslake.functions.numbers import non_finite_to_null, sentinel_to_null

# Maps each measure column to its feed field. The order determines tie-breaking between versions.
MEASURE_FIELDS = {
    "intensidade_vento_km": "intensidadeVentoKM",
    "temperatura": "temperatura",
    "radiacao": "radiacao",
    "id_direcc_vento": "idDireccVento",
    "prec_acumulada": "precAcumulada",
    "intensidade_vento": "intensidadeVento",
    "humidade": "humidade",
    "pressao": "pressao",
}
MEASURES = tuple(MEASURE_FIELDS)
WIND_CODE = "id_direcc_vento"
CONTINUOUS_MEASURES = tuple(name for name in MEASURES if name != WIND_CODE)
KMH_PER_MS = 3.6

# Sentinel value the feed uses for missing measurements.
MISSING_SENTINEL = -99

# Maps wind direction codes to compass points. Code 0 means calm and has no direction.
COMPASS_POINTS = {
    1: "N",
    2: "NE",
    3: "E",
    4: "SE",
    5: "S",
    6: "SW",
    7: "W",
    8: "NW",
    9: "N",
}

# Minimum and maximum values that a working sensor can report.
PLAUSIBLE_RANGES = {
    "temperatura": (-60, 60),
    "humidade": (0, 100),
    "pressao": (850, 1100),
    "intensidade_vento": (0, 75),
    "id_direcc_vento": (0, 9),
    "prec_acumulada": (0, math.inf),
    "radiacao": (0, math.inf),
}


def measured(value: Column) -> Column:
    """Replace the missing-value sentinel, NaN and infinities with null."""
    return non_finite_to_null(sentinel_to_null(value, MISSING_SENTINEL))


def implausible_to_null(measure: str) -> Column:
    """Replace values outside the measure's plausible range with null."""
    return F.when(F.col(measure).between(*PLAUSIBLE_RANGES[measure]), F.col(measure))


def compass_point(code: Column) -> Column:
    """Map a wind direction code to its compass point, or null for calm and unknown codes."""
    compass_map = F.create_map(
        *(F.lit(item) for pair in COMPASS_POINTS.items() for item in pair)
    )
    return F.try_element_at(compass_map, code)


def wind_bearing(code: Column) -> Column:
    """Convert a wind direction code to degrees clockwise from north, or null for calm and unknown codes."""
    return F.when(code.isin(*COMPASS_POINTS), F.pmod(code - 1, F.lit(8)) * 45)


def is_wet(amount: Column) -> Column:
    """Check whether any rain fell. A null amount is treated as dry."""
    return F.coalesce(amount > 0, F.lit(False))
