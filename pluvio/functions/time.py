"""Decoding of CF-style numeric time axes ("<unit> since <reference>")."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of one step of each accepted time unit, in microseconds.
UNIT_MICROS = {
    "days": 86_400_000_000,
    "day": 86_400_000_000,
    "hours": 3_600_000_000,
    "hour": 3_600_000_000,
    "minutes": 60_000_000,
    "minute": 60_000_000,
    "seconds": 1_000_000,
    "second": 1_000_000,
}

# Calendar names that all denote the proleptic Gregorian calendar Spark uses.
GREGORIAN_CALENDARS = ("standard", "gregorian", "proleptic_gregorian")

_UNIT_PATTERN = r"^\s*([A-Za-z]+)\s+since\s"
_REFERENCE_PATTERN = r"since\s+(.+?)\s*$"


def time_unit(units: Column) -> Column:
    """Lower-cased unit word of a ``"<unit> since <date>"`` string."""
    return F.lower(F.regexp_extract(units, _UNIT_PATTERN, 1))


def unit_micros(units: Column) -> Column:
    """Microseconds per step for a units string; NULL for an unknown unit."""
    unit = time_unit(units)
    expr = None
    for name, micros in UNIT_MICROS.items():
        cond = unit == F.lit(name)
        expr = F.when(cond, F.lit(micros)) if expr is None else expr.when(cond, F.lit(micros))
    return expr.otherwise(F.lit(None).cast("long"))


def reference_time(units: Column) -> Column:
    """Zone-less reference date-time written after ``since``."""
    return F.to_timestamp_ntz(F.regexp_extract(units, _REFERENCE_PATTERN, 1))


def decode_time(t: Column, micros: Column, reference: Column) -> Column:
    """``reference + t * unit`` as a zone-less timestamp, exact to the microsecond."""
    steps = F.round(t * micros.cast("double")).cast("long")
    return F.timestamp_add("MICROSECOND", steps, reference)


def is_gregorian(calendar: Column) -> Column:
    return F.lower(F.trim(calendar)).isin(*GREGORIAN_CALENDARS)
