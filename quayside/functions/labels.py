"""Ship-type categories and other code lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ship-and-cargo type code ranges and their category names; every other code
# (and null) is "Other".
SHIP_TYPE_RANGES = [
    (20, 29, "Wing in ground (WIG)"),
    (30, 30, "Fishing"),
    (31, 32, "Towing"),
    (40, 49, "High speed craft"),
    (52, 52, "Tug"),
    (60, 69, "Passenger"),
    (70, 79, "Cargo"),
    (80, 89, "Tanker"),
]
OTHER = "Other"

# Navigation status codes of the behaviour flags.
NAV_MOORED = 5
NAV_ANCHORED = 1

# Ship types that mark a towing vessel.
TOWING_TYPES = [52, 53]


def ship_type_label(code) -> Column:
    """Category name of a ship-type code."""
    code = F.col(code) if isinstance(code, str) else code
    expr = None
    for lo, hi, name in SHIP_TYPE_RANGES:
        cond = code.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(OTHER))
