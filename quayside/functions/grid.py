"""Square-grid cell ids on longitude/latitude.

A cell at a resolution is a square of ``STEP_MICRODEG[res]`` micro-degrees.
Its id is ``row * COLUMNS[res] + col`` with ``row = floor((lat + 90) / step)``
and ``col = floor((lon + 180) / step)``. Resolution 11 (0.0005 degrees) is the
grid of the ``h3_cell`` column of position reports; resolution 10 (0.001
degrees) indexes named port locations. Ids come from coordinates rounded to
micro-degrees, so they are exact integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell side in micro-degrees per resolution.
STEP_MICRODEG = {11: 500, 10: 1000}
# Cells per row of the grid (360 degrees / cell side).
COLUMNS = {res: 360_000_000 // step for res, step in STEP_MICRODEG.items()}


def step_degrees(resolution: int) -> float:
    return STEP_MICRODEG[resolution] / 1e6


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micro_degrees(deg) -> Column:
    """Degrees rounded to integer micro-degrees."""
    return F.round(_col(deg) * F.lit(1e6)).cast("long")


def cell_number(lon, lat, resolution: int = 11) -> Column:
    """The cell id of any coordinates, also of those at the grid's upper edges."""
    step = F.lit(STEP_MICRODEG[resolution])
    row = F.floor((micro_degrees(lat) + F.lit(90_000_000)) / step).cast("long")
    return row * F.lit(COLUMNS[resolution]) + F.floor((micro_degrees(lon) + F.lit(180_000_000)) / step).cast("long")


def cell_of(lon, lat, resolution: int = 11) -> Column:
    """Cell id of a position, null when a coordinate is null or outside
    latitude [-90, 90) and longitude [-180, 180)."""
    lon_u = micro_degrees(lon) + F.lit(180_000_000)
    lat_u = micro_degrees(lat) + F.lit(90_000_000)
    valid = (lon_u >= 0) & (lon_u < 360_000_000) & (lat_u >= 0) & (lat_u < 180_000_000)
    return F.when(valid, cell_number(lon, lat, resolution))


def row_centre_lat(row, resolution: int = 11) -> Column:
    return (_col(row) + F.lit(0.5)) * F.lit(step_degrees(resolution)) - F.lit(90.0)


def col_centre_lon(col, resolution: int = 11) -> Column:
    return (_col(col) + F.lit(0.5)) * F.lit(step_degrees(resolution)) - F.lit(180.0)


def cell_hex_to_long(c) -> Column:
    """Hexadecimal cell id text to its integer value."""
    return F.conv(_col(c), 16, 10).cast("decimal(20,0)").cast("long")
