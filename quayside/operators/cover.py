"""Cover polygons with grid cells whose centre lies inside them.

Scanline plan instead of a per-cell ray cast: each polygon edge is exploded
onto the cell rows whose centre latitude it straddles, the crossing longitude
is computed per (edge, row), crossings are sorted per (polygon, row), and each
even-odd interval ``[x0, x1)`` becomes a range of cell columns. Work is
proportional to the perimeter plus the cover size, and the only shuffle is by
(polygon, row), so a large polygon spreads over many tasks.

Cells of a row have consecutive ids, so a cover is kept as spans of ids, which
grow with the perimeter of the polygons, not with their area. Cells are looked
up in them without listing the cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import geometry as geo
from quayside.functions import grid

#: Consecutive cells that a lookup joins on; about the width of a port.
CELLS_PER_BLOCK = 128


def cover_spans(
    polygons: DataFrame,
    resolution: int = 11,
    id_col: str = "id",
    geometry_col: str = "geometry",
    out_id: str = "port_id",
) -> DataFrame:
    """``(out_id, first_cell, last_cell)`` per run of neighbouring cells in a
    grid row whose centres are inside the polygon by the even-odd rule over all
    rings of all parts (holes excluded, open rings closed). A polygon holding
    no centre gives no rows."""
    step = grid.step_degrees(resolution)
    cols = grid.COLUMNS[resolution]
    edges = polygons.select(
        F.col(id_col).alias("_pid"), F.explode(geo.polygon_edges(F.col(geometry_col))).alias("e")
    ).select("_pid", "e.*")
    edges = edges.where(F.col("y1") != F.col("y2"))
    ymin = F.least("y1", "y2")
    ymax = F.greatest("y1", "y2")
    r_lo = F.floor((ymin + 90.0) / step - 0.5).cast("long")
    r_hi = F.ceil((ymax + 90.0) / step - 0.5).cast("long")
    rows = edges.select("_pid", "x1", "y1", "x2", "y2", F.explode(F.sequence(r_lo, r_hi)).alias("_row"))
    yc = grid.row_centre_lat(F.col("_row"), resolution)
    crossing = rows.where((F.col("y1") > yc) != (F.col("y2") > yc)).select(
        "_pid",
        "_row",
        (F.col("x1") + (yc - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))).alias("_x"),
    )
    per_row = crossing.groupBy("_pid", "_row").agg(F.sort_array(F.collect_list("_x")).alias("_xs"))
    per_row = per_row.where(F.size("_xs") >= 2)
    spans = per_row.select(
        "_pid",
        "_row",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.floor(F.size("_xs") / 2).cast("int") - 1),
                lambda k: F.struct(F.get("_xs", 2 * k).alias("xa"), F.get("_xs", 2 * k + 1).alias("xb")),
            )
        ).alias("s"),
    )
    c_lo = F.greatest(F.ceil((F.col("s.xa") + 180.0) / step - 0.5).cast("long"), F.lit(0))
    c_hi = F.least(F.ceil((F.col("s.xb") + 180.0) / step - 0.5).cast("long") - 1, F.lit(cols - 1))
    spans = spans.select("_pid", "_row", c_lo.alias("c_lo"), c_hi.alias("c_hi"))
    row_start = F.col("_row") * F.lit(cols)
    return spans.where(F.col("c_hi") >= F.col("c_lo")).select(
        F.col("_pid").alias(out_id), (row_start + F.col("c_lo")).alias("first_cell"), (row_start + F.col("c_hi")).alias("last_cell")
    )


def span_cells(spans: DataFrame, out_id: str = "port_id", out_cell: str = "h3_cell") -> DataFrame:
    """One row ``(out_id, out_cell)`` per cell of ``spans``."""
    return spans.select(out_id, F.explode(F.sequence("first_cell", "last_cell")).alias(out_cell))


def visited_cells(spans: DataFrame, rows: DataFrame, out_id: str = "port_id", cell_col: str = "h3_cell") -> DataFrame:
    """The rows of :func:`span_cells` whose cell occurs in ``rows``."""
    block = lambda c: F.floor(F.col(c) / F.lit(CELLS_PER_BLOCK))
    seen = rows.select(cell_col).where(F.col(cell_col).isNotNull()).distinct().withColumn("_block", block(cell_col))
    dealt = spans.select("*", F.explode(F.sequence(block("first_cell"), block("last_cell"))).alias("_block"))
    # Sizes are estimated from the polygon table, far below that of its spans.
    return seen.join(dealt.hint("merge"), "_block").where(F.col(cell_col).between(F.col("first_cell"), F.col("last_cell"))).select(out_id, cell_col)


def cover_polygons(
    polygons: DataFrame,
    resolution: int = 11,
    id_col: str = "id",
    geometry_col: str = "geometry",
    out_id: str = "port_id",
    out_cell: str = "h3_cell",
) -> DataFrame:
    """One row ``(out_id, out_cell)`` per cell of a polygon's :func:`cover_spans`."""
    return span_cells(cover_spans(polygons, resolution, id_col, geometry_col, out_id), out_id, out_cell)
