"""Separates the tracks of ships that send the same vessel id.

Two reports belong together if a ship can have sent both: they are close in time
and place, directly or through others in between. Comparing all such pairs would
take the square of a busy id's reports.

An id's reports are first cut into stretches wherever it is silent for too long. A
stretch in which each report can follow from the one before is one track, as
nearly all are. Only the reports of the other stretches are put into cells of time
and space so small that all of a cell belong together. What remains is to find
which cells are linked, and most of that shows from a few figures per cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions import time as tm
from quayside.functions.geodesic import earth_position, geodesic_distance
from quayside.operators.components import connected_components
from quayside.operators.sequences import chunk_of
from quayside.operators.sizing import broadcast_if_small, materialize
from quayside.session import scratch_dir
from quayside.sources.tables import Tables

LINK_US = 2 * tm.HOUR_US
LINK_M = 50_000.0
#: Cells per linking distance: a cube's diagonal must stay below that distance.
CUBES_PER_LINK = 1.8
#: Parts per side and per time of a cell, for a closer look.
PARTS = 8
#: Straight lines are shorter than the way over ground, here by less than this.
CURVE_M = 10.0


def _box(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: the range of each axis and of time, and the first and last report."""
    report = F.struct("us", "LATITUDE", "LONGITUDE")
    ranges = [f(c).alias(f"{c}_{name}") for c in ("us", "x", "y", "z") for name, f in (("lo", F.min), ("hi", F.max))]
    return df.groupBy(*keys).agg(F.struct(*ranges, F.min(report).alias("first"), F.max(report).alias("last")).alias("box"))


def _linked(a: Column, b: Column, link_us: int, link_m: float) -> Column:
    """Whether two reports are close enough."""
    apart = geodesic_distance(a["LATITUDE"], a["LONGITUDE"], b["LATITUDE"], b["LONGITUDE"])
    return (F.abs(a["us"] - b["us"]) <= F.lit(link_us)) & (apart <= F.lit(link_m))


def _judge(a: Column, b: Column, link_us: int, link_m: float) -> Column:
    """True if some reports of two boxes are surely linked, false if surely none
    are, null if only a closer look can tell."""
    gap = lambda c: F.greatest(a[f"{c}_lo"] - b[f"{c}_hi"], b[f"{c}_lo"] - a[f"{c}_hi"], F.lit(0))
    span = lambda c: F.greatest(a[f"{c}_hi"] - b[f"{c}_lo"], b[f"{c}_hi"] - a[f"{c}_lo"])
    length = lambda f: F.sqrt(sum((f(c) * f(c) for c in ("y", "z")), f("x") * f("x")))
    none = (gap("us") > F.lit(link_us)) | (length(gap) > F.lit(link_m))
    every = (span("us") <= F.lit(link_us)) & (length(span) <= F.lit(link_m - CURVE_M))
    seen = _linked(a["last"], b["first"], link_us, link_m) | _linked(a["first"], b["last"], link_us, link_m)
    return F.when(none, False).when(every | seen, True)


def _near_cells(cells: DataFrame) -> DataFrame:
    """``(a, b, box_a, box_b)``: pairs of an id's cells that lie within two cells
    of each other on every axis, and in the same or successive bins of time."""
    wide = 4
    home = cells.select(
        F.col("cell").alias("a"), F.col("box").alias("box_a"), F.col("cell.MMSI").alias("id"), F.col("cell.bin").alias("bin"),
        *[F.floor(F.col(f"cell.c{c}") / wide).alias(c) for c in "xyz"],
    )
    seen = cells.select(
        F.col("cell").alias("b"), F.col("box").alias("box_b"), F.col("cell.MMSI").alias("id"),
        F.explode(F.array(F.col("cell.bin"), F.col("cell.bin") - 1)).alias("bin"),
    )
    for c in "xyz":
        at = F.col(f"b.c{c}")
        seen = seen.select("*", F.explode(F.sequence(F.floor((at - 2) / wide), F.floor((at + 2) / wide))).alias(c))
    near = (F.col("a.bin") < F.col("b.bin")) | (F.col("a") < F.col("b"))
    for c in "xyz":
        near = near & (F.abs(F.col(f"a.c{c}") - F.col(f"b.c{c}")) <= 2)
    return home.join(seen, ["id", "bin", *"xyz"]).where(near).select("a", "b", "box_a", "box_b")


def with_stretch(reports: DataFrame, link_us: int = LINK_US, link_m: float = LINK_M) -> DataFrame:
    """Every report with a valid position, exact repeats once, with ``start``, the
    first report of its stretch, and ``mixed``: whether some report of the stretch
    is too far from the one before. Stretches are more than ``link_us`` apart.

    Reports are ordered within a vessel's days; what crosses midnight is found from
    the first and last report of each day's parts.
    """
    valid = reports.where(F.col("LATITUDE").between(-90, 90) & F.col("LONGITUDE").between(-180, 180))
    # A struct is never null, so no filter on its parts makes one side of the join below differ: reports are shuffled once.
    day = F.struct("MMSI", chunk_of("TIMESTAMPUTC", tm.DAY_US).alias("day"))
    days = valid.withColumn("_day", day).repartition("_day").dropDuplicates()
    days = days.withColumn("_at", F.struct(tm.epoch_micros("TIMESTAMPUTC").alias("us"), "LATITUDE", "LONGITUDE"))
    silent = lambda a, b: F.coalesce(b["us"] - a["us"] > F.lit(link_us), F.lit(False))
    apart = lambda a, b: F.coalesce(~silent(a, b) & ~_linked(a, b, link_us, link_m), F.lit(False))
    in_day = Window.partitionBy("_day").orderBy("_at")
    days = days.withColumn("_before", F.lag("_at").over(in_day))
    days = days.withColumn("_part", F.sum(silent(F.col("_before"), F.col("_at")).cast("int")).over(in_day.rowsBetween(Window.unboundedPreceding, 0)))

    parts = days.groupBy("_day", "_part").agg(
        F.min("_at").alias("first"), F.max("_at").alias("last"), F.bool_or(apart(F.col("_before"), F.col("_at"))).alias("mixed")
    )
    in_order = Window.partitionBy("MMSI").orderBy("first")
    parts = parts.where("first.us is not null").withColumn("MMSI", F.col("_day.MMSI")).withColumn("_before", F.lag("last").over(in_order))
    begins = F.col("_before").isNull() | silent(F.col("_before"), F.col("first"))
    parts = parts.withColumn("mixed", F.col("mixed") | apart(F.col("_before"), F.col("first")))
    parts = parts.withColumn("start", F.last(F.when(begins, F.col("first")), ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    parts = parts.withColumn("mixed", F.bool_or("mixed").over(Window.partitionBy("MMSI", "start")))
    by_day = parts.groupBy("_day").agg(F.sort_array(F.collect_list(F.struct("_part", "start", "mixed"))).alias("_parts"))
    own = F.get("_parts", F.col("_part").cast("int"))
    # Reports without an id or a time are in no known order and are looked at like mixed ones.
    mixed = F.col("MMSI").isNull() | F.coalesce(own["mixed"], F.lit(True))
    return days.join(by_day, "_day", "left").select(*reports.columns, own["start"].alias("start"), mixed.alias("mixed"))


def with_track_group(reports: DataFrame, link_us: int = LINK_US, link_m: float = LINK_M) -> DataFrame:
    """Every report with a valid position, exact repeats once, with ``group``:
    equal for reports of an id that are linked directly or through others.

    Of mixed stretches, cells that surely hold linked reports are joined first.
    Only pairs of cells that this leaves apart are looked at closer, first by parts
    of cells, then report by report where parts lie right at the limit.
    """
    cube = link_m / CUBES_PER_LINK
    path = scratch_dir(reports.sparkSession, "stretches")
    with_stretch(reports, link_us, link_m).write.parquet(path)
    placed = reports.sparkSession.read.parquet(path)

    def cell(us: Column, p: Column) -> Column:
        return F.struct(
            F.col("MMSI"), F.floor(us / F.lit(link_us)).cast("long").alias("bin"),
            *[F.floor(p[c] / F.lit(cube)).cast("long").alias(f"c{c}") for c in "xyz"],
        )

    mixed = placed.where("mixed").drop("start", "mixed")
    points = mixed.select("MMSI", "LATITUDE", "LONGITUDE", tm.epoch_micros("TIMESTAMPUTC").alias("us"), earth_position("LATITUDE", "LONGITUDE").alias("p"))
    points = points.withColumn("cell", cell(F.col("us"), F.col("p"))).select("cell", "us", "LATITUDE", "LONGITUDE", "p.*")
    cells = materialize(_box(points, ["cell"]))
    judged = materialize(_near_cells(cells).select("a", "b", _judge(F.col("box_a"), F.col("box_b"), link_us, link_m).alias("linked")))
    alone = cells.select(F.col("cell").alias("a"), F.col("cell").alias("b"))
    groups = materialize(connected_components(judged.where("linked").select("a", "b").union(alone)))

    def group_of(name: str) -> DataFrame:
        return groups.select(F.col("node").alias(name), F.col("component").alias(f"group_{name}"))

    open_pairs = materialize(judged.where("linked is null").join(group_of("a"), "a").join(group_of("b"), "b").where("group_a <> group_b"))
    if not open_pairs.isEmpty():
        groups = _join_groups(groups, _closer_look(points, open_pairs, cube, link_us, link_m))
    group = groups.select(F.col("node").alias("_cell"), F.col("component").alias("group"))
    own = cell(tm.epoch_micros("TIMESTAMPUTC"), earth_position("LATITUDE", "LONGITUDE"))
    first = cell(F.col("start.us"), earth_position("start.LATITUDE", "start.LONGITUDE"))
    # No cell reaches into two stretches, so that of its first report names a stretch.
    whole = placed.where("not mixed").withColumn("group", first).drop("start", "mixed")
    return whole.unionByName(mixed.withColumn("_cell", own).join(group, "_cell").drop("_cell"))


def _closer_look(points: DataFrame, pairs: DataFrame, cube: float, link_us: int, link_m: float) -> DataFrame:
    """The groups ``(a, b)`` of ``pairs (a, b, group_a, group_b)`` of cells that
    hold linked reports after all."""
    asked = pairs.select(F.col("a").alias("cell")).union(pairs.select(F.col("b").alias("cell"))).distinct()
    part = F.struct(
        F.floor(F.col("us") / F.lit(link_us / PARTS)).alias("t"), *[F.floor(F.col(c) / F.lit(cube / PARTS)).alias(c) for c in "xyz"]
    )
    points = materialize(points.join(asked, "cell", "left_semi").withColumn("part", part))

    def side(df: DataFrame, name: str, keys: list[str], value: Column) -> DataFrame:
        return df.select(*[F.col(k).alias(name if k == "cell" else f"{k}_{name}") for k in keys], value.alias(f"value_{name}"))

    boxes, keys = _box(points, ["cell", "part"]), ["cell", "part"]
    closer = pairs.join(side(boxes, "a", keys, F.col("box")), "a").join(side(boxes, "b", keys, F.col("box")), "b")
    closer = materialize(closer.withColumn("linked", _judge(F.col("value_a"), F.col("value_b"), link_us, link_m)).drop("value_a", "value_b"))
    found = closer.where("linked").select("group_a", "group_b")
    report = F.struct("us", "LATITUDE", "LONGITUDE")
    single = (
        closer.where("linked is null").drop("linked")
        .join(side(points, "a", keys, report), ["a", "part_a"])
        .join(side(points, "b", keys, report), ["b", "part_b"])
        .where(_linked(F.col("value_a"), F.col("value_b"), link_us, link_m))
    )
    return found.union(single.select("group_a", "group_b")).distinct().toDF("a", "b")


def _join_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups (node, component)`` after joining the components in ``links (a, b)``."""
    joined = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("_joined"))
    return materialize(groups.join(joined, "component", "left").select("node", F.coalesce("_joined", "component").alias("component")))


def tracks(grouped: DataFrame) -> DataFrame:
    """One row per ``group`` of :func:`with_track_group`: ``MMSI, group, track,
    track_start, track_end, reports, at_once``. Tracks are numbered by their
    first report; ``at_once`` counts the id's tracks, itself included, that
    share a moment with this one. It is the number of tracks begun by its end
    less those over before its start, so no two tracks are compared."""
    rows = grouped.groupBy("MMSI", "group").agg(
        F.min(F.struct("TIMESTAMPUTC", "LONGITUDE", "LATITUDE")).alias("first"), F.max("TIMESTAMPUTC").alias("track_end"), F.count("*").alias("reports")
    )
    number = F.row_number().over(Window.partitionBy("MMSI").orderBy("first", "group")).cast("long")
    rows = materialize(rows.select("MMSI", "group", number.alias("track"), F.col("first.TIMESTAMPUTC").alias("track_start"), "track_end", "reports"))
    moment = lambda c, ends: F.struct(F.col(c).alias("at"), F.lit(ends).alias("ends"))
    moments = rows.select("MMSI", "track", F.explode(F.array(moment("track_start", 0), moment("track_end", 1))).alias("m"))
    so_far = Window.partitionBy("MMSI").orderBy("m", "track").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ended, begun = F.sum("m.ends").over(so_far), F.sum(1 - F.col("m.ends")).over(so_far)
    counted = moments.select("MMSI", "track", F.when(F.col("m.ends") == 1, begun).otherwise(-ended).alias("n"))
    return rows.join(counted.groupBy("MMSI", "track").agg(F.sum("n").alias("at_once")), ["MMSI", "track"])


# Jobs over a folder of tables -------------------------------------------------


def separate_mixed_vessel_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tracks of every vessel id; all reports are written with their track's number."""
    grouped = with_track_group(Tables(spark, tables_dir).ais_reports)
    found = materialize(tracks(grouped))
    numbers, _ = broadcast_if_small(found.select("MMSI", "group", "track"))
    grouped.join(numbers, ["MMSI", "group"]).drop("group").write.parquet(f"{scratch_dir(spark, 'tracks')}/reports")
    return found.select("MMSI", "track", "track_start", "track_end", "reports", "at_once")
