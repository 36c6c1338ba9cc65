"""Per-vessel sliding-window summaries.

A window ``[s, s + period)`` (s a multiple of ``every`` since 1970-01-01) is
the union of ``period / every`` consecutive panes of length ``every``.

What panes can add up is reduced to one row per (vessel, pane) first. Panes are
dealt into blocks as long as a window, so a pane touches two blocks at most:
its row is copied at most twice, shuffled by vessel and block, and meets its
windows there.

Quartiles and distinct counts need the reports themselves. These are dealt into
blocks twice as long and shuffled once, half of them in two copies; a block's
windows are then summarised one after the other from its reports, so no report
is copied per window. A row holds a vessel's reports of three window lengths at
most, however long its history is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions import time as tm
from quayside.functions.labels import NAV_ANCHORED, NAV_MOORED

PANE = 30 * tm.MINUTE_US
PERIOD = 6 * tm.HOUR_US


def nearest_rank(n: Column, q: float) -> Column:
    """Zero-based rank of the ``q`` quantile among ``n`` sorted values:
    ``floor((n - 1) * q + 0.5)``."""
    return F.floor((n - F.lit(1)) * F.lit(q) + F.lit(0.5))


def drift_angle(cog: Column, heading: Column, circular: bool = False) -> Column:
    """Drift between course and heading. Linear: ``|abs(COG) - abs(HDG)|``
    (359 against 1 is 358). Circular: the shorter way round, null when a
    value is the not-available code (COG 360, heading 511)."""
    if not circular:
        return F.abs(F.abs(cog) - F.abs(heading))
    d = F.abs(F.pmod(cog, F.lit(360.0)) - F.pmod(heading, F.lit(360.0)))
    return F.when((heading == 511) | (cog == 360), F.lit(None).cast("double")).otherwise(
        F.least(d, F.lit(360.0) - d)
    )


def nan_to_null(c: str) -> Column:
    return F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)


def _with_pane(reports: DataFrame, every_us: int) -> DataFrame:
    return reports.withColumn("_pane", tm.floor_micros(tm.epoch_micros("TIMESTAMPUTC"), every_us))


def _to_windows(panes: DataFrame, scope_cols: list[str], period_us: int, every_us: int) -> DataFrame:
    """Each row once per window containing its ``_pane``, with ``_win`` the
    window's start and ``_block`` its block. The result is partitioned by
    vessel and block, so grouping by these and more columns moves no rows."""
    first = F.col("_pane") - F.lit(period_us - every_us)
    blocks = F.sequence(tm.floor_micros(first, period_us), tm.floor_micros("_pane", period_us), F.lit(period_us).cast("long"))
    dealt = panes.select("*", F.explode(blocks).alias("_block")).repartition("MMSI", *scope_cols, "_block")
    last = F.least(F.col("_pane"), F.col("_block") + F.lit(period_us - every_us))
    starts = F.sequence(F.greatest(first, "_block"), last, F.lit(every_us).cast("long"))
    return dealt.select("*", F.explode(starts).alias("_win")).drop("_pane")


#: Columns whose distinct values are counted, null counted as one of them.
COUNTED = {"number_of_h3_cells": "h3_cell", "draught_count": "MAXDRAUGHT", "destination_count": "DESTINATION"}


def window_activity(
    reports: DataFrame, period_us: int = PERIOD, every_us: int = PANE, scope_cols: list[str] | None = None
) -> DataFrame:
    """Per vessel and sliding window (``_win``, its start in microseconds)
    holding at least one report: what a pane can add up, such as reports,
    maximum speed and status flags. The distinct counts are 1 or 2, the latter
    for two or more, which smallest and largest value tell."""
    if period_us % every_us:
        raise ValueError("period must be a whole number of steps")
    keys = ["MMSI", *(scope_cols or [])]
    status = lambda code: F.bool_or(F.coalesce(F.col("NAVSTATUSCODE") == code, F.lit(False)))
    parts = {
        "number_of_messages": (F.count("*"), F.sum),
        "max_sog": (F.max(nan_to_null("SOG")), F.max),
        "first": (F.min(F.struct("TIMESTAMPUTC", "LONGITUDE", "LATITUDE", "h3_cell", "SHIPANDCARGOTYPECODE")), F.min),
        "last_timestamp": (F.max("TIMESTAMPUTC"), F.max),
        "moored": (status(NAV_MOORED), F.bool_or),
        "anchored": (status(NAV_ANCHORED), F.bool_or),
    }
    for name, column in COUNTED.items():
        value = F.struct(F.col(column).isNull().alias("missing"), F.col(column).alias("value"))
        parts |= {f"{name}_low": (F.min(value), F.min), f"{name}_high": (F.max(value), F.max)}
    panes = _with_pane(reports, every_us).groupBy(*keys, "_pane").agg(*[first.alias(c) for c, (first, _) in parts.items()])
    windows = _to_windows(panes, keys[1:], period_us, every_us).groupBy(*keys, "_block", "_win")
    several = {n: F.when(F.col(f"{n}_low") == F.col(f"{n}_high"), 1).otherwise(2).cast("long") for n in COUNTED}
    ends = [f"{n}_{end}" for n in COUNTED for end in ("low", "high")]
    return windows.agg(*[again(c).alias(c) for c, (_, again) in parts.items()]).withColumns(several).drop("_block", *ends)


def _reports_by_window(reports: DataFrame, scope_cols: list[str], period_us: int, every_us: int, circular_drift: bool) -> DataFrame:
    """``r``, the array of its reports, per vessel and window; some are empty. A
    report starts with what decides which one is a window's first."""
    keys = ["MMSI", *scope_cols]
    numbers = {c: nan_to_null(c) for c in ("SOG", "COG", "TRUEHEADING", "ROT")}
    report = F.struct(
        "TIMESTAMPUTC", "LONGITUDE", "LATITUDE", "h3_cell", "SHIPANDCARGOTYPECODE",
        numbers["SOG"], numbers["COG"], numbers["ROT"],
        drift_angle(numbers["COG"], numbers["TRUEHEADING"], circular_drift).alias("drift"),
        # Minus zero is the same draught as zero.
        "NAVSTATUSCODE", (F.col("MAXDRAUGHT") + F.lit(0.0)).alias("MAXDRAUGHT"), "DESTINATION",
    )
    length = 2 * period_us
    first = F.col("_pane") - F.lit(period_us - every_us)
    blocks = F.sequence(tm.floor_micros(first, length), tm.floor_micros("_pane", length), F.lit(length).cast("long"))
    dealt = _with_pane(reports, every_us).select(*keys, report.alias("r"), F.explode(blocks).alias("_block"))
    starts = F.sequence(F.col("_block"), F.col("_block") + F.lit(length - every_us), F.lit(every_us).cast("long"))
    windows = dealt.groupBy(*keys, "_block").agg(F.collect_list("r").alias("_all")).select(*keys, "_all", F.explode(starts).alias("_win"))
    start, end = tm.from_epoch_micros("_win"), tm.from_epoch_micros(F.col("_win") + F.lit(period_us))
    windows = windows.select(*keys, "_all", start.alias("window_start"), end.alias("_end"))
    inside = lambda r: (r["TIMESTAMPUTC"] >= F.col("window_start")) & (r["TIMESTAMPUTC"] < F.col("_end"))
    return windows.select(*keys, "window_start", F.filter("_all", inside).alias("r"))


def window_summary(
    reports: DataFrame,
    period_us: int = PERIOD,
    every_us: int = PANE,
    scope_cols: list[str] | None = None,
    circular_drift: bool = False,
    min_messages: int = 1,
) -> DataFrame:
    """Per vessel and sliding window (``window_start``) of at least
    ``min_messages`` reports: their number, maximum speed, status flags, exact
    distinct counts and the spreads of course, drift and rate of turn."""
    if period_us % every_us:
        raise ValueError("period must be a whole number of steps")
    w = _reports_by_window(reports, scope_cols or [], period_us, every_us, circular_drift).where(F.size("r") >= min_messages)
    series = {"cog_iqr": "COG", "drift_iqr": "drift", "rate_of_turn_iqr": "ROT"}
    w = w.withColumns({name: F.sort_array(F.array_compact(F.col("r")[c])) for name, c in series.items()})

    def spread(name: str) -> Column:
        low, high = (F.get(F.col(name), nearest_rank(F.size(name), q).cast("int")) for q in (0.25, 0.75))
        return F.abs(low - high).alias(name)

    status = lambda code: F.coalesce(F.array_contains(F.col("r")["NAVSTATUSCODE"], code), F.lit(False))
    summary = F.struct(
        F.size("r").cast("long").alias("number_of_messages"),
        F.array_max(F.col("r")["SOG"]).alias("max_sog"),
        F.array_min("r").alias("first"),
        F.array_max(F.col("r")["TIMESTAMPUTC"]).alias("last_timestamp"),
        status(NAV_MOORED).alias("moored"),
        status(NAV_ANCHORED).alias("anchored"),
        *[F.size(F.array_distinct(F.col("r")[c])).cast("long").alias(name) for name, c in COUNTED.items()],
        *[spread(name) for name in series],
    )
    # A later filter would be moved below a plain projection and summarise each window twice.
    return w.select("MMSI", *(scope_cols or []), "window_start", F.inline(F.array(summary)))


VESSEL_WINDOW_COLUMNS = [
    "MMSI",
    "window_start",
    "number_of_messages",
    "max_sog",
    "number_of_h3_cells",
    "draught_count",
    "destination_count",
    "cog_iqr",
    "drift_iqr",
    "rate_of_turn_iqr",
    "last_timestamp",
]
