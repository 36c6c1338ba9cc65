"""Port calls kept current as reports arrive, recomputing only the vessels
that new reports touch.

The store is a folder with three tables:

* ``buckets``: per (MMSI, 5-day bucket) the first stop inside a port, one
  folder per version (``v=<n>``);
* ``calls``: the port calls derived from ``buckets``, one folder per version;
* ``commits``: one row per committed version with the report days it took in
  and how many reports each had, so a day that has grown is read again.

An update reads version ``n - 1``, merges new first stops into its buckets
(the earlier stop of a bucket wins, so a late report re-opens its bucket),
recomputes the previous-port sequence of the affected vessels only, and
writes version ``n``; the commit row is written last. A run that stops
before its commit leaves no trace: the next run rewrites version ``n``.
Merging is idempotent, so replaying a batch never counts anything twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import time as tm
from quayside.operators.sizing import materialize
from quayside.plans.calls import (
    CALL_COLUMNS, first_stop_per_bucket, port_changes, port_cover, stationary_reports, stops_in_ports, with_previous_port,
)
from quayside.session import scratch_dir
from quayside.sources.tables import Tables

BUCKET_COLUMNS = ["MMSI", "bucket_start", "LONGITUDE", "LATITUDE", "SHIPANDCARGOTYPECODE", "TIMESTAMPUTC_PORTCALL", "port_id"]
_FIRST_ORDER = ["TIMESTAMPUTC_PORTCALL", "port_id", "LONGITUDE", "LATITUDE", "SHIPANDCARGOTYPECODE"]


class PortCallStore:
    """A versioned port-call table under ``root`` (a shared folder)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, table: str, version: int | None = None) -> str:
        base = os.path.join(self.root, table)
        return base if version is None else os.path.join(base, f"v={version}")

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def commits(self) -> DataFrame | None:
        path = self._path("commits")
        if not self._exists(path):
            return None
        return self.spark.read.parquet(path)

    def last_version(self) -> int:
        """The newest committed version, 0 when nothing is committed."""
        c = self.commits()
        if c is None:
            return 0
        # One scalar from the (tiny) commit log.
        return c.agg(F.max("version")).first()[0] or 0

    def processed_days(self) -> DataFrame | None:
        """``(day, reports)``: the days taken in and how many reports they had."""
        c = self.commits()
        if c is None:
            return None
        return c.select(F.explode("days").alias("d")).groupBy("d.day").agg(F.max("d.reports").alias("reports"))

    def buckets(self, version: int | None = None) -> DataFrame | None:
        version = self.last_version() if version is None else version
        if version <= 0:
            return None
        return self.spark.read.parquet(self._path("buckets", version))

    def calls(self, version: int | None = None) -> DataFrame:
        version = self.last_version() if version is None else version
        if version <= 0:
            schema = ", ".join(
                ["MMSI bigint", "LONGITUDE double", "LATITUDE double", "SHIPANDCARGOTYPECODE int",
                 "TIMESTAMPUTC_PORTCALL timestamp_ntz", "port_id bigint", "prev_port_id bigint"]
            )
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self._path("calls", version))

    def merge(self, reports: DataFrame, cover: DataFrame, version: int, days: list | None = None) -> None:
        """Builds version ``version`` from version ``version - 1`` and
        ``reports`` (any days, late ones included), then commits it."""
        new = first_stop_per_bucket(stops_in_ports(reports, cover)).select(*BUCKET_COLUMNS)
        old = self.buckets(version - 1)
        merged = new if old is None else old.select(*BUCKET_COLUMNS).unionByName(new)
        first = F.min(F.struct(*_FIRST_ORDER)).alias("f")
        merged = merged.groupBy("MMSI", "bucket_start").agg(first).select("MMSI", "bucket_start", "f.*")
        merged.select(*BUCKET_COLUMNS).write.mode("overwrite").parquet(self._path("buckets", version))
        buckets = self.spark.read.parquet(self._path("buckets", version))

        affected = new.select("MMSI").distinct()
        redone = port_changes(with_previous_port(buckets.join(affected, "MMSI", "left_semi")))
        kept = self.calls(version - 1).join(affected, "MMSI", "left_anti")
        kept.select(*CALL_COLUMNS).unionByName(redone.select(*CALL_COLUMNS)).write.mode("overwrite").parquet(
            self._path("calls", version)
        )
        commit = self.spark.createDataFrame([(version, list(days or []))], "version bigint, days array<struct<day:date,reports:bigint>>")
        commit.write.mode("append").parquet(self._path("commits"))


def update_from_table(store: PortCallStore, reports: DataFrame, cover: DataFrame, max_days: int | None = None) -> bool:
    """Takes in the report days that are new or have more reports than when
    they were read (at most ``max_days``, oldest first). Returns False when
    there was nothing new."""
    days = reports.groupBy(tm.utc_day("TIMESTAMPUTC").alias("day")).agg(F.count("*").alias("reports"))
    done = store.processed_days()
    if done is not None:
        same = done.select("day", F.col("reports").alias("read"))
        days = days.join(same, "day", "left").where("read is null or reports > read").select("day", "reports")
    days = days.orderBy("day")
    if max_days is not None:
        days = days.limit(max_days)
    # The day list is metadata (one row per calendar day), not table rows.
    found = [(r["day"], r["reports"]) for r in days.collect()]
    todo = [day for day, _ in found]
    if not todo:
        return False
    lo, hi = min(todo), max(todo)
    day = tm.utc_day("TIMESTAMPUTC")
    batch = reports.where(
        (F.col("TIMESTAMPUTC") >= F.lit(lo).cast("timestamp_ntz"))
        & (F.col("TIMESTAMPUTC") < F.date_add(F.lit(hi), 1).cast("timestamp_ntz"))
        & day.isin(todo)
    )
    store.merge(batch, cover, store.last_version() + 1, found)
    return True


def incremental_port_calls_job(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """Port calls built in ``runs`` runs of consecutive report days, each
    merging into the stored table; the final table equals the calls over
    all reports at once."""
    t = Tables(spark, tables_dir)
    reports = t.ais_reports
    cover = materialize(port_cover(t.port_polygons, reports=stationary_reports(reports)))
    store = PortCallStore(spark, scratch_dir(spark, "port_call_store"))
    n_days = reports.select(tm.utc_day("TIMESTAMPUTC")).distinct().count()
    per_run = max(1, -(-n_days // runs))
    while update_from_table(store, reports, cover, per_run):
        pass
    return store.calls()
