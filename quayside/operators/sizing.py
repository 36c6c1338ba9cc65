"""Helpers that choose join strategies and numbers of tasks by checked sizes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import scratch_root

# Largest row count of a side that is broadcast to every executor. The driver
# builds the hash relation and holds it several times over while it sends it:
# rows of two longs take it well over 100 bytes each.
DEFAULT_MAX_BROADCAST_ROWS = 500_000


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the session's checkpoint folder."""
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Return ``df`` marked for broadcast when it has at most ``max_rows`` rows.

    ``df`` should be small-derived and materialized: the check runs a count.
    Beyond the limit the plain DataFrame is returned and the join shuffles
    (adaptive execution then handles skewed keys).
    """
    rows = df.count()
    if rows <= max_rows:
        return F.broadcast(df), True
    return df, False


def deal(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys`` to ``tasks`` partitions, or to one per core if
    those are more."""
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *keys)


def tasks_for(df: DataFrame, rows_per_task: int) -> int:
    """The number of tasks that get about ``rows_per_task`` rows of ``df`` each. A
    task's memory then stays the same however large the table is. This runs a count."""
    return math.ceil(df.count() / rows_per_task)


_STORED: dict = {}


def _stamps(df: DataFrame) -> tuple:
    """(path, modification time) of each input file of ``df``."""
    sc = df.sparkSession.sparkContext
    out = []
    for f in sorted(df.inputFiles()):
        path = sc._jvm.org.apache.hadoop.fs.Path(f)
        fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
        out.append((f, fs.getFileStatus(path).getModificationTime()))
    return tuple(out)


def stored_once(source: DataFrame, name: str, build) -> DataFrame:
    """A derived table built from ``source`` (``build()``), materialized once
    per application and reused while ``source``'s plan and input files are
    unchanged."""
    key = (source.sparkSession.sparkContext.applicationId, name, source.semanticHash(), _stamps(source))
    if key not in _STORED:
        _STORED[key] = materialize(build())
    return _STORED[key]
