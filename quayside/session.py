"""Session helpers: a local session for tests and tools, and the shared
scratch folder jobs use for checkpoints and stored tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("quayside")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def local_scratch(master: str) -> str:
    """A fresh folder on this machine, which only a local session can use."""
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    return tempfile.mkdtemp(prefix="quayside-")


#: The scratch root of each application that has used one.
_ROOTS: dict[str, str] = {}


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    It is the cluster's ``spark.checkpoint.dir``, or the checkpoint folder that
    the application has chosen. Only when there is neither (a local run) is a
    fresh folder made.
    """
    sc = spark.sparkContext
    if sc.applicationId not in _ROOTS:
        chosen = sc._jsc.sc().getCheckpointDir()
        root = spark.conf.get(CHECKPOINT_CONF, None) or (chosen.get() if chosen.isDefined() else local_scratch(sc.master))
        sc.setCheckpointDir(root)
        _ROOTS[sc.applicationId] = root
    return _ROOTS[sc.applicationId]


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the scratch root for one run of a job."""
    root = scratch_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
