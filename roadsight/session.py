"""Session helpers: a local session for tests and tools, and the shared
checkpoint folder used to cut long lineages."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "roadsight") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A session that runs on one machine may leave it unset and gets a fresh
    temporary folder. On a cluster no local folder would do, because executors
    could not read each other's files, so the missing setting is an error.
    """
    context = spark.sparkContext
    configured = context.getConf().get("spark.checkpoint.dir", None)
    current = context._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return configured or current.get()
    if not configured and not re.match(r"local(\[|$)", context.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = configured or tempfile.mkdtemp(prefix="roadsight-checkpoints-")
    context.setCheckpointDir(folder)
    return folder


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, for tables written between stages."""
    return os.path.join(checkpoint_dir(spark), *parts)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
