"""Session helpers: building a session for local runs and cutting lineage.

Library operators never create a session; they take DataFrames.  The
helpers here are for command-line runs, tests and iterative jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tipoff",
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """Session with AQE on, UTC time, Arrow transfer on and the web UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_location(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints.

    Uses the directory already set on the context, else the cluster's
    ``spark.checkpoint.dir``; only when neither is set does it fall back to a
    folder under the SQL warehouse, which is shared storage on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    location = spark.conf.get("spark.checkpoint.dir", None)
    if not location:
        location = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(location)
    return sc.getCheckpointDir() or location


def side_by_side(steps: Iterable[Callable], at_once: int = 4) -> list:
    """Results of independent steps in their order; while one's last tasks end, others use the free cores."""
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(lambda step: step(), steps))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable, eager checkpoint: survives executor loss and bounds plan growth."""
    checkpoint_location(df.sparkSession)
    return df.checkpoint(eager=True)
