"""Where runs write their layers: one folder per run id under an output root."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_SETTING = "spark.tipoff.output.dir"


def output_root(spark: SparkSession) -> str:
    """The configured output root, else a folder under the SQL warehouse (shared storage)."""
    configured = spark.conf.get(OUTPUT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tipoff"


def new_run_id(prefix: str = "run") -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{prefix}-{stamp}-{uuid.uuid4().hex[:8]}"


def layer_path(run_dir: str, layer: str, table: str) -> str:
    return f"{run_dir.rstrip('/')}/{layer}/{table}"


def write_counted(df: DataFrame, path: str, folders: tuple[str, ...] = (), rows_per_file: int = 0) -> int:
    """Write a table as Parquet, in one folder per value of ``folders``; returns its rows.

    ``rows_per_file`` bounds the files (0: one a task), so that later jobs can share them out.

    The count reads no column of the written files.  Metrics observed while writing would save
    that scan, but a session that has used them can't send fitted MLlib models to its tasks.
    """
    (df.write.partitionBy(*folders) if folders else df.write).option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.parquet(path).count()
