"""Streaming merge of landed feed drops into the feed games table, last arrival winning.

The table lies in one folder per season.  A manifest lists, for every version of the table, the
folder of each season.  Each micro-batch is folded in with ``foreachBatch``:

* only the seasons that the batch touches are read, merged and written to new folders; the next
  version lists these and keeps the folders of all other seasons;
* the merge takes the last arrival per game, as the batch job does, so a late older fetch never
  replaces a newer one and the result doesn't depend on how the drops were split or ordered;
* a version counts once its manifest is written; readers follow the manifest, so a folder that is
  being read is never overwritten;
* merging a batch twice gives the same table, so replays change nothing, and neither does a new
  stream checkpoint that starts counting batches anew.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.session import cut_lineage
from tipoff.sources.feed import GAME_SCHEMA, keep_last, normalize_games

MANIFEST = "_manifest"
MANIFEST_SCHEMA = "version bigint, season bigint, path string"
#: Versions of the table that stay readable while a stream goes on.
KEPT_VERSIONS = 3


def _manifest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """All versions; None before the first one.  Any other read error is raised."""
    try:
        return spark.read.parquet(f"{table_dir}/{MANIFEST}")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def season_folders(spark: SparkSession, table_dir: str) -> tuple[int, dict[int | None, str]]:
    """Number of the newest version (-1 for none) and its folder of each season."""
    manifest = _manifest(spark, table_dir)
    if manifest is None:
        return -1, {}
    newest = manifest.groupBy("version").agg(F.collect_list(F.struct("season", "path")).alias("folders")) \
        .orderBy(F.col("version").desc()).first()
    return newest["version"], {row["season"]: row["path"] for row in newest["folders"]}


def read_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(GAME_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], GAME_SCHEMA)


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_folders(spark, list(season_folders(spark, table_dir)[1].values()))


def merge_batch(batch: DataFrame, table_dir: str) -> dict[int | None, str]:
    """Fold one micro-batch of raw game payloads into a new version; returns the folders it wrote.

    A game whose season was corrected leaves its old season, so that one is written anew as well.
    """
    spark = batch.sparkSession
    version, folders = season_folders(spark, table_dir)
    incoming = cut_lineage(keep_last(normalize_games(batch), ["game_id"], ["fetched_at"]))
    touched = {row["season"] for row in incoming.select("season").distinct().collect()}
    if not touched:
        return {}
    untouched = read_folders(spark, [path for season, path in folders.items() if season not in touched])
    touched |= {row["season"] for row in untouched.join(incoming.select("game_id"), "game_id", "left_semi")
                .select("season").distinct().collect()}
    current = read_folders(spark, [path for season, path in folders.items() if season in touched])
    merged = keep_last(current.unionByName(incoming), ["game_id"], ["fetched_at"])
    target = f"{table_dir}/{uuid.uuid4().hex}"
    merged.withColumn("in_season", F.coalesce(F.col("season").cast("string"), F.lit("none"))) \
        .repartition("in_season").write.partitionBy("in_season").parquet(target)
    left = spark.read.parquet(target).select("season", "in_season").distinct().collect()
    written = {row["season"]: f"{target}/in_season={'none' if row['season'] is None else row['season']}" for row in left}
    kept = {season: path for season, path in folders.items() if season not in touched}
    spark.createDataFrame([(version + 1, season, path) for season, path in (kept | written).items()], MANIFEST_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(f"{table_dir}/{MANIFEST}")
    return written


class Merger:
    """Merges the batches of one stream and deletes the folders that it wrote and no recent version lists."""

    def __init__(self, table_dir: str, kept_versions: int = KEPT_VERSIONS):
        self._table_dir, self._kept = table_dir, kept_versions
        self._written: set[str] = set()

    def __call__(self, batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        self._written |= set(merge_batch(batch, self._table_dir).values())
        manifest = _manifest(spark, self._table_dir)
        if manifest is None:
            return
        newest = manifest.agg(F.max("version")).first()[0]
        listed = manifest.filter(F.col("version") > newest - self._kept).select("path").distinct().collect()
        for path in self._written - {row["path"] for row in listed}:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
            self._written.discard(path)


def merge_feed_drops(spark: SparkSession, drops_dir: str, table_dir: str, checkpoint_dir: str,
                     raw_schema, files_per_batch: int | None = None) -> DataFrame:
    """Process every landed drop not yet seen, then return the current table.

    ``availableNow`` runs the backlog in micro-batches and stops, which suits
    a scheduled refresh; the same query can run continuously with another
    trigger.
    """
    reader = spark.readStream.schema(raw_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (reader.parquet(drops_dir).writeStream.foreachBatch(Merger(table_dir))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_table(spark, table_dir)
