"""Landed drops merged by a stream, across restarts and new checkpoints."""

import os

import pytest
from pyspark.sql import functions as F

from tipoff.plans import feed as feed_jobs
from tipoff.sources.tables import read_table
from tipoff.streaming.feed_merge import MANIFEST, merge_batch, merge_feed_drops, season_folders
from tipoff.streaming.feed_merge import read_table as merged_table


def assert_same_table(merged, batch):
    assert merged.count() == batch.count()
    assert merged.exceptAll(batch).count() == 0


def test_new_drops_count_after_a_restart_and_with_a_new_checkpoint(spark, odd_dir, tmp_path):
    raw = read_table(spark, odd_dir, "feed_games")
    drops, table = f"{tmp_path}/drops", f"{tmp_path}/table"
    for part, checkpoint in zip(raw.randomSplit([1.0, 1.0, 1.0], seed=3), ("first", "first", "second")):
        part.coalesce(1).write.mode("append").parquet(drops)
        merge_feed_drops(spark, drops, table, f"{tmp_path}/{checkpoint}", raw.schema)
    assert_same_table(merged_table(spark, table), feed_jobs.feed_games(spark, odd_dir))


def test_only_touched_seasons_are_written(spark, sf_tiny, tmp_path):
    raw = read_table(spark, sf_tiny, "feed_games").cache()
    table = str(tmp_path)
    merge_batch(raw, table)
    _, before = season_folders(spark, table)
    files = {path: os.listdir(path) for path in before.values()}
    newest = max(before)
    late = raw.filter(F.col("season") == newest).limit(5) \
        .withColumn("homePoints", F.lit(1.0)).withColumn("fetched_at", F.expr("timestamp'2030-01-01 00:00:00'"))
    assert set(merge_batch(late, table)) == {newest}
    version, after = season_folders(spark, table)
    assert version == 1 and after[newest] != before[newest]
    assert {s: p for s, p in after.items() if s != newest} == {s: p for s, p in before.items() if s != newest}
    assert files == {path: os.listdir(path) for path in before.values()}
    assert merged_table(spark, table).filter("home_score = 1").count() == late.select("id").distinct().count()
    # The same drop again, and an older copy of those games, change nothing.
    now = merged_table(spark, table)
    merge_batch(late.unionByName(raw.filter(F.col("season") == newest)), table)
    assert_same_table(merged_table(spark, table), now)


def test_a_game_leaves_its_season_when_that_is_corrected(spark, sf_tiny, tmp_path):
    raw = read_table(spark, sf_tiny, "feed_games")
    game = raw.orderBy("season", "id").limit(1)
    merge_batch(raw, str(tmp_path))
    moved = game.withColumn("season", F.lit(None).cast("long")).withColumn("fetched_at", F.expr("timestamp'2030-01-01 00:00:00'"))
    merge_batch(moved, str(tmp_path))
    found = merged_table(spark, str(tmp_path)).join(game.select(F.col("id").alias("game_id")), "game_id").collect()
    assert [row.season for row in found] == [None]


def test_old_versions_expire(spark, sf_tiny, tmp_path):
    """Every drop touches all seasons; of its own folders a stream keeps those of the last versions only."""
    raw = read_table(spark, sf_tiny, "feed_games")
    raw.repartition(6, F.xxhash64("id", "fetched_at")).write.parquet(f"{tmp_path}/drops")
    merged = merge_feed_drops(spark, f"{tmp_path}/drops", f"{tmp_path}/table", f"{tmp_path}/checkpoint", raw.schema, files_per_batch=1)
    assert_same_table(merged, feed_jobs.feed_games(spark, sf_tiny))
    version, seasons = season_folders(spark, f"{tmp_path}/table")
    kept = [folder for folder, inner, _ in os.walk(f"{tmp_path}/table") if os.path.basename(folder).startswith("in_season=")]
    assert version == 5 and len(seasons) <= len(kept) <= 3 * len(seasons)


def test_unreadable_manifest_is_an_error(spark, tmp_path):
    """The manifest is made up of bytes that are no table."""
    (tmp_path / MANIFEST).mkdir()
    (tmp_path / MANIFEST / "part-0.parquet").write_bytes(b"broken")
    with pytest.raises(Exception):
        merged_table(spark, str(tmp_path))
