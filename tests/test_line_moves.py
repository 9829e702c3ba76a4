"""Changes of betting quotes from a stream, in any split and order, against one query over the whole table."""

import pytest
from pyspark.sql import functions as F

from duckdb_rows import assert_same_rows, duck
from tipoff.sources.tables import read_table
from tipoff.streaming.line_moves import LINE_MOVES_SQL, log_changes, read_moves, watch_lines


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_any_order_restart_and_replay_gives_the_whole_tables_changes(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    raw = read_table(spark, folder, "feed_lines")
    expected = duck(folder, LINE_MOVES_SQL)
    drops, table = f"{tmp_path}/drops", f"{tmp_path}/table"
    # Newer fetches land before older ones; the last part lands after a stop.
    late = F.pmod(F.xxhash64("gameId", "fetched_at"), F.lit(3))
    for part in (2, 0, 1):
        raw.filter(late == part).repartition(2).write.mode("append").parquet(drops)
        found = watch_lines(spark, drops, table, f"{tmp_path}/first", raw.schema, files_per_batch=2)
    assert_same_rows(found, *expected)
    # The same payloads land once more, then all are read again without the old checkpoint.
    raw.limit(500).coalesce(1).write.mode("append").parquet(drops)
    assert_same_rows(watch_lines(spark, drops, table, f"{tmp_path}/second", raw.schema), *expected)


def test_new_payloads_count_under_a_new_checkpoint(spark, sf_tiny, tmp_path):
    raw = read_table(spark, sf_tiny, "feed_lines")
    newest = raw.agg(F.max("season")).first()[0]
    drops, table = f"{tmp_path}/drops", f"{tmp_path}/table"
    raw.filter(F.col("season") < newest).coalesce(1).write.parquet(drops)
    watch_lines(spark, drops, table, f"{tmp_path}/first", raw.schema)
    raw.filter(F.col("season") == newest).coalesce(1).write.mode("append").parquet(drops)
    assert_same_rows(watch_lines(spark, drops, table, f"{tmp_path}/second", raw.schema), *duck(sf_tiny, LINE_MOVES_SQL))


def test_late_quote_changes_removes_and_adds_moves(spark, tmp_path):
    schema = ("gameId long, season long, fetched_at timestamp, "
              "lines array<struct<provider:string,spread:double,overUnder:double>>")

    def land(day, *quotes):
        rows = spark.createDataFrame([(1, 2026, None, list(quotes))], schema)
        rows.withColumn("fetched_at", F.expr(f"timestamp'2026-01-{day:02} 10:00:00.123456'")).write.mode("append").parquet(f"{tmp_path}/d")
        found = watch_lines(spark, f"{tmp_path}/d", f"{tmp_path}/t", f"{tmp_path}/c", spark.read.parquet(f"{tmp_path}/d").schema)
        return sorted((row.fetched_at.day, row.provider or "", row.previous_spread, row.spread, row.spread_move) for row in found.collect())

    assert read_moves(spark, f"{tmp_path}/t").count() == 0
    assert land(1, ("a", -3.0, 140.0), (None, 1.0, None)) == []
    assert land(5, ("a", 9.0, 1.0), ("a", -5.0, 140.0)) == [(5, "a", -3.0, -5.0, -2.0)]
    assert land(3, ("a", -5.0, 140.0)) == [(3, "a", -3.0, -5.0, -2.0)]
    assert land(4, ("a", None, 140.0), (None, 1.0, None)) == [(3, "a", -3.0, -5.0, -2.0), (4, "a", -5.0, None, None),
                                                              (5, "a", None, -5.0, None)]


def test_changes_of_a_log_in_any_order(spark):
    """Made-up quotes: two fetches of one time that differ count once, null is a value of its own."""
    quotes = [("b", 5, 2026, 1.0, None), ("a", 3, 2026, 2.0, 9.0), ("a", 1, 2026, 1.0, 9.0), ("a", 3, 2026, 4.0, 9.0),
              (None, 2, 2026, 1.0, 1.0), ("b", 6, 2026, None, None), ("b", 7, 2026, None, None)]
    logs = spark.createDataFrame([(1, quotes), (2, quotes[:1])], "game_id long, log array<struct<provider:string,at:long,season:long,"
                                                                 "spread:double,over_under:double>>")
    one, two = log_changes(logs).orderBy("game_id").collect()
    assert (one.log_length, one.provider, one.at, one.previous_spread, one.spread) == (7, ["a", "b"], [3, 6], [1.0, 1.0], [2.0, None])
    assert (two.log_length, two.provider) == (1, [])
