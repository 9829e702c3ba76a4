"""Ratings that follow a stream of results against one replay of the whole table."""

import pytest
from pyspark.sql import functions as F

from tipoff.operators import ratings
from tipoff.plans import silver
from tipoff.sources.tables import read_table
from tipoff.streaming import rating_state


def replayed(spark, folder):
    elo = ratings.elo_ratings(silver.silver_conform(spark, folder), with_seq=True)
    last = elo.groupBy("league", "team_id").agg(
        F.max_by(F.struct("season", "day_num", "elo_after"), "game_seq").alias("last"), F.count(F.lit(1)).alias("games"))
    return {(r.league, r.team_id): (r["last"].season, r["last"].day_num, r.games, r["last"].elo_after) for r in last.collect()}


def assert_same(found, expected):
    rows = {(r.league, r.team_id): (r.season, r.day_num, r.games, r.elo) for r in found.collect()}
    assert rows.keys() == expected.keys()
    for key, (*place, elo) in expected.items():
        assert rows[key][:3] == tuple(place), key
        assert rows[key][3] == pytest.approx(elo, abs=1e-6), key


def test_days_in_and_out_of_order_equal_one_replay(spark, odd_dir, tmp_path):
    raw = read_table(spark, odd_dir, "regular_results")
    newest = raw.agg(F.max("Season")).first()[0]
    late = (F.col("Season") == newest - 1) & (F.col("DayNum") % 9 == 0)
    old = (F.col("Season") < newest) & ~late
    parts = [old, (F.col("Season") == newest) & (F.col("DayNum") <= 60), (F.col("Season") == newest) & (F.col("DayNum") > 60), late]
    for part in parts:
        raw.where(part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/drops")
        found = rating_state.follow_results(spark, f"{tmp_path}/drops", f"{tmp_path}/table", f"{tmp_path}/checkpoint", raw.schema)
    assert_same(found, replayed(spark, odd_dir))
    # A batch that ran before a stop is not counted again; another stream is refused.
    rating_state.rate_batch(raw, 3, f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    assert_same(rating_state.current_ratings(spark, f"{tmp_path}/table"), replayed(spark, odd_dir))
    with pytest.raises(ValueError):
        rating_state.rate_batch(raw, 9, f"{tmp_path}/table", "elsewhere")


def test_a_new_day_rates_only_its_own_games(spark, tmp_path, monkeypatch):
    """Made-up results of four teams over three days."""
    schema = ("League string, Season bigint, DayNum bigint, WTeamID bigint, WScore bigint, LTeamID bigint, LScore bigint, "
              "WLoc string, NumOT bigint")
    seen, fold = [], ratings.elo_ratings

    def counted(facts, **options):
        seen.append(facts.count() // 2)
        return fold(facts, **options)

    monkeypatch.setattr(rating_state.ratings, "elo_ratings", counted)
    games = [("M", 2025, day, 1 + day % 2, 70 + day, 3 + day % 2, 60, "N", 0) for day in (1, 2, 3, 4)]
    for number, rows in enumerate((games[:1], games[1:2], games[3:], games[2:3])):
        rating_state.rate_batch(spark.createDataFrame(rows, schema), number, str(tmp_path))
    assert seen == [1, 1, 1, 2]
    assert rating_state.current_ratings(spark, str(tmp_path)).agg(F.sum("games")).first()[0] == 8
