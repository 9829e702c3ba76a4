"""Forecasts from earlier seasons only, and their comparison with the market."""

import numpy as np
from duckdb_rows import assert_same_rows, duck
from pyspark.sql import functions as F

from tipoff.operators import forecasts
from tipoff.operators.map_audit import TEAM_MAP_AUDIT_SQL
from tipoff.plans import feed, ratings


def test_forecasts_know_earlier_seasons_only(spark, sf_small):
    features = ratings.pregame_features(spark, sf_small)
    key = ["league", "season", "day_num", "team_low", "team_high", "low_loc", "pred"]
    every = forecasts.forecast_games(features)
    # Results of the forecast season are turned round and all later ones are gone.
    changed = features.where("season <= 2024").withColumn("target_low_wins", F.when(F.col("season") == 2024, 1 - F.col("target_low_wins"))
                                                          .otherwise(F.col("target_low_wins")))
    again = forecasts.forecast_games(changed).select(key)
    assert every.where("season <= 2024").select(key).exceptAll(again).count() == 0
    first = every.groupBy("league").agg(F.min("season").alias("season"))
    assert {r.pred for r in every.join(first, ["league", "season"]).collect()} == {0.5}
    for row in every.join(first, ["league", "season"], "left_anti").groupBy("league").agg(
            F.avg(F.pow(F.col("pred") - F.col("target_low_wins"), 2)).alias("brier"), F.avg("target_low_wins").alias("b")).collect():
        assert row.brier < 0.85 * row.b * (1 - row.b)


def test_discriminant_equals_its_formula():
    draw = np.random.default_rng(4)
    rows, won = draw.integers(-900, 900, (400, 3)), draw.random(400) < 0.6
    rows[won] += 200
    products = [(rows[:, i] * rows[:, j]).sum() for i in range(3) for j in range(i, 3)]
    sums = np.array([400, won.sum(), *rows.sum(axis=0), *rows[won].sum(axis=0), *products], dtype=float)
    x = rows / forecasts.STEPS
    high, low = x[won].mean(axis=0), x[~won].mean(axis=0)
    centred = np.where(won[:, None], x - high, x - low)
    weights = np.linalg.solve(centred.T @ centred / 400 + np.eye(3) * (1e-6 + 10 / 400), high - low)
    assert np.allclose(forecasts.discriminant(sums, 3)[:3], weights)
    assert forecasts.discriminant(np.zeros(14), 3) is None


def test_market_comparison_takes_games_that_fit_one_day(spark):
    facts = [("M", 2023, 5, 1, 2, 70.0, 60.0, 1), ("M", 2024, 5, 1, 2, 70.0, 60.0, 1), ("M", 2024, 9, 2, 1, 80.0, 75.0, 1),
             ("M", 2024, 20, 1, 3, 50.0, 40.0, 1), ("M", 2024, 30, 1, 3, 50.0, 40.0, 1), ("W", 2024, 9, 5, 6, 80.0, 75.0, 1)]
    facts = spark.createDataFrame([(*r[:5], min(r[3:5]), max(r[3:5]), *r[5:]) for r in facts],
                                  "league string, season long, day_num long, team_id long, opp_team_id long, team_low long, team_high long, "
                                  "team_score double, opp_score double, win long")
    told = facts.select("league", "season", "day_num", "team_low", "team_high", (F.col("team_id") == F.col("team_low")).cast("long")
                        .alias("target_low_wins"), (F.col("day_num") / 100).alias("pred"))
    games = spark.createDataFrame(
        [(1, 2023, 1, 70.0, 60.0, "final"), (2, 2024, 2, 60.0, 70.0, "final"), (3, 2024, 1, 75.0, 80.0, "final"), (5, 2024, 1, 75.0, 80.0, "live"),
         (6, 2024, 1, 75.0, 81.0, "final")], "game_id long, season long, home_canonical_id long, home_score double, away_score double, status string"
    ).withColumns({"team_low": F.lit(1).cast("long"), "team_high": F.lit(2).cast("long")})
    twice = games.where("game_id = 2").withColumns({"game_id": F.lit(4).cast("long"), "team_high": F.lit(3).cast("long"), "home_score": F.lit(40.0),
                                                    "away_score": F.lit(50.0), "home_canonical_id": F.lit(3).cast("long")})
    quotes = spark.createDataFrame([(g, h, a) for g in (1, 2, 3, 4, 5, 6) for h, a in ((-100.0, 100.0), (-300.0, 300.0), (-300.0, None), (100.0, 300.0))],
                                   "game_id long, home_moneyline double, away_moneyline double")
    found = forecasts.against_market(told, facts, games.unionByName(twice), quotes).collect()
    home = 0.5 / 0.75
    assert sorted((r.game_id, r.model_prob, round(r.market_prob, 9), r.low_won) for r in found) == [
        (2, 0.05, round(1 - home, 9), 1), (3, 0.09, round(home, 9), 0)]


def test_map_audit_equals_sql(spark, odd_dir):
    assert_same_rows(feed.team_map_audit(spark, odd_dir), *duck(odd_dir, TEAM_MAP_AUDIT_SQL))
