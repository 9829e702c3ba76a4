import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tipoff.operators import conform, history, ratings
from tipoff.plans import ratings as rating_jobs
from tipoff.plans import silver

RESULT_COLS = "League string, Season bigint, DayNum bigint, WTeamID bigint, WScore bigint, " \
              "LTeamID bigint, LScore bigint, WLoc string, NumOT bigint"


def _results(spark, rows):
    return spark.createDataFrame(rows, RESULT_COLS)


def test_first_meeting_of_equals_on_neutral_ground(spark):
    """Both start at 1500 without a home edge, so every value follows from the margin of 9 alone."""
    facts = conform.team_games(_results(spark, [("W", 2019, 3, 3207, 61, 3150, 52, "N", 0)]))
    rows = {r.team_id: r for r in ratings.rolling_heat(ratings.elo_ratings(facts, with_seq=True), keep_elo=True).collect()}
    gain = 20 * math.log(10) * 0.5
    for team, sign in ((3207, 1), (3150, -1)):
        r = rows[team]
        assert (r.elo_before, r.expected_win_prob, r.expected_margin) == pytest.approx((1500, 0.5, 0))
        assert r.elo_after == pytest.approx(1500 + sign * gain)
        assert r.heat_delta == pytest.approx(sign * 9)
        assert r.heat_5g is None


def test_empty_input_gives_empty_typed_output(spark):
    facts = conform.team_games(_results(spark, []))
    out = ratings.rolling_heat(ratings.elo_ratings(facts), keep_elo=True)
    assert out.count() == 0
    assert "heat_volatility_5g" in out.columns


def test_carry_over_applied_once_across_skipped_seasons(spark):
    res = _results(spark, [("M", 2020, 10, 1101, 90, 1102, 60, "N", 0),
                           ("M", 2023, 10, 1101, 70, 1103, 69, None, 0)])
    rows = ratings.elo_ratings(conform.team_games(res)).where("team_id = 1101").orderBy("season").collect()
    after_first = rows[0].elo_after
    assert rows[1].elo_before == pytest.approx(1500 + 0.33 * (after_first - 1500))
    assert rows[0].expected_win_prob == pytest.approx(0.5)


def _brute_force_elo(games):
    ratings_, out = {}, []
    for g in games:
        lg, s = g["league"], g["season"]
        rs = []
        for t in (g["low"], g["high"]):
            st = ratings_.get((lg, t))
            rs.append(1500.0 if st is None else (st[0] if st[1] == s else 1500 + 0.33 * (st[0] - 1500)))
        a, b = rs
        p = 1 / (1 + 10 ** (-(a - b + 100 * g["h"]) / 400))
        m = g["low_score"] - g["high_score"]
        d = 20 * math.log(abs(m) + 1) * 2.2 / (0.001 * abs(a - b) + 2.2) * (g["low_win"] - p)
        ratings_[(lg, g["low"])] = (a + d, s)
        ratings_[(lg, g["high"])] = (b - d, s)
        out.append((g["game_key"], g["low"], a + d))
        out.append((g["game_key"], g["high"], b - d))
    return out


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_elo_matches_sequential_replay(spark, request, which):
    folder = request.getfixturevalue(which)
    facts = silver.silver_conform(spark, folder)
    games = ratings.low_side_games(facts).orderBy(
        "league", "season", "day_num", "game_key", "low_score", "high_score").collect()
    expected = _brute_force_elo([g.asDict() for g in games])
    # Repeated games share a key; compare the multiset of (key, team, rating).
    got = sorted((r.game_key, r.team_id, round(r.elo_after, 6))
                 for r in rating_jobs.elo_ratings(spark, folder).collect())
    assert got == sorted((k, t, round(v, 6)) for k, t, v in expected)


def test_elo_does_not_depend_on_partitioning(spark, sf_small):
    facts = silver.silver_conform(spark, sf_small)
    a = ratings.elo_ratings(facts).select("game_key", "team_id", "elo_after")
    b = ratings.elo_ratings(facts.repartition(7, "team_id")).select("game_key", "team_id", "elo_after")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quality_matches_dense_least_squares(spark, sf_small):
    facts = silver.silver_conform(spark, sf_small)
    got = {(r.league, r.season, r.team_id): r.quality
           for r in ratings.adjusted_quality(facts).collect()}
    games = ratings.low_side_games(facts, 132).toPandas()
    for (lg, s), g in games.groupby(["league", "season"]):
        if len(g) < 30:
            continue
        teams = sorted(set(g.low) | set(g.high))
        idx = {t: i for i, t in enumerate(teams)}
        x = np.zeros((len(g), len(teams) + 1))
        for row, (lo, hi, h) in enumerate(zip(g.low, g.high, g.h)):
            x[row, idx[lo]] = 1
            x[row, idx[hi]] = -1
            x[row, -1] = h
        max_day = g.day_num.max()
        w = np.exp(-0.5 * (1 - g.day_num / max_day)) if max_day > 0 else np.ones(len(g))
        m = (g.low_score - g.high_score).to_numpy()
        lhs = x.T @ (x * w.to_numpy()[:, None]) + np.eye(len(teams) + 1)
        theta = np.linalg.solve(lhs, x.T @ (w.to_numpy() * m))
        for t in teams:
            assert got[(lg, s, t)] == pytest.approx(theta[idx[t]], abs=1e-8)


def test_quality_counts_day_132_but_not_133(spark):
    """A ring of teams, each beating the next one by a fixed margin, and one more game on either day."""
    ring = [3301, 3302, 3303, 3304, 3305]
    season = [("W", 2018, day, ring[day % 5], 60 + day % 7, ring[(day + 1) % 5], 50, "N", 0) for day in range(40, 80)]

    def quality(day):
        games = season + ([("W", 2018, day, 3305, 120, 3301, 40, "N", 0)] if day else [])
        return {r.team_id: r.quality for r in ratings.adjusted_quality(conform.team_games(_results(spark, games))).collect()}

    without = quality(None)
    assert quality(133) == pytest.approx(without)
    assert quality(132)[3305] > without[3305] + 1


def test_quality_skips_small_groups(spark):
    rows = [("M", 2025, d, 1101, 70, 1102, 60, "H", 0) for d in range(1, 30)]
    assert ratings.adjusted_quality(conform.team_games(_results(spark, rows))).count() == 0


def test_quality_rank_ties_take_truncated_average(spark):
    df = spark.createDataFrame([("M", 2025, t, q) for t, q in
                                [(1, 5.0), (2, 3.0), (3, 3.0), (4, 1.0), (5, 1.0), (6, 1.0)]],
                               "league string, season bigint, team_id bigint, quality double")
    got = {r.team_id: r.quality_rank for r in ratings.quality_rank(df).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 5, 5: 5, 6: 5}


def test_heat_is_causal(spark, sf_small):
    facts = silver.silver_conform(spark, sf_small)
    full = ratings.rolling_heat(ratings.elo_ratings(facts, with_seq=True))
    # Drop the later part of the newest season only: earlier seasons feed the carry-over.
    kept = "season < 2026 OR day_num <= 60"
    cut = ratings.rolling_heat(ratings.elo_ratings(facts.where(kept), with_seq=True))
    cols = ["league", "season", "day_num", "game_key", "team_id", "heat_5g"]
    early = full.where(kept).select(*cols)
    assert early.exceptAll(cut.select(*cols)).count() == 0


def test_season_end_and_snapshot_keys_unique(spark, sf_small):
    for df in (rating_jobs.season_end_rating(spark, sf_small), rating_jobs.heat_snapshot(spark, sf_small)):
        assert df.groupBy("league", "season", "team_id").count().where(F.col("count") > 1).count() == 0


def test_ratings_before_a_day_leave_out_its_games_and_carry_over(spark):
    """Two games on one day, an unrated one, then the next season."""
    games = [("M", 2020, 10, 3401, 70, 3402, 60, "H", 0), ("M", 2020, 10, 3401, 80, 3403, 60, "N", 0),
             ("M", 2020, 12, 3402, None, 3401, 50, "A", 0), ("M", 2021, 5, 3403, 64, 3401, 61, "H", 0)]
    facts = conform.team_games(_results(spark, games))
    elo = ratings.elo_ratings(facts, with_seq=True)
    none = spark.createDataFrame([], "Season bigint, RankingDayNum bigint, SystemName string, TeamID bigint, OrdinalRank bigint")
    rows = {(r.season, r.day_num, r.team_high): r
            for r in history.pregame_features(facts, history.team_days(facts, elo, none)).collect()}
    after = elo.where("team_id = 3401 and season = 2020").orderBy("game_seq").collect()[-1].elo_after
    assert len(rows) == 4
    assert all(rows[2020, 10, high].elo_low == 1500 and rows[2020, 10, high].games_low == 0 for high in (3402, 3403))
    unrated, carried = rows[2020, 12, 3402], rows[2021, 5, 3403]
    assert (unrated.elo_low, unrated.low_loc, unrated.games_low, unrated.rest_days_low) == (pytest.approx(after), "H", 2, 2)
    assert carried.elo_low == pytest.approx(1500 + 0.33 * (after - 1500))
    assert (carried.low_loc, carried.target_low_wins, carried.games_low, carried.ext_rank_low) == ("A", 0, 0, None)
