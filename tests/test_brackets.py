"""Exact bracket odds against a full enumeration of every outcome of small brackets."""

import itertools
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tipoff.operators import brackets

# A made-up nine-team bracket: one play-in (X06a/X06b), four first-round games,
# two second-round games and a final.  X08 has no rating (counts as 1500).
SEEDS = {"X01": 101, "X02": 102, "X03": 103, "X04": 104, "X05": 105,
         "X06a": 106, "X06b": 107, "X07": 108, "X08": 109}
SLOTS = [("X06", "X06a", "X06b"), ("R1X1", "X01", "X06"), ("R1X2", "X02", "X05"),
         ("R1X3", "X03", "X04"), ("R1X4", "X07", "X08"), ("R2X1", "R1X1", "R1X4"),
         ("R2X2", "R1X2", "R1X3"), ("R3X1", "R2X1", "R2X2")]
RATINGS = {101: 1700.0, 102: 1650.0, 103: 1600.0, 104: 1580.0, 105: 1520.0, 106: 1490.0,
           107: 1495.0, 108: 1450.0}
HEAT = {101: 2.0, 102: -1.3, 103: 0.7, 104: None, 105: 3.1, 106: -0.2, 107: 1.1, 108: 0.0}


def _p(a, b):
    ra, rb = RATINGS.get(a, 1500.0), RATINGS.get(b, 1500.0)
    return 1.0 / (1.0 + 10.0 ** (-(ra - rb) / 400.0))


def _enumerate(momentum=False):
    """Probability of each (slot, winner) summed over all 2^8 outcomes, heat unrounded."""
    out = defaultdict(float)
    for outcome in itertools.product((0, 1), repeat=len(SLOTS)):
        winner = dict(SEEDS)
        heat = {t: (HEAT.get(t) or 0.0) for t in SEEDS.values()}
        prob = 1.0
        for (slot, strong, weak), o in zip(SLOTS, outcome):
            a, b = winner[strong], winner[weak]
            p = _p(a, b)
            q = p
            if momentum:
                c = min(max(p, 0.005), 0.995)
                q = 1.0 / (1.0 + math.exp(-(math.log(c / (1 - c)) + 0.03 * (heat[a] - heat[b]))))
            w = a if o == 0 else b
            prob *= q if o == 0 else 1.0 - q
            if momentum:
                own = p if w == a else 1.0 - p
                boost = 4.0 * (1.0 + abs(own - 0.5)) if own < 0.5 else 0.25
                heat[w] = 0.5 * heat[w] + boost
            winner[slot] = w
        for slot, _, _ in SLOTS:
            out[(slot, winner[slot])] += prob
    return out


def _frames(spark):
    # Two brackets: league M season 2025 as above, plus W 2025 with the same tree; a
    # repeated seed row and a repeated slot row (copies) are included.
    seed_rows = [(lg, 2025, s, t if lg == "M" else t + 1000) for lg in ("M", "W") for s, t in SEEDS.items()]
    seed_rows.append(("M", 2025, "X01", 101))
    slot_rows = [(lg, 2025, s, a, b) for lg in ("M", "W") for s, a, b in SLOTS]
    slot_rows.append(("M", 2025, "R3X1", "R2X1", "R2X2"))
    seeds = spark.createDataFrame(seed_rows, "League string, Season bigint, Seed string, TeamID bigint")
    slots = spark.createDataFrame(slot_rows, "League string, Season bigint, Slot string, StrongSeed string, "
                                             "WeakSeed string")
    strength = spark.createDataFrame(
        [(lg, 2025, t if lg == "M" else t + 1000, r) for lg in ("M", "W") for t, r in RATINGS.items()],
        "league string, season bigint, team_id bigint, rating double")
    heat = spark.createDataFrame(
        [(lg, 2025, t if lg == "M" else t + 1000, h) for lg in ("M", "W") for t, h in HEAT.items()],
        "league string, season bigint, team_id bigint, pre_tourney_heat_5g double")
    return seeds, slots, strength, heat


def _check(rows, expected, tol):
    for lg, offset in (("M", 0), ("W", 1000)):
        got = {(r["slot"], r["team_id"] - offset): r["prob"] for r in rows if r["league"] == lg}
        assert set(got) == {k for k, v in expected.items() if v > 0}
        for key, value in expected.items():
            assert got[key] == pytest.approx(value, abs=tol), key
        for slot, _, _ in SLOTS:
            assert sum(v for (s, _), v in got.items() if s == slot) == pytest.approx(1.0, abs=1e-9)


def test_bracket_odds_equal_full_enumeration(spark):
    seeds, slots, strength, _ = _frames(spark)
    rows = brackets.bracket_odds(seeds, slots, strength).collect()
    _check(rows, _enumerate(), 1e-12)


def test_momentum_odds_close_to_unrounded_recurrence(spark):
    seeds, slots, strength, heat = _frames(spark)
    rows = brackets.momentum_odds(seeds, slots, strength, heat).collect()
    _check(rows, _enumerate(momentum=True), 0.002)


def test_pair_table_probabilities_drive_the_odds(spark):
    seeds, slots, _, _ = _frames(spark)
    teams = sorted(SEEDS.values())
    pairs = spark.createDataFrame(
        [(2025, a, b, _p(a, b)) for a, b in itertools.combinations(teams, 2)] +
        [(2025, a + 1000, b + 1000, _p(a, b)) for a, b in itertools.combinations(teams, 2)],
        "season bigint, team_low bigint, team_high bigint, Pred double")
    rows = brackets.bracket_odds(seeds, slots, pair_probs=pairs).collect()
    _check(rows, _enumerate(), 1e-12)


def _full_size(spark):
    """A made-up bracket of 64 teams in six rounds, with ratings and heat that vary from team to team."""
    slots, sides = [], [f"X{i:02}" for i in range(64)]
    seeds = {seed: 500 + i for i, seed in enumerate(sides)}
    for number in range(1, 7):
        names = [f"R{number}S{i:02}" for i in range(len(sides) // 2)]
        slots += [(name, sides[i], sides[-1 - i]) for i, name in enumerate(names)]
        sides = names
    teams = list(seeds.values())
    return (spark.createDataFrame([("M", 2025, s, t) for s, t in seeds.items()], "League string, Season bigint, Seed string, TeamID bigint"),
            spark.createDataFrame([("M", 2025, *slot) for slot in slots],
                                  "League string, Season bigint, Slot string, StrongSeed string, WeakSeed string"),
            spark.createDataFrame([("M", 2025, t, 1750.0 - 7 * (t - 500) + 37 * (t % 5)) for t in teams],
                                  "league string, season bigint, team_id bigint, rating double"),
            spark.createDataFrame([("M", 2025, t, (t * 37 % 23) / 3.0 - 3.5) for t in teams],
                                  "league string, season bigint, team_id bigint, pre_tourney_heat_5g double"))


def test_rounding_of_heat_hardly_moves_the_odds_of_64_teams(spark):
    frames = _full_size(spark)
    coarse, fine = ({(r.slot, r.team_id): r.prob for r in brackets.momentum_odds(*frames, step=step).collect()} for step in (0.25, 0.01))
    assert len(coarse) == len(fine) == 6 * 64
    assert max(abs(coarse[key] - fine[key]) for key in fine) < 0.002


def test_later_rounds_than_six_are_kept(spark):
    seeds, slots, strength, _ = _full_size(spark)
    more = spark.createDataFrame([("M", 2025, "R7S00", "R6S00", "X00")], slots.schema)
    odds = brackets.bracket_odds(seeds, slots.unionByName(more), strength)
    assert odds.where("slot = 'R7S00'").agg(F.sum("prob")).first()[0] == pytest.approx(1.0)


def test_picks_follow_their_thresholds(spark):
    """A made-up four-team bracket whose odds are stated, not computed."""
    seeds = spark.createDataFrame([("M", 2025, s, t) for s, t in (("W1", 1), ("W2", 2), ("W3", 3), ("W4", 4))],
                                  "League string, Season bigint, Seed string, TeamID bigint")
    slots = spark.createDataFrame([("M", 2025, "R1a", "W1", "W4"), ("M", 2025, "R1b", "W2", "W3"), ("M", 2025, "R2", "R1a", "R1b")],
                                  "League string, Season bigint, Slot string, StrongSeed string, WeakSeed string")
    odds = spark.createDataFrame(
        [("M", 2025, *row) for row in (("R1a", 1, 0.7), ("R1a", 4, 0.3), ("R1b", 2, 0.5), ("R1b", 3, 0.5),
                                       ("R2", 1, 0.35), ("R2", 2, 0.36), ("R2", 3, 0.24), ("R2", 4, 0.05))],
        "league string, season bigint, slot string, team_id bigint, prob double")
    found = {(r.strategy, r.slot): (r.team_id, r.prob, r.upset) for r in brackets.bracket_picks(odds, seeds, slots).collect()}
    assert found == {
        ("modal", "R1a"): (1, 0.7, False), ("modal", "R1b"): (2, 0.5, False), ("modal", "R2"): (2, 0.36, False),
        ("chalk", "R1a"): (1, 0.7, False), ("chalk", "R1b"): (3, 0.5, True), ("chalk", "R2"): (1, 0.35, False),
        ("upset", "R1a"): (4, 0.3, True), ("upset", "R1b"): (3, 0.5, True), ("upset", "R2"): (4, 0.05, False)}


def test_replay_passes_unknown_winners_upwards(spark):
    """Made-up results: R1X2 is contradicted, R1X3 never played, and a later game of unknown sides counts for nothing."""
    seeds, slots, _, _ = _frames(spark)
    won = [(106, 107), (101, 106), (101, 106), (102, 105), (105, 102), (109, 108), (109, 101), (109, 102)]
    results = spark.createDataFrame([("M", 2025, *row) for row in won], "League string, Season bigint, WTeamID bigint, LTeamID bigint")
    pairs = spark.createDataFrame([("M", 2025, a, b, _p(a, b)) for a, b in itertools.combinations(sorted(SEEDS.values()), 2)],
                                  "league string, season bigint, team_low bigint, team_high bigint, Pred double")
    odds = _enumerate()
    for forecasts in (pairs, pairs.limit(0)):
        rows = {r.slot: r for r in brackets.tournament_replay(seeds, slots, results, forecasts).collect()}
        assert {r.league for r in rows.values()} == {"M"}
        assert {s: (r.strong_team_id, r.weak_team_id, r.winner_id) for s, r in rows.items()} == {
            "X06": (106, 107, 106), "R1X1": (101, 106, 101), "R1X2": (102, 105, None), "R1X3": (103, 104, None),
            "R1X4": (108, 109, 109), "R2X1": (101, 109, 109), "R2X2": (None, None, None), "R3X1": (109, None, None)}
        if forecasts is pairs:
            assert rows["R2X1"].winner_prob == pytest.approx(odds["R2X1", 109])
            best = max(SEEDS.values(), key=lambda t: odds["R3X1", t])
            assert (rows["R3X1"].pick_id, rows["R3X1"].winner_prob) == (best, None)
            assert rows["R3X1"].pick_prob == pytest.approx(odds["R3X1", best])
        else:
            assert {(r.winner_prob, r.pick_id, r.pick_prob) for r in rows.values()} == {(None, None, None)}


@pytest.mark.parametrize("n,r,p", [(3, 0.5, 2 / 3), (4, 0.6, 0.4), (5, 0.617, 0.267581), (6, 0.5, 0.3125), (7, -0.7, 0.079917)])
def test_correlation_p_value(spark, n, r, p):
    """For 1, 2 and 4 degrees of freedom the p-value has a closed form; the others are integrals of the t density."""
    found = spark.range(1).select(brackets._t_two_sided_p(F.lit(float(r)), F.lit(n)).alias("p")).first()["p"]
    assert found == pytest.approx(p, abs=2e-4)
