"""Profiles, quantiles and searches on made-up rows."""

import numpy as np
import pytest

from tipoff.operators import checks, leaderboards
from tipoff.operators.quantiles import exact_quantiles


def test_quantiles_equal_interpolated_ones(spark):
    draw = np.random.default_rng(2)
    values = {"a": draw.normal(size=900).round(1), "b": draw.random(37), None: np.asarray([4.0, 1.0]), "c": np.full(200, 0.5), "d": np.asarray([7.0])}
    rows = [(key, float(v)) for key, own in values.items() for v in own] + [("a", None), ("e", None)]
    shares = (0.0, 0.25, 0.5, 0.9, 1.0)
    found = exact_quantiles(spark.createDataFrame(rows, "k string, v double").repartition(7), "k", "v", shares).collect()
    assert {row.k for row in found} == set(values)
    for row in found:
        assert row.quantiles == pytest.approx(np.quantile(values[row.k], shares).tolist())


def test_profile_of_leagues_and_total(spark):
    rows = [("M", 2025, 0.2), ("M", 2026, 0.4), ("M", 2026, None), (None, 2026, 0.9)]
    found = {(r.scope, r.league): r for r in checks.table_profile(spark.createDataFrame(rows, "league string, season bigint, Pred double")).collect()}
    assert set(found) == {("all", None), ("league", "M"), ("league", None)}
    total, men, unknown = found["all", None], found["league", "M"], found["league", None]
    assert (total.rows, total.non_null, total.nulls, total.min_season, total.max_season) == (4, 3, 1, 2025, 2026)
    assert (total.q25, total.median, total.q75) == pytest.approx((0.3, 0.4, 0.65))
    assert (men.median, men.mean, men.min, men.max) == pytest.approx((0.3, 0.3, 0.2, 0.4))
    assert unknown.stddev is None and unknown.median == 0.9
    empty = checks.table_profile(spark.createDataFrame([], "league string, season bigint, Pred double")).collect()
    assert [(r.scope, r.rows, r.median) for r in empty] == [("all", 0, None)]


def test_search_ignores_case_in_any_script_and_survives_bad_patterns(spark):
    teams = spark.createDataFrame([(7, "SÃO Paulo", "M"), (3, "Saint Paul (MN)", "W"), (5, None, "M")], "TeamID long, TeamName string, League string")
    terms = spark.createDataFrame([(t,) for t in ("são", "(", "paul", " 5 ", "nobody", "[")], "term string")
    found = {r.term: (r.team_id, r.match_count) for r in leaderboards.team_search(teams, terms).collect()}
    assert found == {"são": (7, 1), "(": (None, 0), "paul": (3, 2), " 5 ": (5, 1), "nobody": (None, 0), "[": (None, 0)}
