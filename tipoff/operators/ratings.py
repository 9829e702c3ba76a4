"""Team ratings: sequential Elo, surprise-weighted heat, snapshots and ridge quality.

Elo couples the two teams of every game and carries ratings across seasons,
so a league's games must be folded in order.  The fold runs as a
``mapInArrow`` over a league-partitioned, sorted stream: Spark does the
(spillable) sort, the Python side keeps one rating per team and sees the
games in Arrow batches, so memory is bounded by the number of teams, not
games.  Everything after the fold is window and aggregate work in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipoff.functions.expr import clamp

TS = ("league", "season", "team_id")


@dataclass(frozen=True)
class EloParams:
    k_factor: float = 20.0
    home_advantage: float = 100.0
    carry_over: float = 0.33
    base: float = 1500.0
    margin_scale: float = 25.0


ELO_SCHEMA = T.StructType([
    T.StructField("league", T.StringType()), T.StructField("season", T.LongType()),
    T.StructField("day_num", T.LongType()), T.StructField("game_key", T.StringType()),
    T.StructField("team_id", T.LongType()), T.StructField("elo_before", T.DoubleType()),
    T.StructField("elo_after", T.DoubleType()), T.StructField("expected_win_prob", T.DoubleType()),
    T.StructField("expected_margin", T.DoubleType()), T.StructField("actual_win", T.LongType()),
    T.StructField("actual_margin", T.DoubleType()), T.StructField("game_seq", T.LongType()),
])

ELO_COLUMNS = tuple(f.name for f in ELO_SCHEMA.fields if f.name != "game_seq")
HEAT_COLUMNS = ("heat_1g", "heat_3g", "heat_5g", "sw_heat_1g", "sw_heat_3g", "sw_heat_5g",
                "heat_volatility_5g")


def low_side_games(facts: DataFrame, max_day: int | None = None) -> DataFrame:
    """Each quality-passing game once, from the lower id's side, with venue sign h."""
    games = facts.where(F.col("row_quality_pass") & (F.col("team_id") == F.col("team_low")))
    if max_day is not None:
        games = games.where(F.col("day_num") <= max_day)
    venue = F.when(F.col("team_loc") == "H", 1.0).when(F.col("team_loc") == "A", -1.0).otherwise(0.0)
    return games.select(
        "league", "season", "day_num", "game_key", F.col("team_low").alias("low"),
        F.col("team_high").alias("high"), F.col("team_score").alias("low_score"),
        F.col("opp_score").alias("high_score"), F.col("win").alias("low_win"), venue.alias("h"))


def _elo_fold(params: EloParams):
    """The per-partition fold; self-contained so workers need no package import."""
    k, home, carry, base, scale = (params.k_factor, params.home_advantage, params.carry_over,
                                   params.base, params.margin_scale)

    def fold(batches):
        import math

        import numpy as np
        import pyarrow as pa

        ratings: dict = {}
        seq: dict = {}
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            cols = batch.to_pydict()
            league, season, day, key = cols["league"], cols["season"], cols["day_num"], cols["game_key"]
            low, high = cols["low"], cols["high"]
            ls, hs, yv, hv = cols["low_score"], cols["high_score"], cols["low_win"], cols["h"]
            out_before = np.empty(2 * n)
            out_after = np.empty(2 * n)
            out_p = np.empty(2 * n)
            out_em = np.empty(2 * n)
            out_win = np.empty(2 * n, dtype=np.int64)
            out_m = np.empty(2 * n)
            out_team = np.empty(2 * n, dtype=np.int64)
            out_seq = np.empty(2 * n, dtype=np.int64)
            played = np.asarray([team is not None for team in high])
            for i in range(n):
                lg, s = league[i], season[i]
                if high[i] is None:  # a team's rating so far, not a game
                    ratings[(lg, low[i])] = (ls[i], s)
                    continue
                rates = []
                for team in (low[i], high[i]):
                    state = ratings.get((lg, team))
                    if state is None:
                        r = base
                    elif state[1] != s:
                        r = base + carry * (state[0] - base)
                    else:
                        r = state[0]
                    rates.append(r)
                a, b = rates
                h = hv[i] or 0.0
                p = 1.0 / (1.0 + 10.0 ** (-(a - b + home * h) / 400.0))
                m = ls[i] - hs[i]
                y = yv[i]
                d = k * math.log(abs(m) + 1.0) * 2.2 / (0.001 * abs(a - b) + 2.2) * (y - p)
                ratings[(lg, low[i])] = (a + d, s)
                ratings[(lg, high[i])] = (b - d, s)
                g = seq.get(lg, 0)
                seq[lg] = g + 1
                j = 2 * i
                out_team[j], out_team[j + 1] = low[i], high[i]
                out_before[j], out_before[j + 1] = a, b
                out_after[j], out_after[j + 1] = a + d, b - d
                out_p[j], out_p[j + 1] = p, 1.0 - p
                out_em[j], out_em[j + 1] = scale * (2 * p - 1), scale * (2 * (1.0 - p) - 1)
                out_win[j], out_win[j + 1] = y, 1 - y
                out_m[j], out_m[j + 1] = m, -m
                out_seq[j] = out_seq[j + 1] = g
            pick, both = pa.array(np.repeat(np.flatnonzero(played), 2)), np.repeat(played, 2)
            yield pa.RecordBatch.from_arrays([
                batch.column("league").take(pick), batch.column("season").take(pick),
                batch.column("day_num").take(pick), batch.column("game_key").take(pick),
                *[pa.array(out[both]) for out in (out_team, out_before, out_after, out_p, out_em, out_win, out_m, out_seq)],
            ], names=[f.name for f in ELO_SCHEMA.fields])

    return fold


def elo_ratings(facts: DataFrame, params: EloParams = EloParams(), with_seq: bool = False,
                start: DataFrame | None = None) -> DataFrame:
    """Game-by-game Elo with margin scaling, venue and season carry-over; two rows per game.

    Adds ``heat_delta`` (margin above expectation) and ``sw_heat_delta``
    (weighted by the outcome's surprise).  ``game_seq``, the game's place in
    its league's order, is kept when ``with_seq`` is set; it breaks ties
    between repeated games in later windows.  ``start`` holds the teams' last
    rating (``elo``) and its ``season`` from games before all of ``facts``.
    """
    games = low_side_games(facts)
    if start is not None:  # such rows have one team only and come before all games of their season
        games = games.unionByName(start.select("league", "season", F.lit(-1).cast("bigint").alias("day_num"), F.col("team_id").alias("low"),
                                               F.col("elo").alias("low_score")), allowMissingColumns=True)
    ordered = (games.repartition("league")
               .sortWithinPartitions("league", "season", "day_num", "game_key", "low_score",
                                     "high_score"))
    elo = ordered.mapInArrow(_elo_fold(params), ELO_SCHEMA)
    heat = F.col("actual_margin") - F.col("expected_margin")
    q = clamp(F.when(F.col("actual_win") == 1, F.col("expected_win_prob"))
              .otherwise(F.lit(1.0) - F.col("expected_win_prob")), 0.02, 0.98)
    elo = elo.withColumn("heat_delta", heat).withColumn("sw_heat_delta", heat * -F.log2(q))
    cols = list(ELO_COLUMNS) + ["heat_delta", "sw_heat_delta"] + (["game_seq"] if with_seq else [])
    return elo.select(*cols)


def _team_order(seq: bool) -> list:
    order = [F.col("day_num"), F.col("game_key")]
    return order + [F.col("game_seq")] if seq else order


def rolling_heat(elo: DataFrame, keep_elo: bool = False) -> DataFrame:
    """Means of raw and weighted heat over the previous 1, 3 and 5 games of a team-season.

    The row itself is excluded; a team's first game gets nulls and its
    second a volatility of 0.  All frames share one window spec, so Spark
    evaluates them in a single sort of each team-season.
    """
    seq = "game_seq" in elo.columns
    w = Window.partitionBy(*TS).orderBy(*_team_order(seq))
    out = elo
    for n in (1, 3, 5):
        frame = w.rowsBetween(-n, -1)
        out = out.withColumn(f"heat_{n}g", F.avg("heat_delta").over(frame))
        out = out.withColumn(f"sw_heat_{n}g", F.avg("sw_heat_delta").over(frame))
    out = out.withColumn("heat_volatility_5g", F.stddev_pop("sw_heat_delta").over(w.rowsBetween(-5, -1)))
    keys = ["league", "season", "day_num", "game_key", "team_id"]
    if keep_elo:
        return out.select(*ELO_COLUMNS, "heat_delta", "sw_heat_delta", *HEAT_COLUMNS,
                          *(["game_seq"] if seq else []))
    return out.select(*keys, *HEAT_COLUMNS, *(["game_seq"] if seq else []))


def _last_key(seq: bool):
    parts = [F.col("day_num"), F.col("game_key")] + ([F.col("game_seq")] if seq else [])
    return F.struct(*parts)


def season_end_rating(elo: DataFrame, cutoff_day: int = 132) -> DataFrame:
    """Last ``elo_after`` of each team-season on or before the cutoff day."""
    seq = "game_seq" in elo.columns
    return (elo.where(F.col("day_num") <= cutoff_day).groupBy(*TS)
            .agg(F.max_by("elo_after", _last_key(seq)).alias("season_end_elo")))


def heat_snapshot(heat: DataFrame, cutoff_day: int = 132) -> DataFrame:
    """Each team's last heat row up to the cutoff, with trend and absolute 5-game heat."""
    seq = "game_seq" in heat.columns
    snap = F.struct(*[F.col(c) for c in ("heat_1g", "heat_3g", "heat_5g", "sw_heat_5g",
                                          "heat_volatility_5g")])
    last = (heat.where(F.col("day_num") <= cutoff_day).groupBy(*TS)
            .agg(F.max_by(snap, _last_key(seq)).alias("s")))
    return last.select(
        *TS, F.col("s.heat_1g").alias("pre_tourney_heat_1g"),
        F.col("s.heat_3g").alias("pre_tourney_heat_3g"),
        F.col("s.heat_5g").alias("pre_tourney_heat_5g"),
        F.col("s.sw_heat_5g").alias("pre_tourney_sw_heat_5g"),
        F.col("s.heat_volatility_5g").alias("pre_tourney_heat_volatility_5g"),
        (F.col("s.heat_5g") - F.col("s.heat_1g")).alias("heat_trend"),
        F.abs(F.col("s.heat_5g")).alias("abs_heat_5g"),
    )


def schedule_strength(facts: DataFrame, season_end: DataFrame, cutoff_day: int = 132) -> DataFrame:
    """Mean season-end Elo of the opponents met up to the cutoff day."""
    opp = season_end.select("league", "season", F.col("team_id").alias("opp_team_id"),
                            F.col("season_end_elo").alias("opp_elo"))
    rows = facts.where(F.col("day_num") <= cutoff_day).select(*TS, "opp_team_id")
    return (rows.join(opp, ["league", "season", "opp_team_id"], "left")
            .groupBy(*TS).agg(F.avg("opp_elo").alias("sos")))


def rating_history(elo: DataFrame, teams_to_trace: DataFrame) -> DataFrame:
    """Elo path of the listed (league, season, team_id) rows, with each team's final rating.

    The list is semi-joined first, so only traced teams reach the window.
    """
    seq = "game_seq" in elo.columns
    traced = elo.join(teams_to_trace.select(*TS).distinct(), list(TS), "left_semi")
    whole = Window.partitionBy(*TS).orderBy(*_team_order(seq)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    return traced.select(*TS, "day_num", "game_key", "elo_after",
                         F.last("elo_after").over(whole).alias("final_elo"))


# ---------------------------------------------------------------- ridge quality

@dataclass(frozen=True)
class QualityParams:
    alpha: float = 1.0
    recency_gamma: float = 0.5
    cutoff_day: int = 132
    min_games: int = 30


QUALITY_SCHEMA = "league string, season bigint, team_id bigint, quality double"
_VENUE = -1  # row/column id of the venue coefficient in the normal equations


def adjusted_quality(facts: DataFrame, params: QualityParams = QualityParams()) -> DataFrame:
    """Recency-weighted ridge strength per team and league-season.

    Minimises sum w*(m - q_low + q_high - beta*h)^2 + alpha*(|q|^2 + beta^2)
    per league-season with at least ``min_games`` games.  The normal
    equations X'WX and X'Wy are summed by a grouped aggregate over
    (group, row, column), so the shuffle carries at most teams^2 cells per
    group however many games it has; each group's small dense system is then
    solved in ``applyInPandas``.
    """
    games = low_side_games(facts, params.cutoff_day)
    stats = games.groupBy("league", "season").agg(F.count(F.lit(1)).alias("n_games"),
                                                  F.max("day_num").alias("max_day"))
    games = (games.join(stats.where(F.col("n_games") >= params.min_games), ["league", "season"])
             .withColumn("w", F.when(F.col("max_day") <= 0, F.lit(1.0)).otherwise(
                 F.exp(-params.recency_gamma * (F.lit(1.0) - F.col("day_num") / F.col("max_day")))))
             .withColumn("m", F.col("low_score") - F.col("high_score")))
    i, j, v = F.col("low"), F.col("high"), F.lit(_VENUE).cast("bigint")
    w, h, m = F.col("w"), F.col("h"), F.col("m")

    def cell(r, c, val):
        return F.struct(r.alias("r"), c.alias("c"), val.alias("v"))

    nul = F.lit(None).cast("bigint")
    cells = F.array(
        cell(i, i, w), cell(j, j, w), cell(i, j, -w), cell(j, i, -w),
        cell(i, v, w * h), cell(v, i, w * h), cell(j, v, -w * h), cell(v, j, -w * h),
        cell(v, v, w * h * h),
        cell(i, nul, w * m), cell(j, nul, -w * m), cell(v, nul, w * h * m),
    )
    sums = (games.select("league", "season", F.inline(cells))
            .groupBy("league", "season", "r", "c").agg(F.sum("v").alias("v")))
    alpha = params.alpha
    _VENUE_ID = _VENUE

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        import numpy as np
        import pandas as pd

        rows = pdf["r"].to_numpy(dtype=np.int64)
        cols = pdf["c"].to_numpy(dtype=float)
        vals = pdf["v"].to_numpy(dtype=float)
        ids = np.unique(rows)
        size = len(ids)
        rhs = np.isnan(cols)
        a = np.zeros((size, size))
        y = np.zeros(size)
        y[np.searchsorted(ids, rows[rhs])] = vals[rhs]
        a[np.searchsorted(ids, rows[~rhs]), np.searchsorted(ids, cols[~rhs].astype(np.int64))] = vals[~rhs]
        a += alpha * np.eye(size)
        theta = np.linalg.solve(a, y)
        keep = ids != _VENUE_ID
        return pd.DataFrame({
            "league": pdf["league"].iloc[0], "season": int(pdf["season"].iloc[0]),
            "team_id": ids[keep], "quality": theta[keep]})

    return sums.groupBy("league", "season").applyInPandas(solve, QUALITY_SCHEMA)


def quality_rank(quality: DataFrame) -> DataFrame:
    """Descending rank of quality per league-season; ties take the truncated average rank."""
    order = Window.partitionBy("league", "season").orderBy(F.col("quality").desc())
    tied = Window.partitionBy("league", "season", "quality")
    r = F.rank().over(order)
    k = F.count(F.lit(1)).over(tied)
    return quality.select(*TS, "quality",
                          F.floor(r + (k - 1) / F.lit(2.0)).cast("bigint").alias("quality_rank"))
