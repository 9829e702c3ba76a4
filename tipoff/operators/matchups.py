"""Matchup reports: head-to-head comparisons, pair traces and the run dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.operators.features import FEATURE_NAMES

# Team-season statistics compared side by side.
H2H_STATS = ("season_end_elo", "win_rate", "avg_margin", "avg_pts_for", "avg_pts_against", "last5_win_rate",
             "off_rating", "def_rating", "net_rating", "sos", "quality", "pre_tourney_heat_5g", "ext_mean_rank",
             "seed_num")


def head_to_head(asked: DataFrame, team: DataFrame, seed_nums: DataFrame, probs: DataFrame) -> DataFrame:
    """Per asked (league, season, team_a, team_b): one row per statistic with both values and a - b,
    plus both win chances and the pick (the side with at least 0.5)."""
    seeds = seed_nums.groupBy("league", "season", "team_id").agg(F.min("seed_num").cast("double").alias("seed_num"))
    side = team.join(seeds, ["league", "season", "team_id"], "full")
    stats = F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("v")) for s in H2H_STATS])
    long = side.select("league", "season", "team_id", F.inline(stats))
    a = long.select("league", "season", F.col("team_id").alias("team_a"), "stat", F.col("v").alias("value_a"))
    b = long.select("league", "season", F.col("team_id").alias("team_b"), "stat", F.col("v").alias("value_b"))
    pairs = asked.select("league", "season", "team_a", "team_b").join(
        probs.select("season", "team_a", "team_b", F.col("p").alias("p_a")), ["season", "team_a", "team_b"], "left")
    stat_rows = pairs.select("league", "season", "team_a", "team_b", "p_a",
                             F.explode(F.array(*[F.lit(s) for s in H2H_STATS])).alias("stat"))
    out = (stat_rows.join(a, ["league", "season", "team_a", "stat"], "left")
           .join(b, ["league", "season", "team_b", "stat"], "left"))
    p_a = F.coalesce(F.col("p_a"), F.lit(0.5))
    return out.select("league", "season", "team_a", "team_b", "stat", "value_a", "value_b",
                      (F.col("value_a") - F.col("value_b")).alias("diff"), p_a.alias("p_a_wins"),
                      (F.lit(1.0) - p_a).alias("p_b_wins"),
                      F.when(p_a >= 0.5, F.col("team_a")).otherwise(F.col("team_b")).alias("pick"))


def pair_trace(ids: DataFrame, parsed: DataFrame, teams: DataFrame, team: DataFrame, pair_feats: DataFrame,
               quotes: DataFrame, preds: DataFrame) -> DataFrame:
    """Everything known about each traced pair id: names, both season rows, inputs, quotes, prediction.

    Quotes are gathered per (season, pair) with ``collect_list``; a pair
    meets a handful of times a season, so each list is small.  It is sorted.
    """
    names = teams.select(F.col("TeamID").alias("team_id"), F.col("TeamName").alias("name"))
    row_cols = [c for c in team.columns if c not in ("league", "season", "team_id")]
    rows = team.select("league", "season", "team_id", F.struct(*row_cols).alias("season_row"))
    q = quotes.where(F.col("team_low").isNotNull()).groupBy("season", "team_low", "team_high").agg(
        F.sort_array(F.collect_list(F.struct("game_id", "game_date", "provider", "spread", "over_under"))).alias("quotes"))
    base = ids.select("ID").join(parsed, "ID", "left")
    out = (base.join(names.withColumnRenamed("team_id", "team_low").withColumnRenamed("name", "name_low"), "team_low", "left")
           .join(names.withColumnRenamed("team_id", "team_high").withColumnRenamed("name", "name_high"), "team_high", "left")
           .join(rows.withColumnRenamed("team_id", "team_low").withColumnRenamed("season_row", "row_low"),
                 ["league", "season", "team_low"], "left")
           .join(rows.withColumnRenamed("team_id", "team_high").withColumnRenamed("season_row", "row_high"),
                 ["league", "season", "team_high"], "left")
           .join(pair_feats.select("ID", F.struct(*FEATURE_NAMES).alias("inputs")), "ID", "left")
           .join(q, ["season", "team_low", "team_high"], "left")
           .join(preds.select("ID", F.col("Pred").alias("prediction")), "ID", "left"))
    return out.select("ID", "league", "season", "team_low", "team_high", "name_low", "name_high", "row_low",
                      "row_high", "inputs", F.coalesce("quotes", F.array()).alias("quotes"), "prediction")


def run_health(run_id: str, mapping: DataFrame, completeness: DataFrame, contract: DataFrame) -> DataFrame:
    """One row per dashboard metric, stacked from three one-row reports (no joins)."""
    m = mapping.select(F.col("mapped_pct").cast("double").alias("match_rate"))
    c = completeness.groupBy().pivot("metric", ["total", "good"]).agg(F.first("value")).select(
        F.col("total").cast("double").alias("pairs"), F.lit(float(len(FEATURE_NAMES))).alias("features"),
        F.coalesce(F.try_divide(F.col("good"), F.col("total")) * 100.0, F.lit(0.0)).cast("double").alias("fully_populated_pct"),
        F.coalesce(F.try_divide(F.col("good"), F.col("total")), F.lit(0.0)).cast("double").alias("quality_pass_rate"))
    p = contract.select(F.col("rows").cast("double").alias("predictions"), F.col("min_pred").alias("pred_min"),
                        F.col("max_pred").alias("pred_max"), F.col("malformed").cast("double").alias("malformed_ids"))
    parts = [df.unpivot([], df.columns, "metric", "value") for df in (m, c, p)]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(F.lit(run_id).alias("run_id"), "metric", F.col("value").cast("double").alias("value"))
