"""Forecast evaluation: Brier scores, reliability bins, per-seed scores and clipping."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.functions.expr import elo_win_prob

LS = ("league", "season")


def elo_forecast(labels: DataFrame, season_end: DataFrame) -> DataFrame:
    """Adds p, the lower id's Elo chance from season-end ratings (1500 when missing)."""
    lo = season_end.select(*LS, F.col("team_id").alias("team_low"), F.col("season_end_elo").alias("_el"))
    hi = season_end.select(*LS, F.col("team_id").alias("team_high"), F.col("season_end_elo").alias("_eh"))
    out = labels.join(lo, [*LS, "team_low"], "left").join(hi, [*LS, "team_high"], "left")
    return out.withColumn("p", elo_win_prob(F.col("_el"), F.col("_eh"))).drop("_el", "_eh")


def holdout_brier(scored: DataFrame) -> DataFrame:
    """Per league-season: n, Brier score, base rate and uncertainty b(1 - b)."""
    y = F.col("target_low_wins")
    agg = scored.groupBy(*LS).agg(F.count(F.lit(1)).alias("n"),
                                  F.avg((F.col("p") - y) * (F.col("p") - y)).alias("brier"),
                                  F.avg(y).alias("base_rate"))
    return agg.withColumn("uncertainty", F.col("base_rate") * (F.lit(1.0) - F.col("base_rate")))


def calibration_bins(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Reliability per league in equal bins (p = 1 in the last) and the count-weighted ECE.

    The ECE window runs over the binned table, at most ``bins`` rows per league.
    """
    b = F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("bigint")
    agg = scored.groupBy("league", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("count"), F.avg("p").alias("mean_pred"),
        F.avg("target_low_wins").alias("mean_outcome"))
    per = Window.partitionBy("league")
    gap = F.col("count") * F.abs(F.col("mean_pred") - F.col("mean_outcome"))
    return agg.withColumn("ece", F.sum(gap).over(per) / F.sum("count").over(per))


def brier_by_seed(scored: DataFrame, seed_nums: DataFrame) -> DataFrame:
    """Brier per seed of the lower-id team; rows without that seed are left out."""
    seeds = seed_nums.groupBy(*LS, "team_id").agg(F.min("seed_num").alias("seed_low")) \
        .withColumnRenamed("team_id", "team_low")
    y = F.col("target_low_wins")
    return scored.join(seeds, [*LS, "team_low"]).groupBy("league", "seed_low").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("p") - y) * (F.col("p") - y)).alias("brier"))


def clip_margin(gap):
    """Allowed distance from 0 and 1 for an absolute seed gap."""
    return F.when(gap >= 15, 0.005).when(gap >= 13, 0.01).when(gap >= 11, 0.015).otherwise(0.025)


def seed_aware_clip(parsed: DataFrame, seed_nums: DataFrame, default_seed: int = 8) -> DataFrame:
    """Clamp each prediction by the absolute seed gap of its pair (missing seed counts as 8)."""
    seeds = seed_nums.groupBy(*LS, "team_id").agg(F.min("seed_num").alias("seed"))
    lo = seeds.select(*LS, F.col("team_id").alias("team_low"), F.col("seed").alias("seed_low"))
    hi = seeds.select(*LS, F.col("team_id").alias("team_high"), F.col("seed").alias("seed_high"))
    out = parsed.join(lo, [*LS, "team_low"], "left").join(hi, [*LS, "team_high"], "left")
    gap = F.abs(F.coalesce(F.col("seed_low"), F.lit(default_seed)) - F.coalesce(F.col("seed_high"), F.lit(default_seed)))
    e = clip_margin(gap)
    p = F.col("Pred")
    clipped = F.when(p < e, e).when(p > F.lit(1.0) - e, F.lit(1.0) - e).otherwise(p)
    return out.select("ID", "seed_low", "seed_high", clipped.alias("clipped"))


def complete_predictions(requested: DataFrame, scored: DataFrame) -> DataFrame:
    """Every requested id with its scored probability, 0.5 where missing, null or NaN."""
    s = scored.groupBy("ID").agg(F.max("Pred").alias("_p"))
    out = requested.select("ID").join(s, "ID", "left")
    p = F.when(F.col("_p").isNull() | F.isnan("_p"), F.lit(0.5)).otherwise(F.col("_p"))
    return out.select("ID", p.alias("Pred"))
