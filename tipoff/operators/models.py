"""Win-probability models: boosted trees, logistic regression, blend and calibration.

One model pair per league.  Training sets are tournament pairs (small next to the rating
inputs), so each league is fitted in one group of a job.  Models stay in a table, one row a
league, and meet the pairs that they score in the tasks.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipoff.operators import boosting, logistic
from tipoff.operators.evaluation import clip_margin
from tipoff.operators.features import FEATURE_NAMES

MODELS_SCHEMA = ("league string, n_train bigint, trees binary, logistic binary, importances array<double>, trees_brier double, "
                 "logistic_brier double")


@dataclass(frozen=True)
class TreeParams:
    trees_men: int = 500
    trees_women: int = 400
    max_depth: int = 4
    step_size: float = 0.03
    subsample: float = 0.8
    column_sample: float = 0.6
    min_child: int = 5
    seed: int = 42

    def trees_for(self, league: str) -> int:
        return self.trees_women if league.startswith("W") else self.trees_men


@dataclass(frozen=True)
class BlendParams:
    tree_weight: float = 0.7
    inverse_strength: float = 0.5
    trees: TreeParams = field(default_factory=TreeParams)


def input_list(features=FEATURE_NAMES) -> Column:
    """The model's inputs as one array, null and NaN as 0."""
    return F.array(*[F.nanvl(F.coalesce(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0)) for name in features])


def fit_models(training: DataFrame, params: BlendParams = BlendParams()) -> DataFrame:
    """Both models of every league, each league's fit a group of one job.

    Returns one row per league of ``training``: the fitted models (null without rows or with one
    class), labelled rows, gains of the trees' inputs and each model's Brier score on its own rows.
    """
    def fit(group: pd.DataFrame) -> pd.DataFrame:
        league, known = group["league"].iloc[0], group[group["target_low_wins"].notna()]
        row = {"league": league, "n_train": len(known), "trees": None, "logistic": None, "importances": None,
               "trees_brier": None, "logistic_brier": None}
        labels = known["target_low_wins"].to_numpy(dtype=float)
        if len(labels) and labels.min() < labels.max():
            # A fixed order, so that the trees do not depend on partitions.
            inputs = np.stack(known["inputs"].to_numpy())
            order = np.lexsort((labels, *inputs.T))
            inputs, labels, p = inputs[order], labels[order], params.trees
            trees = boosting.grow(inputs, labels, p.trees_for(league), p.max_depth, p.step_size, p.subsample,
                                  p.column_sample, p.min_child, p.seed)
            steady = logistic.fit(inputs, labels, params.inverse_strength)
            row |= {"trees": pickle.dumps(trees), "logistic": pickle.dumps(steady), "importances": trees.importances,
                    "trees_brier": np.mean((trees.probability(inputs) - labels) ** 2),
                    "logistic_brier": np.mean((steady.probability(inputs) - labels) ** 2)}
        return pd.DataFrame([row])

    rows = training.where(F.col("league").isNotNull()).select("league", "target_low_wins", input_list().alias("inputs"))
    # A stated count keeps the few, costly groups apart; by size alone they would be merged into one task.
    return rows.repartition(64, "league").groupBy("league").applyInPandas(fit, MODELS_SCHEMA)


def blend_scores(pairs: DataFrame, models: DataFrame, params: BlendParams = BlendParams(), out: str = "raw_pred",
                 parts: int = 32) -> DataFrame:
    """Adds ``out`` = w * trees + (1 - w) * logistic to every pair, a missing model counting as 0.5.

    All leagues are scored in one pass: each league's pairs are dealt into ``parts`` and every
    part meets a copy of the league's models.
    """
    weight, columns = params.tree_weight, pairs.columns

    def scored(rows: pa.Table, fitted: pa.Table) -> pa.Table:
        found = np.full(len(rows), 0.5)
        if len(rows) and len(fitted):
            inputs = np.asarray(rows.column("model_inputs").to_pylist(), dtype=float)
            members = [fitted.column(name)[0].as_py() for name in ("trees", "logistic")]
            each = [pickle.loads(m).probability(inputs) if m else 0.5 for m in members]
            found = weight * each[0] + (1 - weight) * each[1] + np.zeros(len(rows))
        return rows.select(columns).append_column(out, pa.array(found, pa.float64()))

    dealt = pairs.withColumns({"model_inputs": input_list(),
                               "model_part": F.pmod(F.xxhash64("season", "team_low", "team_high"), F.lit(parts))})
    copies = models.select("league", "trees", "logistic", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
                           .alias("model_part"))
    keys = ("league", "model_part")
    schema = T.StructType([*pairs.schema.fields, T.StructField(out, T.DoubleType())])
    return dealt.groupBy(*keys).cogroup(copies.groupBy(*keys)).applyInArrow(scored, schema)


FOLD_SEASONS = tuple(range(2019, 2026))


def isotonic_knots(preds: DataFrame, min_rows: int = 20, lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Per league: the monotone fit at every distinct raw score, values bounded to [lo, hi].

    A league has some dozens of scored pairs a season, so each fit is a group of one job.
    """
    def fit(group: pd.DataFrame) -> pd.DataFrame:
        if len(group) < min_rows:
            return pd.DataFrame(columns=["league", "knot_x", "knot_y"])
        scores, place = np.unique(group["raw_pred"].to_numpy(), return_inverse=True)
        pools = []
        for wins, count in zip(np.bincount(place, group["label"]), np.bincount(place)):
            pools.append([wins, count, 1])
            # Scores whose outcome rates fall are pooled with those before them.
            while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
                last = pools.pop()
                pools[-1] = [x + y for x, y in zip(pools[-1], last)]
        rates = np.repeat([wins / count for wins, count, _ in pools], [size for *_, size in pools])
        return pd.DataFrame({"league": group["league"].iloc[0], "knot_x": scores, "knot_y": rates.clip(lo, hi)})

    rows = preds.where(F.col("league").isNotNull()).select("league", "raw_pred", F.col("target_low_wins").cast("double").alias("label"))
    return rows.groupBy("league").applyInPandas(fit, "league string, knot_x double, knot_y double")


CALIBRATION_BUCKETS = 1024


def calibration_segments(knots: DataFrame, buckets: int = CALIBRATION_BUCKETS) -> DataFrame:
    """A league's knots as half-open segments [lo, hi) with end values, one row per bucket touched.

    Scores are probabilities, so [0, 1] is cut into ``buckets`` equal buckets;
    a segment is repeated for every bucket it overlaps (at most the knots plus
    the buckets per league).  Below the first knot and from the last knot on,
    the segment is flat.
    """
    w = Window.partitionBy("league").orderBy("knot_x")
    k = knots.select("league", "knot_x", "knot_y",
                     F.lead("knot_x").over(w).alias("next_x"), F.lead("knot_y").over(w).alias("next_y"),
                     F.row_number().over(w).alias("i"))
    inner = k.select("league", F.col("knot_x").alias("lo"), F.coalesce("next_x", F.lit(2.0)).alias("hi"),
                     F.col("knot_y").alias("y_lo"), F.coalesce("next_y", "knot_y").alias("y_hi"))
    first = k.where(F.col("i") == 1).select("league", F.lit(-1.0).alias("lo"), F.col("knot_x").alias("hi"),
                                             F.col("knot_y").alias("y_lo"), F.col("knot_y").alias("y_hi"))
    segs = inner.unionByName(first)

    def bucket(c):
        return F.least(F.greatest(F.floor(c * buckets), F.lit(0)), F.lit(buckets - 1)).cast("int")

    return segs.withColumn("_bucket", F.explode(F.sequence(bucket(F.col("lo")), bucket(F.col("hi")))))


def calibrate(df: DataFrame, knots: DataFrame, col: str = "raw_pred", out: str = "calibrated",
              buckets: int = CALIBRATION_BUCKETS) -> DataFrame:
    """Linear interpolation between a league's knots, flat beyond the ends; unchanged without knots.

    An equi-join on (league, score bucket) finds each score's segment, so no
    knot table passes through the driver and the scored side is never
    gathered by league.
    """
    segs = calibration_segments(knots, buckets).select(
        F.col("league").alias("_sl"), F.col("_bucket").alias("_sb"), F.col("lo").alias("_lo"),
        F.col("hi").alias("_hi"), F.col("y_lo").alias("_ylo"), F.col("y_hi").alias("_yhi"))
    x = F.col(col)
    keyed = df.withColumn("_bucket", F.least(F.greatest(F.floor(x * buckets), F.lit(0)),
                                             F.lit(buckets - 1)).cast("int"))
    joined = keyed.join(segs, (F.col("league") == F.col("_sl")) & (F.col("_bucket") == F.col("_sb"))
                        & (F.col("_lo") <= x) & (x < F.col("_hi")), "left")
    lo, hi, ylo, yhi = F.col("_lo"), F.col("_hi"), F.col("_ylo"), F.col("_yhi")
    flat = (hi <= lo) | (lo < 0) | (hi > 1.5)
    interp = F.when(flat, ylo).otherwise(ylo + (yhi - ylo) * (x - lo) / (hi - lo))
    value = F.when(F.col("_sl").isNotNull(), interp).otherwise(x)
    return joined.select(*df.columns, value.alias(out))


def seed_clip(p, seed_low, seed_high, default_seed: int = 8):
    gap = F.abs(F.coalesce(seed_low, F.lit(default_seed)) - F.coalesce(seed_high, F.lit(default_seed)))
    e = clip_margin(gap)
    return F.when(p < e, e).when(p > F.lit(1.0) - e, F.lit(1.0) - e).otherwise(p)


def score_pairs(features: DataFrame, models: DataFrame, knots: DataFrame, params: BlendParams = BlendParams()) -> DataFrame:
    """Per requested id: blend, calibrate, clip by seed gap.

    A league without a model has no calibration either, so its ids keep 0.5.
    """
    scored = calibrate(blend_scores(features, models, params), knots)
    return scored.select("ID", seed_clip(F.col("calibrated"), F.col("seed_low"), F.col("seed_high")).alias("Pred"))


def model_fit_summary(models: DataFrame, member: str = "trees") -> DataFrame:
    """Per league: model present, training rows and Brier on its own training rows."""
    return models.select("league", F.col(member).isNotNull().alias("model_present"), "n_train",
                         F.col(f"{member}_brier").alias("train_brier"))


def feature_importance(models: DataFrame, features=FEATURE_NAMES) -> DataFrame:
    """Normalised tree importances per league, six decimals, rank 1 = largest (ties by name)."""
    total = F.aggregate("importances", F.lit(0.0), lambda x, y: x + y)
    gains = models.select("league", F.when(total > 0, total).otherwise(1.0).alias("total"),
                          F.posexplode("importances").alias("place", "gain"))
    named = gains.select("league", F.get(F.array(*map(F.lit, features)), F.col("place")).alias("feature"),
                         F.round(F.col("gain") / F.col("total"), 6).alias("importance"))
    w = Window.partitionBy("league").orderBy(F.col("importance").desc(), F.col("feature"))
    return named.withColumn("rank", F.row_number().over(w).cast("bigint"))
