"""Walk-forward trials: every fit of every league, fold and setting in one Spark job.

A trial is one way to fit the blended model (its inputs and tree settings).  Each season
to forecast is a fold: the model learns from earlier seasons of the league and scores that
season.  A fold's pairs are few (some dozens a season), so fits are groups of one job.
Trials that differ little share a group and are fitted together, which is faster than one
by one; leagues, folds and groups of trials spread over the cluster.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.operators import boosting, logistic
from tipoff.operators.features import FEATURE_NAMES
from tipoff.operators.models import FOLD_SEASONS, BlendParams, TreeParams, input_list

#: Tree settings that the grid search tries, in order; the first named varies slowest.
GRID_TREES = (300, 500, 700)
GRID_DEPTHS = (3, 4, 5, 6)
GRID_RATES = (0.02, 0.04, 0.06)
GRID_MIN_CHILD = (1, 3, 5)

#: Most trials that one task fits at once: more would leave cores idle when there are few leagues.
FITTED_TOGETHER = 11

SCORES_SCHEMA = ("league string, fold_season bigint, trial int, n_trees bigint, team_low bigint, team_high bigint, "
                 "target_low_wins bigint, raw_pred double")


@dataclass(frozen=True)
class Trial:
    """``tree_counts``: score with so many of the first trees, each count by itself; none: the league's own count."""

    params: BlendParams = field(default_factory=BlendParams)
    features: tuple = FEATURE_NAMES
    tree_counts: tuple = ()


def alike(trials: list[Trial], most: int = FITTED_TOGETHER) -> list[list[int]]:
    """Places of trials that can be fitted together: they take equally many inputs and draw the same rows."""
    found = defaultdict(list)
    for number, trial in enumerate(trials):
        shared = replace(trial.params.trees, step_size=0.0, min_child=0)
        found[shared, len(trial.features), trial.tree_counts].append(number)
    return [numbers[at:at + most] for numbers in found.values() for at in range(0, len(numbers), most)]


def fold_scores(training: DataFrame, trials: list[Trial], folds=FOLD_SEASONS, min_rows: int = 50,
                asked: DataFrame | None = None) -> DataFrame:
    """Raw blended predictions of every fold season under every trial (``trial`` is its place in the list).

    Each season's own pairs are scored, or the pairs of ``asked`` (with the same inputs) if given.
    A fold is left out if it has under ``min_rows`` earlier pairs, or if these hold one class only.
    """
    sets = alike(trials)

    def fit_and_score(group: pd.DataFrame) -> pd.DataFrame:
        league, season, numbers = group["league"].iloc[0], group["fold_season"].iloc[0], sets[group["trial_set"].iloc[0]]
        old = ~group["is_asked"]
        asked = group[~old]
        labels = group.loc[old, "target_low_wins"].to_numpy(dtype=float)
        if len(labels) < min_rows or asked.empty or labels.min() == labels.max():
            return pd.DataFrame(columns=["league", "fold_season", "trial", "n_trees", "team_low", "team_high",
                                         "target_low_wins", "raw_pred"])
        inputs, new = (np.stack(part["inputs"].to_numpy()) for part in (group[old], asked))
        order = np.lexsort((labels, *inputs.T))
        inputs, labels = inputs[order], labels[order]
        first = trials[numbers[0]]
        trees = first.params.trees
        counts = first.tree_counts or (trees.trees_for(league),)
        columns = np.array([[FEATURE_NAMES.index(name) for name in trials[number].features] for number in numbers])
        settings = [trials[number].params.trees for number in numbers]
        fitted = boosting.grow_together(inputs, labels, columns, max(counts), trees.max_depth, [s.step_size for s in settings],
                                        trees.subsample, trees.column_sample, [s.min_child for s in settings], trees.seed)
        scores = []
        for number, own, model in zip(numbers, columns, fitted):
            params = trials[number].params
            steady = logistic.fit(inputs[:, own], labels, params.inverse_strength).probability(new[:, own])
            scores += [pd.DataFrame({
                "league": league, "fold_season": season, "trial": number, "n_trees": count, "team_low": asked["team_low"],
                "team_high": asked["team_high"], "target_low_wins": asked["target_low_wins"],
                "raw_pred": params.tree_weight * model.probability(new[:, own], count) + (1 - params.tree_weight) * steady})
                for count in counts]
        return pd.concat(scores)

    def inputs_of(pairs: DataFrame) -> DataFrame:
        return pairs.where(F.col("league").isNotNull()).select(
            "league", "season", "team_low", "team_high", "target_low_wins", input_list().alias("inputs"))

    known = inputs_of(training.where(F.col("target_low_wins").isNotNull()))
    wanted = known if asked is None else inputs_of(asked.withColumn("target_low_wins", F.lit(None).cast("bigint")))
    later = F.filter(F.array(*[F.lit(s).cast("bigint") for s in folds]), lambda s: s > F.col("season"))
    dealt = (known.withColumn("is_asked", F.lit(False)).withColumn("fold_season", F.explode(later))
             .unionByName(wanted.where(F.col("season").isin(*folds)).withColumn("is_asked", F.lit(True))
                          .withColumn("fold_season", F.col("season").cast("bigint")))) \
        .withColumn("trial_set", F.explode(F.sequence(F.lit(0), F.lit(len(sets) - 1))))
    # A stated count keeps the few, costly groups apart; by size alone they would be merged into one task.
    keys = ["league", "fold_season", "trial_set"]
    return dealt.repartition(4 * len(folds) * len(trials), *keys).groupBy(*keys).applyInPandas(fit_and_score, SCORES_SCHEMA)


def mean_brier(scores: DataFrame) -> DataFrame:
    """Unweighted mean of the folds' Brier scores per league, trial and number of trees."""
    error = F.pow(F.col("raw_pred") - F.col("target_low_wins"), 2)
    return (scores.groupBy("league", "trial", "n_trees", "fold_season").agg(F.avg(error).alias("brier"))
            .groupBy("league", "trial", "n_trees").agg(F.avg("brier").alias("brier")))


def grid_search(training: DataFrame, folds=FOLD_SEASONS, tree_counts=GRID_TREES, depths=GRID_DEPTHS, rates=GRID_RATES,
                min_child=GRID_MIN_CHILD) -> DataFrame:
    """Walk-forward Brier of every tree setting; ``best`` marks the first lowest one of each league.

    A smaller number of trees is the beginning of a larger fit with the same other settings,
    so each fit is scored at every asked number.  A league without any fold has a Brier of 1.
    """
    settings = [(depth, rate, child) for depth in depths for rate in rates for child in min_child]
    trials = [Trial(BlendParams(trees=TreeParams(max_depth=d, step_size=r, min_child=c)), tree_counts=tuple(tree_counts))
              for d, r, c in settings]
    spark = training.sparkSession
    grid = spark.createDataFrame(
        [(place * len(settings) + number, number, count, *setting) for place, count in enumerate(tree_counts)
         for number, setting in enumerate(settings)],
        "place int, trial int, n_trees bigint, max_depth bigint, rate double, min_child_weight bigint")
    found = mean_brier(fold_scores(training, trials, folds))
    leagues = training.select("league").where(F.col("league").isNotNull()).distinct()
    asked = leagues.withColumn("trial", F.explode(F.sequence(F.lit(0), F.lit(len(settings) - 1)))).join(grid, "trial")
    rows = asked.join(found, ["league", "trial", "n_trees"], "left").withColumn("cv_brier", F.coalesce("brier", F.lit(1.0)))
    first = F.row_number().over(Window.partitionBy("league").orderBy("cv_brier", "place")) == 1
    return rows.select("league", "n_trees", "max_depth", "rate", "min_child_weight", "cv_brier", first.alias("best"))


def feature_ablation(training: DataFrame, params: BlendParams = BlendParams(), features=FEATURE_NAMES,
                     folds=FOLD_SEASONS) -> DataFrame:
    """Walk-forward Brier without each input, against all inputs; a positive ``delta`` means that the input helps."""
    trials = [Trial(params, tuple(features))] + [Trial(params, tuple(f for f in features if f != out)) for out in features]
    briers = mean_brier(fold_scores(training, trials, folds)).groupBy("league").agg(
        F.map_from_entries(F.collect_list(F.struct("trial", "brier"))).alias("by_trial"))
    named = briers.select("league", F.col("by_trial")[0].alias("baseline_brier"), "by_trial",
                          F.posexplode(F.array(*map(F.lit, features))).alias("place", "feature"))
    without = F.element_at("by_trial", F.col("place") + 1)
    return named.select("league", "feature", "baseline_brier", without.alias("brier_without"),
                        (without - F.col("baseline_brier")).alias("delta"))


def walk_forward(training: DataFrame, params: BlendParams = BlendParams(), folds=FOLD_SEASONS, min_rows: int = 50,
                 asked: DataFrame | None = None) -> DataFrame:
    """Raw blended predictions of each fold season, or its ``asked`` pairs, from a model of earlier seasons only."""
    return fold_scores(training, [Trial(params)], folds, min_rows, asked).drop("trial", "n_trees")
