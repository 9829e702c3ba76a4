"""Models, blend and calibration on small made-up training tables."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import functions as F

from tipoff.operators import boosting, logistic, models, trials
from tipoff.operators.features import FEATURE_NAMES
from tipoff.plans import modeling


def _training(spark, n=240, seed=7):
    """Made-up pairs: the label follows the first two inputs plus noise; some inputs are null."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, len(FEATURE_NAMES)))
    y = (x[:, 0] + 0.5 * x[:, 1] + rng.normal(scale=0.7, size=n) > 0).astype(int)
    rows = []
    for i in range(n):
        vals = [None if (i % 17 == 0 and j == 5) else float(v) for j, v in enumerate(x[i])]
        rows.append(("M", 2010 + i % 12, i, 100000 + i, int(y[i]), *vals))
    schema = "league string, season bigint, team_low bigint, team_high bigint, target_low_wins bigint, " + ", ".join(f"{c} double" for c in FEATURE_NAMES)
    return spark.createDataFrame(rows, schema)


def test_models_beat_the_base_rate_on_held_out_pairs(spark):
    df = _training(spark, n=900)
    fitted = models.fit_models(df.where("season < 2019"), models.BlendParams(trees=models.TreeParams(150, 150)))
    for weight in (0, 1):
        scored = models.blend_scores(df.where("season >= 2019"), fitted, models.BlendParams(weight))
        brier, base = scored.agg(F.avg(F.pow(F.col("raw_pred") - F.col("target_low_wins"), 2)), F.avg("target_low_wins")).first()
        assert brier < 0.8 * base * (1 - base)


def test_summary_scores_models_on_their_own_rows(spark):
    df = _training(spark)
    fitted = models.fit_models(df, models.BlendParams(trees=models.TreeParams(40, 40))).cache()
    for member, weight in (("trees", 1), ("logistic", 0)):
        row = models.model_fit_summary(fitted, member).first()
        scored = models.blend_scores(df, fitted, models.BlendParams(weight))
        brier, base = scored.agg(F.avg(F.pow(F.col("raw_pred") - F.col("target_low_wins"), 2)), F.avg("target_low_wins")).first()
        assert (row.league, row.model_present, row.n_train) == ("M", True, 240)
        assert row.train_brier == pytest.approx(brier) and brier < base * (1 - base)
    gains = models.feature_importance(fitted).orderBy("rank").collect()
    assert gains[0].feature == FEATURE_NAMES[0] and sum(r.importance for r in gains) == pytest.approx(1, abs=1e-4)
    assert [r.rank for r in gains] == list(range(1, len(FEATURE_NAMES) + 1))


def test_no_model_for_one_class_or_no_rows(spark):
    df = _training(spark)
    fitted = models.fit_models(df.withColumn("target_low_wins", F.lit(1).cast("bigint")))
    assert [(r.league, r.trees, r.logistic, r.n_train) for r in fitted.collect()] == [("M", None, None, 240)]
    assert models.fit_models(df.limit(0)).count() == 0
    asked = df.unionByName(df.withColumn("league", F.lit(None).cast("string")))
    scored = models.blend_scores(asked, fitted)
    assert scored.select(df.columns).exceptAll(asked).count() == 0 and scored.count() == 480
    assert [r[0] for r in scored.select("raw_pred").distinct().collect()] == [0.5]


def test_blend_counts_missing_member_as_half(spark):
    df = _training(spark)
    fitted = models.fit_models(df, models.BlendParams(trees=models.TreeParams(3, 3)))
    key = ["team_low", "raw_pred"]
    steady = dict(map(tuple, models.blend_scores(df, fitted, models.BlendParams(0)).select(key).collect()))
    alone = models.blend_scores(df, fitted.withColumn("trees", F.lit(None).cast("binary"))).select(key).collect()
    assert len(alone) == 240 and all(p == pytest.approx(0.7 * 0.5 + 0.3 * steady[team]) for team, p in alone)


def test_isotonic_worked_example(spark):
    preds = spark.createDataFrame(
        [("M", 0.1, 0), ("M", 0.2, 0), ("M", 0.4, 1), ("M", 0.5, 0), ("M", 0.8, 1)],
        "league string, raw_pred double, target_low_wins bigint")
    knots = models.isotonic_knots(preds, min_rows=1)
    got = sorted((r["knot_x"], r["knot_y"]) for r in knots.collect())
    assert [x for x, _ in got] == [0.1, 0.2, 0.4, 0.5, 0.8]
    assert [y for _, y in got] == pytest.approx([0.01, 0.01, 0.5, 0.5, 0.99])
    asked = spark.createDataFrame([("M", 0.3), ("M", 0.05), ("M", 0.95), ("W", 0.3), ("M", None)],
                                  "league string, raw_pred double")
    out = {(r["league"], r["raw_pred"]): r["calibrated"] for r in models.calibrate(asked, knots).collect()}
    assert out[("M", 0.3)] == pytest.approx(0.255)
    assert out[("M", 0.05)] == pytest.approx(0.01)
    assert out[("M", 0.95)] == pytest.approx(0.99)
    assert out[("W", 0.3)] == pytest.approx(0.3)
    assert out[("M", None)] is None


def test_isotonic_skips_small_leagues(spark):
    preds = spark.createDataFrame([("M", 0.1, 0), ("M", 0.9, 1)], "league string, raw_pred double, "
                                                                   "target_low_wins bigint")
    assert models.isotonic_knots(preds).count() == 0


def test_isotonic_equals_the_library_fit_in_as_many_jobs_for_any_number_of_leagues(spark):
    rng, tracker = np.random.default_rng(5), spark.sparkContext.statusTracker()
    scores = rng.uniform(0, 1, 400).round(2)
    rows = [(f"M{i % 5}", float(x), int(rng.random() < x)) for i, x in enumerate(scores)]
    preds = spark.createDataFrame(rows, "league string, raw_pred double, target_low_wins bigint").cache()
    preds.count()
    jobs, found = [], []
    for group, some in (("one league", preds.where("league = 'M0'")), ("all leagues", preds)):
        spark.sparkContext.setJobGroup(group, group)
        found = models.isotonic_knots(some).collect()
        jobs.append(len(tracker.getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1]
    data = preds.where("league = 'M3'").select(F.col("raw_pred").alias("features"), F.col("target_low_wins").cast("double").alias("label"))
    expected = {r.features: min(max(r.prediction, 0.01), 0.99) for r in IsotonicRegression().fit(data).transform(data).collect()}
    assert {r.knot_x: r.knot_y for r in found if r.league == "M3"} == pytest.approx(expected)


def test_first_split_is_the_best_of_all(spark):
    """Against a plain search over every input and threshold, with empty bins and nodes that can't split."""
    rng = np.random.default_rng(2)
    inputs = np.column_stack([rng.integers(0, 6, 90), rng.normal(size=90).round(1), np.zeros(90)]).astype(float)
    labels = (inputs[:, 0] + rng.normal(size=90) > 3).astype(float)
    model = boosting.grow(inputs, labels, 1, 6, 0.1, 1.1, 1.0, 8, 0)
    slope, curve = labels - labels.mean(), labels.mean() * (1 - labels.mean())

    def gain(feature, threshold):
        left = inputs[:, feature] <= threshold
        if min(left.sum(), (~left).sum()) < 8:
            return 0
        return sum(slope[side].sum() ** 2 / (curve * side.sum() + 1) for side in (left, ~left)) - slope.sum() ** 2 / (curve * 90 + 1)

    best = max(gain(f, t) for f in range(3) for t in np.unique(np.quantile(inputs[:, f], np.linspace(0, 1, 65)[1:-1])))
    assert gain(model.features[0, 0], model.thresholds[0, 0]) == pytest.approx(best) and best > 0
    assert model.probability(inputs).std() > 0


@pytest.mark.parametrize("depth", [1, 4])
def test_models_fitted_together_equal_models_fitted_alone(depth):
    rng = np.random.default_rng(4)
    inputs = np.column_stack([rng.normal(size=(300, 25)), rng.integers(0, 4, 300), np.zeros(300)]).astype(float)
    labels = (inputs[:, 0] + inputs[:, 25] + rng.normal(size=300) > 1).astype(float)
    columns = np.array([[c for c in range(27) if c != out] for out in range(27)])
    rates, fewest = np.linspace(0.02, 0.2, 27), [1 + out % 9 for out in range(27)]
    together = boosting.grow_together(inputs, labels, columns, 8, depth, rates, 0.8, 0.6, fewest, 42)
    for own, rate, few, model in zip(columns, rates, fewest, together):
        alone = boosting.grow(inputs[:, own], labels, 8, depth, rate, 0.8, 0.6, few, 42)
        for name in ("base", "features", "thresholds", "leaves", "importances"):
            assert np.array_equal(getattr(model, name), getattr(alone, name))


def test_ablation_fits_trials_of_one_size_together():
    names = FEATURE_NAMES[:5]
    ablation = [trials.Trial(features=names)] + [trials.Trial(features=tuple(f for f in names if f != out)) for out in names]
    assert trials.alike(ablation, 3) == [[0], [1, 2, 3], [4, 5]]


def test_walk_forward_never_sees_its_own_season(spark):
    df = _training(spark, n=480)
    params = models.BlendParams(trees=models.TreeParams(trees_men=3, trees_women=3))
    walk = trials.walk_forward(df, params, folds=(2019, 2020, 2021), min_rows=50)
    rows = walk.collect()
    assert {r["fold_season"] for r in rows} == {2019, 2020, 2021}
    expected = df.where(F.col("season").isin(2019, 2020, 2021)).count()
    assert len(rows) == expected
    assert all(0.0 <= r["raw_pred"] <= 1.0 for r in rows)


def test_calibration_join_equals_linear_interpolation(spark):
    rng = np.random.default_rng(3)
    xs = np.unique(np.concatenate([rng.uniform(0.05, 0.95, 60), [0.25, 0.5, 0.5 + 1 / 1024]]))
    ys = np.clip(np.sort(rng.uniform(0, 1, len(xs))), 0.01, 0.99)
    knots = spark.createDataFrame([("M", float(a), float(b)) for a, b in zip(xs, ys)],
                                  "league string, knot_x double, knot_y double")
    asked = np.concatenate([rng.uniform(0, 1, 500), xs, [0.0, 1.0, 0.25, 0.5]])
    df = spark.createDataFrame([("M", float(a)) for a in asked], "league string, raw_pred double")
    got = sorted((r["raw_pred"], r["calibrated"]) for r in models.calibrate(df, knots).collect())
    assert len(got) == len(asked)
    for x, y in got:
        assert y == pytest.approx(float(np.interp(x, xs, ys)), abs=1e-12)


def test_logistic_equals_the_library_fit(spark):
    rows = _training(spark).select("target_low_wins", models.input_list().alias("inputs")).collect()
    inputs, labels = np.array([r.inputs for r in rows]), np.array([float(r.target_low_wins) for r in rows])
    data = spark.createDataFrame([(float(y), Vectors.dense(x)) for x, y in zip(inputs, labels)], ["label", "features"])
    model = LogisticRegression(regParam=2 / len(labels), standardization=True, maxIter=200, tol=1e-9).fit(data)
    expected = [r.probability[1] for r in model.transform(data).collect()]
    assert logistic.fit(inputs, labels, 0.5).probability(inputs) == pytest.approx(expected, abs=1e-4)


def test_grid_search_scores_each_setting_as_its_own_fit(spark):
    df = _training(spark, n=480)
    grid = trials.grid_search(df, (2019, 2020), (3, 6), (2, 3), (0.1,), (1, 5)).collect()
    assert len(grid) == 8 and sum(r["best"] for r in grid) == 1
    assert next(r for r in grid if r["best"])["cv_brier"] == min(r["cv_brier"] for r in grid)
    one = next(r for r in grid if (r["n_trees"], r["max_depth"], r["min_child_weight"]) == (3, 2, 5))
    params = models.BlendParams(trees=models.TreeParams(3, 3, max_depth=2, step_size=0.1, min_child=5))
    folds = {}
    for r in trials.walk_forward(df, params, (2019, 2020)).collect():
        folds.setdefault(r["fold_season"], []).append((r["raw_pred"] - r["target_low_wins"]) ** 2)
    assert one["cv_brier"] == pytest.approx(np.mean([np.mean(v) for v in folds.values()]))


def test_ablation_shows_which_input_helps(spark):
    df = _training(spark, n=900)
    params = models.BlendParams(trees=models.TreeParams(trees_men=40, trees_women=40, step_size=0.1))
    rows = {r["feature"]: r for r in trials.feature_ablation(df, params, FEATURE_NAMES[:4], (2020, 2021)).collect()}
    assert set(rows) == set(FEATURE_NAMES[:4])
    assert max(rows.values(), key=lambda r: r["delta"])["feature"] == FEATURE_NAMES[0]
    assert all(r["delta"] == pytest.approx(r["brier_without"] - r["baseline_brier"]) for r in rows.values())


def test_head_to_head_does_not_know_past_results(spark, sf_tiny):
    """A model that had learned the season's games would repeat their results with a Brier score near 0."""
    games = modeling.training_pairs(spark, sf_tiny).where("season = 2024").select(
        "league", F.col("team_high").alias("team_a"), F.col("team_low").alias("team_b"), (1 - F.col("target_low_wins")).alias("a_won"))
    asked = games.select("league", F.lit(2024).cast("long").alias("season"), "team_a", "team_b").distinct()
    found = modeling.head_to_head(spark, sf_tiny, asked).select("league", "team_a", "team_b", "p_a_wins").distinct()
    assert found.count() == asked.count()
    joined = found.join(games, ["league", "team_a", "team_b"])
    assert joined.agg(F.avg(F.pow(F.col("p_a_wins") - F.col("a_won"), 2))).first()[0] > 0.05
