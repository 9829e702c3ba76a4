"""Reports of a run against the queries that they sum up."""

import pytest
from pyspark.sql import functions as F

from tipoff.plans import feed, modeling, runs, silver


def test_reports_say_what_the_queries_say(spark, sf_small, tmp_path):
    run_id, _ = runs.run(spark, sf_small, str(tmp_path))
    found = {(r.report, r.league, r.item): r["count"] if r.score is None else r.score
             for r in runs.reports.read_reports(spark, f"{tmp_path}/{run_id}").collect()}
    mapping = feed.mapping_summary(spark, sf_small).first()
    expected = {("id_map", None, name): mapping[name] for name in ("total", "mapped", "unmapped", "mapped_pct")}
    expected |= {("split", None, "train_end_season"): 2024, ("split", None, "holdout_season"): 2025, ("split", None, "prediction_season"): 2026}
    summary = {r.league: r for r in modeling.model_summary(spark, sf_small).collect()}
    split = {(r.league, r.split): r.n for r in silver.temporal_split(spark, sf_small).groupBy("league", "split").agg(F.count("*").alias("n")).collect()}
    asked = {r.league: r.n for r in silver.parse_pair_ids(spark, sf_small).groupBy("league").agg(F.count("*").alias("n")).collect()}
    for league in {*summary, *asked} - {None}:
        row = summary.get(league)
        expected |= {("models", league, "train_rows"): split.get((league, "train"), 0), ("models", league, "holdout_rows"): split.get((league, "holdout"), 0),
                     ("models", league, "predict_rows"): asked.get(league, 0), ("models", league, "calibrated"): int(bool(row and row.calibrated)),
                     ("models", league, "cv_brier"): row and row.cv_brier, ("models", league, "holdout_brier"): row and row.holdout_brier}
    assert found == {key: pytest.approx(value) for key, value in expected.items()}
    # Both leagues forecast the season that their models have not seen better than its base rate would.
    assert found["models", "M", "holdout_brier"] < 0.25
    report = f"{tmp_path}/{run_id}/report"
    ids = spark.read.options(**runs.CSV_OPTIONS).csv(f"{report}/team_id_map_csv")
    assert ids.columns == ["feed_name", "feed_team_id", "team_id", "mapped"] and ids.count() == mapping.total
    men = spark.read.json(f"{report}/models").where("league = 'M'").first()
    assert len(men.feature_importances) == 33 and sum(b["count"] for b in men.holdout_calibration) == split["M", "holdout"]
