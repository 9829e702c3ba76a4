"""Bronze-to-gold runs: full, model-only and daily refresh.

A run writes its layers under ``<root>/<run_id>/{bronze,silver,gold,report}``
and appends a record to ``<root>/runs`` (run id, mode, source run, status,
row counts, start and finish).  The newest finished record is the "latest"
run; nothing is linked or copied to mark it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.operators import checks, features
from tipoff.operators.conform import game_summary
from tipoff.plans import reports
from tipoff.plans.analysis import snapshot_tables
from tipoff.plans.feed import ingest_feed, landed_tables
from tipoff.plans.layers import silver_table, write_silver
from tipoff.plans.layout import layer_path, new_run_id, output_root, write_counted
from tipoff.plans.modeling import Stages
from tipoff.session import side_by_side
from tipoff.sources import feed
from tipoff.sources.tables import TableSet, read_optional

RUNS_SCHEMA = ("run_id string, mode string, source_run string, status string, started_at timestamp, "
               "finished_at timestamp, counts map<string,bigint>, run_dir string")

#: Keeps ids as they are, whatever characters they hold.
CSV_OPTIONS = {"header": True, "quoteAll": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False, "emptyValue": "", "multiLine": True}


def _record(spark, root, run_id, mode, source, status, started, counts, run_dir):
    rec = spark.createDataFrame([(run_id, mode, source, status, started, dt.datetime.now(dt.timezone.utc),
                                  counts, run_dir)], RUNS_SCHEMA)
    rec.write.mode("append").parquet(f"{root}/runs")


def _publish(st: Stages, run_dir: str, counts: dict) -> DataFrame:
    """Fits the models, writes gold tables, predictions and reports; returns the written predictions."""
    spark = st.spark

    def keep(name: str, df: DataFrame) -> DataFrame:
        path = layer_path(run_dir, "gold", name)
        counts[name] = write_counted(df, path)
        return spark.read.parquet(path)

    # Training pairs need the team table, which everything below shares; it is built before the steps part.
    _, pairs = st.training, st.pair_features
    *_, st.pair_features = side_by_side([
        lambda: st.prefit(holdout=True),
        lambda: keep("team_season_features", st.team),
        lambda: keep("game_features", game_summary(st.facts)),
        lambda: keep("pairwise_features", pairs)])
    preds = keep("predictions", st.predictions)
    side_by_side([
        lambda: preds.write.options(**CSV_OPTIONS).csv(layer_path(run_dir, "report", "predictions_csv")),
        lambda: features.feature_completeness(st.pair_features).coalesce(1).write.mode("overwrite")
        .json(layer_path(run_dir, "report", "feature_completeness")),
        lambda: reports.write_model_reports(st, run_dir)])
    return preds


def run(spark: SparkSession, raw_folder: str, root: str | None = None, target_season: int = 2026,
        mode: str = "manual", as_of=None) -> tuple[str, DataFrame]:
    """Full run: snapshot, validate, land the feed, conform, rate, build features, fit, score.

    ``mode="daily"`` takes only the feed rows in the window around ``as_of`` (default:
    the newest landing day) into bronze and records advisory feed checks.  Returns the
    run id and its predictions (ID, Pred).
    """
    root = root or output_root(spark)
    run_id = new_run_id(mode)
    run_dir = f"{root}/{run_id}"
    started = dt.datetime.now(dt.timezone.utc)
    counts: dict = {}
    bronze = layer_path(run_dir, "bronze", "")
    day = _refresh_day(TableSet(spark, raw_folder), as_of) if mode == "daily" else None
    manifest = snapshot_tables(spark, raw_folder, bronze, wanted=_daily_window(day, target_season) if day else None)
    counts.update({f"bronze.{r['table']}": r["rows"] for r in manifest.collect()})
    frames = {n: read_optional(spark, bronze, n) for n in checks.REQUIRED_COLUMNS}
    try:
        checks.enforce(checks.schema_report(spark, frames), layer_path(run_dir, "report", "validation"))
    except checks.ContractViolation:
        _record(spark, root, run_id, mode, None, "failed", started, counts, run_dir)
        raise
    tables = TableSet(spark, bronze)
    if day and all(tables.optional(name) is not None for name in ("feed_games", "feed_lines")):
        sliced = feed.daily_slice(tables["feed_games"], tables["feed_lines"], day, target_season)
        checks.daily_feed_check(sliced).write.json(layer_path(run_dir, "report", "daily_feed_check"))
    typed = layer_path(run_dir, "bronze", "feed")
    landed = landed_tables(spark, ingest_feed(spark, tables.folder, typed), typed)
    counts.update(write_silver(tables, run_dir, landed))
    if "team_id_map" in counts:
        silver_table(spark, run_dir, "team_id_map").write.options(**CSV_OPTIONS).csv(layer_path(run_dir, "report", "team_id_map_csv"))
    st = Stages(spark, tables=tables, target_season=target_season, run_dir=run_dir)
    preds = _publish(st, run_dir, counts)
    _record(spark, root, run_id, mode, None, "finished", started, counts, run_dir)
    return run_id, preds


def _refresh_day(raw: TableSet, as_of=None):
    """The day that a daily refresh is for: ``as_of``, else the newest landing day; None without a feed.

    If nothing has landed yet it is today.
    """
    landed = [table for table in map(raw.optional, ("feed_games", "feed_lines")) if table is not None]
    if as_of or not landed:
        return as_of
    return next(filter(None, map(feed.newest_fetch_day, landed)), dt.datetime.now(dt.timezone.utc).date())


def _daily_window(day, target_season: int) -> dict[str, Column]:
    """Feed rows that a daily refresh takes, as a condition per raw table."""
    d = F.to_date(F.lit(str(day)))
    start = feed.game_day(F.col("startDate"))
    in_season = F.col("season") == target_season
    return {
        "feed_games": in_season & start.between(F.date_sub(d, 3), d),
        "feed_team_games": in_season & start.between(F.date_sub(d, 3), d),
        "feed_lines": in_season & start.between(d, F.date_add(d, 3)),
    }


def latest_finished(spark: SparkSession, root: str):
    """Record of the newest finished run that has bronze and silver tables of its own, or None.

    A model-only run has none: it reads those of the run that its ``source_run`` names.
    """
    runs = _runs(spark, root)
    if runs is None:
        return None
    row = runs.where((F.col("status") == "finished") & F.col("source_run").isNull()).orderBy(F.col("finished_at").desc()).limit(1).collect()
    return row[0] if row else None


def _runs(spark, root):
    try:
        return spark.read.parquet(f"{root}/runs")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def model_only(spark: SparkSession, root: str | None = None, target_season: int = 2026) -> tuple[str, DataFrame]:
    """Re-rate, re-featurise, re-fit and re-score from the newest finished run's bronze and silver tables.

    The earlier run is only read.  Fails, writing nothing, when no finished
    run exists.
    """
    root = root or output_root(spark)
    source = latest_finished(spark, root)
    if source is None:
        raise FileNotFoundError(f"no finished run under {root}")
    run_id = new_run_id("model")
    run_dir = f"{root}/{run_id}"
    started = dt.datetime.now(dt.timezone.utc)
    counts: dict = {}
    tables = TableSet(spark, layer_path(source["run_dir"], "bronze", ""))
    st = Stages(spark, tables=tables, target_season=target_season, run_dir=source["run_dir"])
    preds = _publish(st, run_dir, counts)
    _record(spark, root, run_id, "model", source["run_id"], "finished", started, counts, run_dir)
    return run_id, preds


def full_run(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder)[1]


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder, mode="daily")[1]


def read_predictions_csv(spark: SparkSession, run_dir: str) -> DataFrame:
    """A run's exported predictions file.  CSV readers take an empty text for a null; an id is never null."""
    rows = spark.read.options(**CSV_OPTIONS).schema("ID string, Pred double").csv(layer_path(run_dir, "report", "predictions_csv"))
    return rows.fillna("", subset=["ID"])


def predictions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Make a full run and set its exported file against the predictions that it wrote."""
    root = output_root(spark)
    run_id, preds = run(spark, folder, root)
    return read_predictions_csv(spark, f"{root}/{run_id}").join(preds.withColumnRenamed("Pred", "run_pred"), "ID", "full")


def run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Make a full run and read its id-map, split and model reports back from their files."""
    root = output_root(spark)
    return reports.read_reports(spark, f"{root}/{run(spark, folder, root)[0]}")
