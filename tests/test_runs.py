"""Written layers and exports of a run."""

import pytest

from tipoff.operators import checks
from tipoff.plans import analysis, feed, layers, runs
from tipoff.sources import feed as payloads
from tipoff.sources.tables import TableSet


def test_silver_layer_reads_back_as_conformed(spark, odd_dir, tmp_path):
    counts = layers.write_silver(TableSet(spark, odd_dir), str(tmp_path))
    assert set(counts) == {"game_fact", "quality_flags", "team_dim", "team_id_map", "feed_games", "feed_team_games",
                           "feed_lines", "line_consensus"}
    from tipoff.plans.silver import silver_conform
    written, fresh = layers.silver_table(spark, str(tmp_path), "game_fact"), silver_conform(spark, odd_dir)
    assert written.dtypes == fresh.dtypes
    assert written.exceptAll(fresh).count() == 0 and counts["game_fact"] == fresh.count()
    assert spark.read.json(f"{tmp_path}/report/team_mapping").count() == 1
    assert spark.read.json(f"{tmp_path}/report/feed_coverage").count() > 0


def test_exported_ids_come_back_unchanged(spark, tmp_path):
    """Made-up ids with every character that could upset a text file."""
    ids = ["0012", " outer ", "a,b", 'say "x"', "two\nlines", "carriage\r\nreturn", "é☃", "", "ID", "back\\slash"]
    rows = spark.createDataFrame([(name, 1 / (3 + k)) for k, name in enumerate(ids)], "ID string, Pred double")
    rows.repartition(3).write.options(**runs.CSV_OPTIONS).csv(f"{tmp_path}/report/predictions_csv")
    assert sorted(map(tuple, runs.read_predictions_csv(spark, str(tmp_path)).collect())) == sorted(map(tuple, rows.collect()))


def test_failed_contract_leaves_its_report(spark, tmp_path):
    report = checks.schema_report(spark, {})
    with pytest.raises(checks.ContractViolation):
        checks.enforce(report, f"{tmp_path}/validation")
    assert spark.read.json(f"{tmp_path}/validation").where("not passed").count() == len(checks.REQUIRED_COLUMNS)


def test_model_only_needs_a_finished_run(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        runs.model_only(spark, str(tmp_path))


def test_reruns_start_from_the_run_that_has_tables(spark, sf_tiny, tmp_path):
    """Two reruns in a row both read the full run's tables and leave its record and files alone."""
    first, preds = runs.run(spark, sf_tiny, str(tmp_path))
    ids = {row.ID for row in preds.collect()}
    for _ in range(2):
        run_id, again = runs.model_only(spark, str(tmp_path))
        assert run_id != first and {row.ID for row in again.collect()} == ids
    log = {row.run_id: row for row in spark.read.parquet(f"{tmp_path}/runs").collect()}
    assert len(log) == 3 and {row.source_run for row in log.values()} == {None, first}
    counts = log[first].counts
    assert counts["predictions"] == len(ids) and counts["game_fact"] == layers.silver_table(
        spark, f"{tmp_path}/{first}", "game_fact").count() > 0


def test_daily_bronze_holds_the_window_only(spark, sf_small, tmp_path):
    """Older feed rows are not copied for a daily refresh; all other tables are copied whole."""
    raw = TableSet(spark, sf_small)
    day = runs._refresh_day(raw)
    counts = {row.table: row.rows for row in analysis.snapshot_tables(
        spark, sf_small, str(tmp_path), wanted=runs._daily_window(day, 2026)).collect()}
    sliced = payloads.daily_slice(raw["feed_games"], raw["feed_lines"], day, 2026)
    assert counts["feed_games"] == sliced.where("dataset = 'games'").count() < raw["feed_games"].count()
    assert counts["feed_lines"] == sliced.where("dataset = 'lines'").count() < raw["feed_lines"].count()
    assert counts["rankings"] == raw["rankings"].count()
    assert runs._refresh_day(TableSet(spark, str(tmp_path / "none"))) is None


def test_runs_read_landed_feed_tables(spark, sf_tiny, tmp_path):
    """Typed feed tables that are already written are conformed as they are, not made from the payloads again."""
    typed, tables = f"{tmp_path}/typed", TableSet(spark, sf_tiny)
    landed = feed.landed_tables(spark, feed.ingest_feed(spark, sf_tiny, typed), typed)
    assert set(landed) == set(layers.FEED_TABLES)
    again = layers.write_silver(tables, f"{tmp_path}/again")
    assert layers.write_silver(tables, f"{tmp_path}/run", landed) == again
    for name in ("feed_games", "feed_team_games", "feed_lines", "line_consensus"):
        first, second = (layers.silver_table(spark, f"{tmp_path}/{run}", name) for run in ("run", "again"))
        assert first.dtypes == second.dtypes and first.exceptAll(second).isEmpty()
    few = {source: table.limit(3) for source, table in landed.items()}
    assert layers.write_silver(tables, f"{tmp_path}/few", few)["feed_games"] == 3
