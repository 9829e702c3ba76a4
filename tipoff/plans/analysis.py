"""Report, check and bracket jobs over one folder of raw tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.operators import brackets, checks, conform, evaluation, leaderboards, ratings
from tipoff.plans.layout import layer_path, new_run_id, output_root, write_counted
from tipoff.plans.silver import parse_pair_ids, season_record, silver_conform
from tipoff.session import side_by_side
from tipoff.sources.tables import RAW_TABLES, read_optional, read_table


def _season_end(spark, folder):
    return ratings.season_end_rating(ratings.elo_ratings(silver_conform(spark, folder), with_seq=True))


def _snapshot(spark, folder):
    return ratings.heat_snapshot(ratings.rolling_heat(ratings.elo_ratings(silver_conform(spark, folder),
                                                                          with_seq=True)))


def _seed_nums(spark, folder):
    return conform.seed_map(read_table(spark, folder, "tourney_seeds"))


def power_rankings(spark: SparkSession, folder: str, top: int | None = None) -> DataFrame:
    return leaderboards.power_rankings(_seed_nums(spark, folder), _season_end(spark, folder),
                                       season_record(spark, folder), read_table(spark, folder, "teams"), top)


def hot_and_cold(spark: SparkSession, folder: str) -> DataFrame:
    facts = silver_conform(spark, folder)
    elo = ratings.elo_ratings(facts, with_seq=True)
    return leaderboards.hot_and_cold(_seed_nums(spark, folder), ratings.heat_snapshot(ratings.rolling_heat(elo)),
                                     ratings.season_end_rating(elo))


def underdog_watch(spark: SparkSession, folder: str) -> DataFrame:
    facts = silver_conform(spark, folder)
    elo = ratings.elo_ratings(facts, with_seq=True)
    return leaderboards.underdog_watch(read_table(spark, folder, "tourney_seeds"), _seed_nums(spark, folder),
                                       ratings.heat_snapshot(ratings.rolling_heat(elo)),
                                       ratings.season_end_rating(elo))


def heat_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboards.heat_histogram(_snapshot(spark, folder), _seed_nums(spark, folder))


def confidence_tails(spark: SparkSession, folder: str) -> DataFrame:
    return checks.confidence_tails(read_table(spark, folder, "requested_pairs"))


def prediction_contract(spark: SparkSession, folder: str) -> DataFrame:
    return checks.prediction_contract(read_table(spark, folder, "requested_pairs"))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return checks.table_profile(parse_pair_ids(spark, folder))


def freshness_check(spark: SparkSession, folder: str, target_season: int = 2026) -> DataFrame:
    return checks.freshness_check(read_table(spark, folder, "requested_pairs"), target_season)


def daily_feed_check(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    from tipoff.plans.feed import daily_slice
    return checks.daily_feed_check(daily_slice(spark, folder, as_of))


def schema_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Check the required tables; the report is written first, then a failed table fails the job."""
    frames = {name: read_optional(spark, folder, name) for name in checks.REQUIRED_COLUMNS}
    run_dir = f"{output_root(spark)}/{new_run_id('contracts')}"
    return checks.enforce(checks.schema_report(spark, frames), layer_path(run_dir, "report", "validation"))


#: A raw file can be one block of a million rows, which a single task must read; its copy is not.
ROWS_PER_FILE = 200_000


def snapshot_tables(spark: SparkSession, folder: str, bronze_dir: str, tables=RAW_TABLES,
                    source_format: str = "parquet", wanted: dict[str, Column] | None = None) -> DataFrame:
    """Copy every raw table found to the bronze layer and report rows and columns.

    CSV sources are read with a header and inferred types.  Fails when no
    table is found.  Of the tables that ``wanted`` names, only the rows that meet its condition
    are copied.
    """
    def copied(name: str):
        if source_format == "csv":
            try:
                df = spark.read.csv(f"{folder.rstrip('/')}/{name}.csv", header=True, inferSchema=True)
            except Exception:
                df = None
        else:
            df = read_optional(spark, folder, name)
        if df is None:
            return None
        if wanted and name in wanted:
            df = df.where(wanted[name])
        rows = write_counted(df, f"{bronze_dir.rstrip('/')}/{name}.parquet", rows_per_file=ROWS_PER_FILE)
        return name, rows, len(df.columns), list(df.columns)

    report = [row for row in side_by_side([partial(copied, name) for name in tables]) if row]
    if not report:
        raise FileNotFoundError(f"no input table found under {folder}")
    manifest = spark.createDataFrame(report, "table string, rows bigint, n_columns bigint, columns array<string>")
    manifest.coalesce(1).write.mode("overwrite").json(f"{bronze_dir.rstrip('/')}/_manifest")
    return manifest


def csv_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    run_dir = f"{output_root(spark)}/{new_run_id('snapshot')}"
    return snapshot_tables(spark, folder, layer_path(run_dir, "bronze", ""))


def _bracket_inputs(spark, folder):
    return (read_table(spark, folder, "tourney_seeds"), read_table(spark, folder, "tourney_slots"),
            brackets.elo_strength(_season_end(spark, folder)))


def opening_matchups(spark: SparkSession, folder: str) -> DataFrame:
    return brackets.opening_matchups(*_bracket_inputs(spark, folder))


def bracket_odds(spark: SparkSession, folder: str) -> DataFrame:
    return brackets.bracket_odds(*_bracket_inputs(spark, folder))


def momentum_odds(spark: SparkSession, folder: str) -> DataFrame:
    seeds, slots, strength = _bracket_inputs(spark, folder)
    return brackets.momentum_odds(seeds, slots, strength, _snapshot(spark, folder))


def advancement_table(spark: SparkSession, folder: str) -> DataFrame:
    return brackets.advancement_table(bracket_odds(spark, folder), read_table(spark, folder, "tourney_seeds"))


def round_heat_stats(spark: SparkSession, folder: str) -> DataFrame:
    return brackets.round_heat_stats(bracket_odds(spark, folder), _snapshot(spark, folder))


def heat_advancement_corr(spark: SparkSession, folder: str) -> DataFrame:
    return brackets.heat_advancement_corr(advancement_table(spark, folder), _snapshot(spark, folder))


def bracket_picks(spark: SparkSession, folder: str) -> DataFrame:
    return brackets.bracket_picks(bracket_odds(spark, folder), read_table(spark, folder, "tourney_seeds"),
                                  read_table(spark, folder, "tourney_slots"))


def strategy_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return brackets.strategy_comparison(bracket_picks(spark, folder))


def seed_aware_clip(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.seed_aware_clip(parse_pair_ids(spark, folder), _seed_nums(spark, folder))


def _scored_labels(spark, folder):
    labels = conform.pair_labels(read_table(spark, folder, "tourney_results"))
    return evaluation.elo_forecast(labels, _season_end(spark, folder))


def holdout_brier(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.holdout_brier(_scored_labels(spark, folder))


def calibration_bins(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.calibration_bins(_scored_labels(spark, folder))


def brier_by_seed(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.brier_by_seed(_scored_labels(spark, folder), _seed_nums(spark, folder))


def team_search(spark: SparkSession, folder: str, terms: DataFrame) -> DataFrame:
    return leaderboards.team_search(read_table(spark, folder, "teams"), terms)


def directed_probability(spark: SparkSession, folder: str, asked: DataFrame) -> DataFrame:
    return brackets.directed_probability(parse_pair_ids(spark, folder), asked)


def scenario_predictions(spark: SparkSession, folder: str, league: str, season: int, favoured: DataFrame,
                         overrides: DataFrame, boost: float = 0.5) -> DataFrame:
    return brackets.scenario_predictions(parse_pair_ids(spark, folder), read_table(spark, folder, "tourney_seeds"),
                                         league, season, favoured, overrides, boost)


def heat_scores_of(spark: SparkSession, folder: str) -> DataFrame:
    return _snapshot(spark, folder).select("league", "season", "team_id", F.col("pre_tourney_heat_5g"))
