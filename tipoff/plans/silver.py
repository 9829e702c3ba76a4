"""Jobs over one folder of raw tables: conformed facts and team-season aggregates.

Each function takes a session and the folder holding the raw Parquet
tables and returns the job's result DataFrame, unevaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tipoff.operators import conform, leaderboards, season
from tipoff.sources.tables import read_table


def silver_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Regular-season results as two team-view rows per game."""
    return conform.team_games(read_table(spark, folder, "regular_results"))


def team_dim(spark: SparkSession, folder: str) -> DataFrame:
    return conform.team_dim(read_table(spark, folder, "teams"))


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    return conform.name_keys(read_table(spark, folder, "teams"),
                             read_table(spark, folder, "team_spellings"))


def parse_pair_ids(spark: SparkSession, folder: str) -> DataFrame:
    return conform.parse_pair_ids(read_table(spark, folder, "requested_pairs"),
                                  read_table(spark, folder, "teams"))


def seed_map(spark: SparkSession, folder: str) -> DataFrame:
    return conform.seed_map(read_table(spark, folder, "tourney_seeds"))


def pair_labels(spark: SparkSession, folder: str, target_season: int = 2026) -> DataFrame:
    return conform.pair_labels(read_table(spark, folder, "tourney_results"), target_season)


def temporal_split(spark: SparkSession, folder: str, target_season: int = 2026,
                   holdout_season: int = 2025) -> DataFrame:
    labels = conform.pair_labels(read_table(spark, folder, "tourney_results"), target_season)
    return conform.temporal_split(labels, holdout_season, target_season)


def quality_pass_rate(spark: SparkSession, folder: str) -> DataFrame:
    return conform.quality_pass_rate(silver_conform(spark, folder))


def game_summary(spark: SparkSession, folder: str) -> DataFrame:
    return conform.game_summary(silver_conform(spark, folder))


def season_record(spark: SparkSession, folder: str) -> DataFrame:
    return season.season_record(silver_conform(spark, folder))


def season_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    return season.season_efficiency(silver_conform(spark, folder))


def ranking_consensus(spark: SparkSession, folder: str) -> DataFrame:
    return season.ranking_consensus(read_table(spark, folder, "rankings"),
                                    read_table(spark, folder, "teams"))


def margin_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboards.margin_leaders(season_record(spark, folder))
