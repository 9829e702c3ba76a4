"""Rating jobs over one folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tipoff.operators import forecasts, history, ratings
from tipoff.plans import feed
from tipoff.plans.layout import layer_path, new_run_id, output_root
from tipoff.plans.silver import silver_conform
from tipoff.session import cut_lineage
from tipoff.sources.tables import read_table


def _elo(spark: SparkSession, folder: str, with_seq: bool = True) -> DataFrame:
    return ratings.elo_ratings(silver_conform(spark, folder), with_seq=with_seq)


def elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return _elo(spark, folder, with_seq=False)


def rolling_heat(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.rolling_heat(_elo(spark, folder)).drop("game_seq")


def rate_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Write the game-by-game Elo table and, computed from it, the table with rolling heat; return the latter."""
    run_dir = f"{output_root(spark)}/{new_run_id('ratings')}"
    elo_path, heat_path = (layer_path(run_dir, "silver", name) for name in ("elo", "heat"))
    _elo(spark, folder).write.parquet(elo_path)
    ratings.rolling_heat(spark.read.parquet(elo_path), keep_elo=True).drop("game_seq").write.parquet(heat_path)
    return spark.read.parquet(heat_path)


def season_end_rating(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.season_end_rating(_elo(spark, folder))


def heat_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.heat_snapshot(ratings.rolling_heat(_elo(spark, folder)))


def schedule_strength(spark: SparkSession, folder: str) -> DataFrame:
    facts = silver_conform(spark, folder)
    end = ratings.season_end_rating(ratings.elo_ratings(facts, with_seq=True))
    return ratings.schedule_strength(facts, end)


def adjusted_quality(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.adjusted_quality(silver_conform(spark, folder))


def quality_rank(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.quality_rank(adjusted_quality(spark, folder))


def rating_history(spark: SparkSession, folder: str, teams_to_trace: DataFrame) -> DataFrame:
    """Elo paths of the (league, season, team_id) rows in ``teams_to_trace``."""
    return ratings.rating_history(_elo(spark, folder), teams_to_trace)


def ranking_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.ranking_history(read_table(spark, folder, "rankings"), read_table(spark, folder, "teams"))


def pregame_features(spark: SparkSession, folder: str) -> DataFrame:
    """Training table without later knowledge: every regular-season game with both teams as they stood before it."""
    facts = silver_conform(spark, folder)
    days = history.team_days(facts, ratings.elo_ratings(facts, with_seq=True), read_table(spark, folder, "rankings"))
    return history.pregame_features(facts, cut_lineage(days))


def game_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of the lower id in every regular-season game, by a model of the league's earlier seasons."""
    return forecasts.forecast_games(pregame_features(spark, folder)).select(
        "league", "season", "day_num", "game_key", "team_low", "team_high", "target_low_wins", "pred")


def model_against_market(spark: SparkSession, folder: str) -> DataFrame:
    """Write the model's and the market's chance of every quoted men's game, and a report of both scores per season."""
    run_dir = f"{output_root(spark)}/{new_run_id('market')}"
    path = layer_path(run_dir, "gold", "model_against_market")
    forecasts.against_market(forecasts.forecast_games(pregame_features(spark, folder)), silver_conform(spark, folder),
                             feed.conform_feed_games(spark, folder), feed.feed_lines(spark, folder, ("game_id", "home_moneyline", "away_moneyline"))).write.parquet(path)
    games = spark.read.parquet(path)
    forecasts.market_report(games).write.json(layer_path(run_dir, "report", "market_brier"))
    return games
