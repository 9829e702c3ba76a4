"""Forecasts of regular-season games from what was known before each game's season and day.

Each season is forecast by a linear discriminant learned from all earlier seasons of its
league.  Such a model needs only sums over the games (counts, means and products of the
inputs), so one pass over the table gives the sums of every season, running totals give
those of all earlier seasons, and no season is read again for the later models.  Inputs
are whole numbers, which makes the sums exact: games of later days cannot change a
forecast, not even by rounding.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipoff.operators.reconcile import home_chance

#: Whole steps in one unit of an input, and its largest size in units.
STEPS, LIMIT = 256, 16


def game_inputs() -> dict[str, Column]:
    """What sets the lower-id team apart from the other one, in units of about one deviation."""
    def gap(of):
        return of("low") - of("high")

    def steady(column, usual, games):
        """A season's mean so far, drawn towards the usual value while it rests on few games."""
        return lambda side: ((F.col(f"{column}_{side}") - usual) * F.col(f"games_{side}") / (F.col(f"games_{side}") + games))

    inputs = {
        "elo": gap(lambda side: F.col(f"elo_{side}")) / 100,
        "win_rate": gap(steady("win_rate", 0.5, 5)) * 4,
        "margin": gap(steady("avg_margin", 0.0, 4)) / 6,
        "ext_rank": -gap(lambda side: F.log1p(f"ext_rank_{side}")),
        "venue": F.when(F.col("low_loc") == "H", 1).when(F.col("low_loc") == "A", -1),
        "rest": gap(lambda side: F.least(f"rest_days_{side}", F.lit(7))) / 3,
    }
    return {name: F.coalesce(F.round(F.greatest(F.least(value, F.lit(LIMIT)), F.lit(-LIMIT)) * STEPS), F.lit(0)).cast("long")
            for name, value in inputs.items()}


def discriminant(sums: np.ndarray, width: int) -> np.ndarray | None:
    """Weights of the inputs, offset last, from the sums of ``_season_sums``; None without both outcomes."""
    count, won = sums[:2]
    if not 0 < won < count:
        return None
    all_sums, won_sums = sums[2:2 + width] / STEPS, sums[2 + width:2 + 2 * width] / STEPS
    products = np.zeros((width, width))
    products[np.triu_indices(width)] = sums[2 + 2 * width:] / STEPS ** 2
    products += np.triu(products, 1).T
    lost = count - won
    high, low = won_sums / won, (all_sums - won_sums) / lost
    within = (products - won * np.outer(high, high) - lost * np.outer(low, low)) / count
    # A pull towards no effect, as strong as ten games.
    weights = np.linalg.solve(within + np.eye(width) * (1e-6 + 10 / count), high - low)
    return np.append(weights, np.log(won / lost) - weights @ (high + low) / 2)


def _season_sums(names: list[str]) -> list[Column]:
    """Games, wins, sums of each input over all games and over wins, and sums of products of inputs."""
    won = F.col("target_low_wins")
    terms = [F.lit(1), won, *map(F.col, names), *[F.col(n) * won for n in names],
             *[F.col(a) * F.col(b) for i, a in enumerate(names) for b in names[i:]]]
    return [F.sum(term).alias(f"sum_{k}") for k, term in enumerate(terms)]


def season_models(games: DataFrame, names: list[str]) -> DataFrame:
    """Per league and season: ``weights`` learned from all earlier seasons, null if these teach nothing."""
    @F.pandas_udf("array<double>")
    def solved(sums: pd.Series) -> pd.Series:
        return pd.Series([discriminant(np.asarray(row, dtype=float), len(names)) for row in sums], dtype=object)

    sums = games.groupBy("league", "season").agg(*_season_sums(names))
    earlier = Window.partitionBy("league").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    totals = [F.coalesce(F.sum(name).over(earlier), F.lit(0)) for name in sums.columns[2:]]
    return sums.select("league", "season", F.array(*totals).alias("sums")).select("league", "season", solved("sums").alias("weights"))


def forecast_games(features: DataFrame) -> DataFrame:
    """Every game of ``pregame_features`` with ``pred``, the chance that the lower id wins; 0.5 without a model."""
    inputs = game_inputs()
    names = [f"input_{name}" for name in inputs]
    games = features.select("*", *[value.alias(name) for name, value in zip(names, inputs.values())])
    joined = games.join(season_models(games, names), ["league", "season"])
    odds = sum((F.get("weights", k) * F.col(name) / STEPS for k, name in enumerate(names)), F.get("weights", len(names)))
    return joined.select(*features.columns, F.coalesce(1 / (1 + F.exp(-odds)), F.lit(0.5)).alias("pred"))


def against_market(forecasts: DataFrame, facts: DataFrame, feed_games: DataFrame, quotes: DataFrame,
                   league_prefix: str = "M") -> DataFrame:
    """Model and market chances of each final feed game that fits the results of exactly one day.

    ``forecasts`` has the columns of ``forecast_games``, ``facts`` two rows per official game,
    ``feed_games`` canonical pairs.  The market's chance is the median over a game's quotes.
    Games of a league's first season, which no model could learn for, are left out.
    """
    pair = ["season", "team_low", "team_high"]
    first = facts.groupBy("league").agg(F.min("season").alias("first_season"))
    low_won = F.col("team_id") == F.col("team_low")
    scores = facts.where((F.col("win") == 1) & F.col("league").startswith(league_prefix)).select(
        "league", "day_num", *pair, low_won.cast("bigint").alias("target_low_wins"),
        F.when(low_won, F.col("team_score")).otherwise(F.col("opp_score")).alias("low_score"),
        F.when(low_won, F.col("opp_score")).otherwise(F.col("team_score")).alias("high_score")).distinct()
    forecast = F.min(F.struct("target_low_wins", "pred"))
    known = (forecasts.join(scores, ["league", "day_num", *pair, "target_low_wins"]).join(first, "league")
             .where(F.col("season") > F.col("first_season"))
             .groupBy(*pair, "low_score", "high_score")
             .agg(forecast.alias("forecast"), F.min("day_num").alias("day"), F.max("day_num").alias("last_day"))
             .where(F.col("day") == F.col("last_day")))
    market = quotes.where(F.col("home_moneyline").isNotNull() & F.col("away_moneyline").isNotNull()).groupBy("game_id").agg(
        F.median(home_chance()).alias("home"))
    at_home = F.col("home_canonical_id") == F.col("team_low")
    final = feed_games.where((F.col("status") == "final") & F.col("team_low").isNotNull()).select(
        "game_id", *pair, at_home.alias("at_home"), F.when(at_home, F.col("home_score")).otherwise(F.col("away_score")).alias("low_score"),
        F.when(at_home, F.col("away_score")).otherwise(F.col("home_score")).alias("high_score"))
    return final.join(known, [*pair, "low_score", "high_score"]).join(market, "game_id").select(
        "game_id", *pair, F.col("forecast.pred").alias("model_prob"),
        F.when(F.col("at_home"), F.col("home")).otherwise(1 - F.col("home")).alias("market_prob"),
        F.col("forecast.target_low_wins").alias("low_won"))


def market_report(games: DataFrame) -> DataFrame:
    """Brier scores of model and market per season, over the same games."""
    def brier(column):
        return F.avg(F.pow(F.col(column) - F.col("low_won"), 2))
    return games.groupBy("season").agg(F.count(F.lit(1)).alias("games"), brier("model_prob").alias("model_brier"),
                                       brier("market_prob").alias("market_brier"))
