"""Official results against the external feed: which games agree, and how well quotes foretold them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.operators.resolve import CONFORM_FEED_GAMES_SQL
from tipoff.sources.feed import FEED_GAMES_SQL, FEED_LINES_SQL

PAIR = ["season", "team_low", "team_high"]


def game_counts(results: DataFrame, tourney: DataFrame, feed_games: DataFrame) -> DataFrame:
    """Games of both sources per season, pair and scores; repeated official rows are one game.

    Games with equal teams and scores can stand for each other, so the smaller of the two
    counts is the largest number of one-to-one matches.
    """
    columns = ["Season", "DayNum", "WTeamID", "LTeamID", "WScore", "LScore"]
    official = results.where(F.col("League").startswith("M")).select(*columns).unionByName(
        tourney.where(F.col("League").startswith("M")).select(*columns)).distinct()

    def sides(season, one, other, score, other_score, official_game):
        low = F.col(one) < F.col(other)
        return (F.col(season).alias("season"), F.least(one, other).alias("team_low"), F.greatest(one, other).alias("team_high"),
                F.when(low, F.col(score)).otherwise(F.col(other_score)).cast("double").alias("low_score"),
                F.when(low, F.col(other_score)).otherwise(F.col(score)).cast("double").alias("high_score"),
                F.lit(official_game).alias("official"))

    final = feed_games.where((F.col("status") == "final") & (F.col("home_canonical_id") != F.col("away_canonical_id")))
    games = official.select(*sides("Season", "WTeamID", "LTeamID", "WScore", "LScore", True)).unionByName(
        final.select(*sides("season", "home_canonical_id", "away_canonical_id", "home_score", "away_score", False)))
    return games.groupBy(*PAIR, "low_score", "high_score").agg(
        F.count_if("official").alias("results_games"), F.count_if(~F.col("official")).alias("feed_games"))


def unmatched_games(counts: DataFrame) -> DataFrame:
    """Scores that one source has more often than the other."""
    return counts.where(F.col("results_games") != F.col("feed_games"))


def reconcile(counts: DataFrame) -> DataFrame:
    """Per season and pair: games in each source, matched ones, and what is left over."""
    sums = counts.groupBy(*PAIR).agg(F.sum("results_games").alias("results_games"), F.sum("feed_games").alias("feed_games"),
                                     F.sum(F.least("results_games", "feed_games")).alias("matched_games"))
    here, there = F.col("results_games") > F.col("matched_games"), F.col("feed_games") > F.col("matched_games")
    status = F.when(here & there, "scores_differ").when(here, "missing_in_feed").when(there, "missing_in_results") \
        .otherwise("agree")
    return sums.withColumn("status", status)


def home_chance() -> Column:
    """The home side's win chance that a quote's two moneylines imply, without the bookmaker's margin."""
    def implied(line):
        x = F.col(line)
        return F.when(x < 0, -x / (100 - x)).otherwise(100 / (100 + x))

    return implied("home_moneyline") / (implied("home_moneyline") + implied("away_moneyline"))


def market_accuracy(games: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per season and provider: errors of quoted spreads and totals, and the Brier score of the moneylines."""
    final = games.where((F.col("status") == "final") & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()) \
        .select("game_id", "season", (F.col("home_score") - F.col("away_score")).alias("m"),
                (F.col("home_score") + F.col("away_score")).alias("total"))

    off = F.col("m") + F.col("spread")
    joined = quotes.where(F.col("provider").isNotNull()).drop("season").join(final, "game_id")
    return joined.groupBy("season", "provider").agg(
        F.count(F.lit(1)).alias("games"), F.avg(F.abs(off)).alias("spread_mae"), F.avg(off).alias("spread_bias"),
        F.avg(F.abs(F.col("total") - F.col("over_under"))).alias("total_mae"),
        F.avg(F.when(F.col("m") != 0, F.pow(home_chance() - (F.col("m") > 0).cast("double"), 2))).alias("moneyline_brier"))


# Games of both sources per season and pair, matched by equal scores, as DuckDB SQL.
RECONCILE_SQL = f"""
WITH official AS (
  SELECT DISTINCT Season, DayNum, WTeamID, LTeamID, WScore, LScore FROM (
    SELECT League, Season, DayNum, WTeamID, LTeamID, WScore, LScore FROM regular_results
    UNION ALL SELECT League, Season, DayNum, WTeamID, LTeamID, WScore, LScore FROM tourney_results)
  WHERE starts_with(League, 'M')),
games AS (
  SELECT Season AS season, WTeamID AS a, LTeamID AS b, WScore AS x, LScore AS y, 1 AS o, 0 AS f FROM official
  UNION ALL SELECT season, home_canonical_id, away_canonical_id, home_score, away_score, 0, 1
  FROM ({CONFORM_FEED_GAMES_SQL}) WHERE status = 'final' AND home_canonical_id <> away_canonical_id),
counts AS (
  SELECT season, least(a, b) AS team_low, greatest(a, b) AS team_high, CASE WHEN a < b THEN x ELSE y END AS low_score,
         CASE WHEN a < b THEN y ELSE x END AS high_score, sum(o) AS o, sum(f) AS f
  FROM games GROUP BY ALL),
sums AS (SELECT season, team_low, team_high, sum(o) AS o, sum(f) AS f, sum(least(o, f)) AS m FROM counts GROUP BY ALL)
SELECT season, team_low, team_high, CAST(o AS BIGINT) AS results_games, CAST(f AS BIGINT) AS feed_games,
       CAST(m AS BIGINT) AS matched_games,
       CASE WHEN o > m AND f > m THEN 'scores_differ' WHEN o > m THEN 'missing_in_feed'
            WHEN f > m THEN 'missing_in_results' ELSE 'agree' END AS status
FROM sums
"""

# Errors of each provider's quotes per season, as DuckDB SQL over the typed feed tables.
MARKET_ACCURACY_SQL = f"""
WITH g AS (SELECT game_id, season, home_score - away_score AS m, home_score + away_score AS total FROM ({FEED_GAMES_SQL})
           WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL),
q AS (SELECT *, CASE WHEN home_moneyline < 0 THEN -home_moneyline / (100 - home_moneyline) ELSE 100 / (100 + home_moneyline) END AS h,
             CASE WHEN away_moneyline < 0 THEN -away_moneyline / (100 - away_moneyline) ELSE 100 / (100 + away_moneyline) END AS a
      FROM ({FEED_LINES_SQL}) WHERE provider IS NOT NULL)
SELECT g.season, q.provider, count(*) AS games, avg(abs(g.m + q.spread)) AS spread_mae, avg(g.m + q.spread) AS spread_bias,
       avg(abs(g.total - q.over_under)) AS total_mae,
       avg(CASE WHEN g.m <> 0 THEN power(q.h / (q.h + q.a) - CAST(g.m > 0 AS INTEGER), 2) END) AS moneyline_brier
FROM g JOIN q USING (game_id) GROUP BY g.season, q.provider
"""
