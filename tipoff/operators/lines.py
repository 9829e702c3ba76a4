"""Betting-line analytics: per-game consensus, orientation to canonical pairs, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CONSENSUS_INPUTS = ("game_id", "season", "start_date", "home_team_id", "away_team_id", "spread", "spread_open", "over_under",
                    "provider")


def line_consensus(lines: DataFrame) -> DataFrame:
    """Exact medians of spread, opening spread and total per game; distinct providers.

    ``median`` is exact (interpolated for even counts); providers quoting
    only nulls still count.  A game has a few quotes, so they are dealt out by game first:
    summing them up before the shuffle would save nothing.
    """
    return lines.select(*CONSENSUS_INPUTS).repartition("game_id").groupBy("game_id").agg(
        F.first("season", ignorenulls=True).alias("season"),
        F.first("start_date", ignorenulls=True).alias("start_date"),
        F.first("home_team_id", ignorenulls=True).alias("home_team_id"),
        F.first("away_team_id", ignorenulls=True).alias("away_team_id"),
        F.median("spread").alias("consensus_spread"),
        F.median("spread_open").alias("consensus_spread_open"),
        F.median("over_under").alias("consensus_over_under"),
        F.size(F.collect_set("provider")).cast("bigint").alias("n_providers"),
    )


def oriented_consensus(consensus: DataFrame, ids: DataFrame) -> DataFrame:
    """Consensus of games whose both sides map, spread seen from the lower canonical id."""
    home = ids.select(F.col("feed_team_id").alias("home_team_id"), F.col("canonical_id").alias("_h"))
    away = ids.select(F.col("feed_team_id").alias("away_team_id"), F.col("canonical_id").alias("_a"))
    out = consensus.join(home, "home_team_id").join(away, "away_team_id")
    low = F.least("_h", "_a")
    spread = F.when(low == F.col("_h"), F.col("consensus_spread")).otherwise(-F.col("consensus_spread"))
    return out.select("game_id", "season", "start_date", low.alias("team_low"),
                      F.greatest("_h", "_a").alias("team_high"), spread.alias("consensus_low_spread"),
                      "consensus_over_under", "n_providers")


def latest_pair_line(pairs: DataFrame, oriented: DataFrame) -> DataFrame:
    """Spread, total and provider count of each requested pair's latest lined game.

    The consensus is reduced to one row per (season, pair) before the join,
    so the join carries games, not quotes.
    """
    latest = oriented.groupBy("season", "team_low", "team_high").agg(
        F.max_by(F.struct("consensus_low_spread", "consensus_over_under", "n_providers"),
                 F.struct("start_date", "game_id")).alias("l"))
    out = pairs.select("ID", "season", "team_low", "team_high").join(
        latest, ["season", "team_low", "team_high"], "left")
    return out.select("ID", F.col("l.consensus_low_spread").alias("consensus_low_spread"),
                      F.col("l.consensus_over_under").alias("consensus_over_under"),
                      F.coalesce(F.col("l.n_providers"), F.lit(0)).cast("bigint").alias("n_providers"))


def provider_distribution(consensus: DataFrame) -> DataFrame:
    """Games per provider count and the mean count over all games.

    The mean comes from a window over the grouped result, which has one row
    per distinct provider count (a handful), not over the games.
    """
    counts = consensus.groupBy("n_providers").agg(F.count(F.lit(1)).alias("games"))
    every = Window.partitionBy()
    mean = F.sum(F.col("n_providers") * F.col("games")).over(every) / F.sum("games").over(every)
    return counts.select("n_providers", "games", mean.cast("double").alias("mean_providers"))


def line_integrity(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Quoted and unquoted games, orphan quotes, coverage, providers and null rates.

    Per-game facts from both sides meet in one full outer join on game id;
    provider rows are stacked under them so that a single global aggregate
    gives every figure.
    """
    g = games.select("game_id").distinct().withColumn("in_games", F.lit(True))
    per_game = lines.groupBy("game_id").agg(
        (F.count("provider") > 0).alias("quoted"), F.lit(True).alias("in_lines"))
    joined = g.join(per_game, "game_id", "full")
    quotes = lines.where(F.col("provider").isNotNull()).select(
        "provider", F.col("spread").isNull().alias("spread_null"),
        F.col("over_under").isNull().alias("ou_null"))
    tall = joined.select("game_id", "in_games", "quoted", "in_lines",
                         F.lit(None).cast("string").alias("provider"),
                         F.lit(None).cast("boolean").alias("spread_null"),
                         F.lit(None).cast("boolean").alias("ou_null")) \
        .unionByName(quotes.select(F.lit(None).cast("bigint").alias("game_id"),
                                   F.lit(None).cast("boolean").alias("in_games"),
                                   F.lit(None).cast("boolean").alias("quoted"),
                                   F.lit(None).cast("boolean").alias("in_lines"),
                                   "provider", "spread_null", "ou_null"))
    agg = tall.agg(
        F.count_if(F.col("in_games")).alias("games"),
        F.count_if(F.col("in_games") & F.coalesce(F.col("quoted"), F.lit(False))).alias("games_with_lines"),
        F.count_if(F.col("in_lines") & F.col("in_games").isNull()).alias("orphan_line_games"),
        F.count_distinct("provider").alias("providers"),
        F.count("spread_null").alias("_quotes"),
        F.count_if(F.col("spread_null")).alias("_spread_nulls"),
        F.count_if(F.col("ou_null")).alias("_ou_nulls"),
    )
    return agg.select(
        "games", "games_with_lines", (F.col("games") - F.col("games_with_lines")).alias("games_without_lines"),
        "orphan_line_games",
        F.try_divide(F.col("games_with_lines"), F.col("games")).cast("double").alias("coverage"),
        "providers",
        F.try_divide(F.col("_spread_nulls"), F.col("_quotes")).cast("double").alias("spread_null_rate"),
        F.try_divide(F.col("_ou_nulls"), F.col("_quotes")).cast("double").alias("over_under_null_rate"),
    )


def _feed_lines_sql():
    from tipoff.sources.feed import FEED_LINES_SQL
    return FEED_LINES_SQL


# Exact medians and distinct providers per feed game, as DuckDB SQL over `feed_lines`.
LINE_CONSENSUS_SQL = f"""
WITH q AS ({_feed_lines_sql()})
SELECT game_id, any_value(season) AS season, any_value(start_date) AS start_date,
       any_value(home_team_id) AS home_team_id, any_value(away_team_id) AS away_team_id,
       CAST(median(spread) AS DOUBLE) AS consensus_spread,
       CAST(median(spread_open) AS DOUBLE) AS consensus_spread_open,
       CAST(median(over_under) AS DOUBLE) AS consensus_over_under,
       count(DISTINCT provider) AS n_providers
FROM q GROUP BY game_id
"""

# Games per provider count, with the mean count over all games.
PROVIDER_DISTRIBUTION_SQL = f"""
WITH c AS ({LINE_CONSENSUS_SQL})
SELECT n_providers, count(*) AS games, (SELECT avg(n_providers) FROM c) AS mean_providers
FROM c GROUP BY n_providers
"""


def _feed_games_sql():
    from tipoff.sources.feed import FEED_GAMES_SQL
    return FEED_GAMES_SQL


# One-row audit of feed lines against feed games.
LINE_INTEGRITY_SQL = f"""
WITH g AS (SELECT DISTINCT game_id FROM ({_feed_games_sql()})),
l AS ({_feed_lines_sql()}),
q AS (SELECT * FROM l WHERE provider IS NOT NULL),
quoted AS (SELECT DISTINCT game_id FROM q),
counts AS (
  SELECT (SELECT count(*) FROM g) AS games,
         (SELECT count(*) FROM g WHERE game_id IN (SELECT game_id FROM quoted)) AS games_with_lines,
         (SELECT count(DISTINCT game_id) FROM l WHERE game_id NOT IN (SELECT game_id FROM g)) AS orphan_line_games,
         (SELECT count(DISTINCT provider) FROM q) AS providers,
         (SELECT avg(CASE WHEN spread IS NULL THEN 1.0 ELSE 0.0 END) FROM q) AS spread_null_rate,
         (SELECT avg(CASE WHEN over_under IS NULL THEN 1.0 ELSE 0.0 END) FROM q) AS over_under_null_rate)
SELECT games, games_with_lines, games - games_with_lines AS games_without_lines, orphan_line_games,
       CASE WHEN games = 0 THEN NULL ELSE CAST(games_with_lines AS DOUBLE) / games END AS coverage,
       providers, CAST(spread_null_rate AS DOUBLE) AS spread_null_rate,
       CAST(over_under_null_rate AS DOUBLE) AS over_under_null_rate
FROM counts
"""
