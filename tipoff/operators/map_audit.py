"""Feed teams matched by name, checked against the results that they played."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.operators.resolve import FEED_TEAM_NAMES_SQL, TEAM_ID_MAP_SQL
from tipoff.sources.feed import FEED_GAMES_SQL


def _both_sides(games: DataFrame, one: str, other: str, score: str, other_score: str, *keep: str) -> DataFrame:
    """Each game as seen by either side: ``team``, ``opponent``, ``own``, ``theirs``."""
    def side(a, b, x, y):
        return F.struct(F.col(a).alias("team"), F.col(b).alias("opponent"), F.col(x).cast("double").alias("own"),
                        F.col(y).cast("double").alias("theirs"))
    return games.select(*keep, F.inline(F.array(side(one, other, score, other_score), side(other, one, other_score, score))))


def team_map_audit(names: DataFrame, ids: DataFrame, games: DataFrame, results: DataFrame, tourney: DataFrame,
                   league_prefix: str = "M") -> DataFrame:
    """One row per feed team: its team by name, its team by results, and whether they agree.

    A final game against an opponent with a known team fits every team that has met this
    opponent in the same season with the same score.  The team that fits most games, and over
    half of them, is the team by results.  Repeated results count once.
    """
    columns = ["Season", "WTeamID", "LTeamID", "WScore", "LScore"]
    official = (results.where(F.col("League").startswith(league_prefix)).select(*columns)
                .unionByName(tourney.where(F.col("League").startswith(league_prefix)).select(*columns)))
    met = _both_sides(official, "WTeamID", "LTeamID", "WScore", "LScore", F.col("Season").alias("season")) \
        .withColumnRenamed("team", "candidate").withColumnRenamed("opponent", "opponent_id").distinct()
    final = games.where((F.col("status") == "final") & F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    played = _both_sides(final, "home_team_id", "away_team_id", "home_score", "away_score", "game_id", "season")
    known = ids.select(F.col("feed_team_id").alias("opponent"), F.col("canonical_id").alias("opponent_id"))
    played = played.join(known, "opponent")
    fits = (played.join(met, ["season", "opponent_id", "own", "theirs"])
            .groupBy("team", "candidate").agg(F.count_distinct("game_id").alias("fitting"))
            .groupBy("team", "fitting").agg(F.count(F.lit(1)).alias("equals"), F.min("candidate").alias("candidate"))
            .groupBy("team").agg(F.max(F.struct("fitting", "equals", "candidate")).alias("best")))
    totals = played.groupBy("team").agg(F.count_distinct("game_id").alias("games"))
    rows = (names.select("feed_team_id").distinct().join(ids, "feed_team_id", "left")
            .join(totals.withColumnRenamed("team", "feed_team_id"), "feed_team_id", "left")
            .join(fits.withColumnRenamed("team", "feed_team_id"), "feed_team_id", "left"))
    proven = F.coalesce((F.col("best.equals") == 1) & (2 * F.col("best.fitting") > F.col("games")), F.lit(False))
    found = rows.select("feed_team_id", F.col("canonical_id").alias("mapped_team_id"),
                        F.when(proven, F.col("best.candidate")).alias("result_team_id"),
                        F.coalesce("games", F.lit(0)).alias("games"), F.when(proven, F.col("best.fitting")).otherwise(0).alias("fitting_games"))
    status = (F.when(F.col("result_team_id").isNull(), "unproven").when(F.col("mapped_team_id").isNull(), "proposed")
              .when(F.col("mapped_team_id") == F.col("result_team_id"), "confirmed").otherwise("conflict"))
    return found.withColumn("status", status)


# The audit as DuckDB SQL over the raw tables.
TEAM_MAP_AUDIT_SQL = f"""
WITH ids AS (SELECT feed_team_id, min(team_id) AS team_id FROM ({TEAM_ID_MAP_SQL}) WHERE mapped GROUP BY ALL),
r AS (SELECT League, Season, WTeamID, LTeamID, WScore, LScore FROM regular_results
      UNION ALL SELECT League, Season, WTeamID, LTeamID, WScore, LScore FROM tourney_results),
g AS (SELECT * FROM ({FEED_GAMES_SQL}) WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL),
played AS (
  SELECT s.*, ids.team_id AS opp FROM (
    SELECT game_id, season, home_team_id AS team, away_team_id AS opponent, home_score AS x, away_score AS y FROM g
    UNION ALL SELECT game_id, season, away_team_id, home_team_id, away_score, home_score FROM g) s
  JOIN ids ON ids.feed_team_id = s.opponent),
fits AS (
  SELECT p.team, t.candidate, count(DISTINCT p.game_id) AS n FROM played p JOIN (
    SELECT Season, WTeamID AS candidate, LTeamID AS opp, WScore AS x, LScore AS y FROM r WHERE starts_with(League, 'M')
    UNION ALL SELECT Season, LTeamID, WTeamID, LScore, WScore FROM r WHERE starts_with(League, 'M')) t
  ON t.Season = p.season AND t.opp = p.opp AND t.x = p.x AND t.y = p.y GROUP BY ALL),
totals AS (SELECT team, count(DISTINCT game_id) AS games FROM played GROUP BY ALL),
best AS (SELECT f.* FROM fits f JOIN totals USING (team) WHERE 2 * n > games
         AND NOT EXISTS (SELECT 1 FROM fits o WHERE o.team = f.team AND o.candidate <> f.candidate AND o.n >= f.n))
SELECT f.feed_team_id, ids.team_id AS mapped_team_id, b.candidate AS result_team_id, coalesce(t.games, 0) AS games,
       coalesce(b.n, 0) AS fitting_games,
       CASE WHEN b.candidate IS NULL THEN 'unproven' WHEN ids.team_id IS NULL THEN 'proposed'
            WHEN ids.team_id = b.candidate THEN 'confirmed' ELSE 'conflict' END AS status
FROM (SELECT DISTINCT feed_team_id FROM ({FEED_TEAM_NAMES_SQL})) f LEFT JOIN ids USING (feed_team_id)
LEFT JOIN totals t ON t.team = f.feed_team_id LEFT JOIN best b ON b.team = f.feed_team_id
"""
