"""How teams stood at earlier times: external rank paths and both teams' state before each game."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.operators.ratings import EloParams


def ranking_history(rankings: DataFrame, teams: DataFrame, cutoff_day: int = 133) -> DataFrame:
    """Every published rank with the team's previous one in that system; ``in_consensus`` marks the
    editions that the ranking consensus uses (each system's last one up to the cutoff)."""
    used = rankings.where(F.col("RankingDayNum") <= cutoff_day).groupBy("Season", "SystemName").agg(
        F.max("RankingDayNum").alias("used_day"))
    leagues = teams.select("TeamID", F.col("League").alias("league"))
    path = Window.partitionBy("Season", "SystemName", "TeamID").orderBy("RankingDayNum")
    previous = F.lag("OrdinalRank").over(path)
    return (rankings.withColumn("previous_rank", previous).join(used, ["Season", "SystemName"], "left")
            .join(leagues, "TeamID", "left")
            .select("league", F.col("Season").alias("season"), F.col("SystemName").alias("system_name"),
                    F.col("TeamID").alias("team_id"), F.col("RankingDayNum").alias("ranking_day_num"),
                    F.col("OrdinalRank").alias("ordinal_rank"), "previous_rank",
                    (F.col("previous_rank") - F.col("OrdinalRank")).alias("rank_change"),
                    F.coalesce(F.col("RankingDayNum") == F.col("used_day"), F.lit(False)).alias("in_consensus")))


def _rank_changes(rankings: DataFrame) -> DataFrame:
    """Per team and day: what the day's editions add to the sum and the number of its current ranks.

    A rank counts from its edition's day until the system's next edition replaces it, so
    running totals of these changes give the mean current rank without a range join.
    """
    editions = rankings.select("Season", "SystemName", "RankingDayNum").distinct()
    order = Window.partitionBy("Season", "SystemName").orderBy("RankingDayNum")
    editions = editions.withColumn("next_day", F.lead("RankingDayNum").over(order))
    ranks = rankings.groupBy("Season", "SystemName", "RankingDayNum", "TeamID").agg(F.min("OrdinalRank").alias("rank"))
    changes = F.array(F.struct(F.col("RankingDayNum").alias("day_num"), F.col("rank").alias("ranks"), F.lit(1).alias("systems")),
                      F.struct(F.col("next_day").alias("day_num"), (-F.col("rank")).alias("ranks"), F.lit(-1).alias("systems")))
    return (ranks.join(editions, ["Season", "SystemName", "RankingDayNum"])
            .select(F.col("Season").alias("season"), F.col("TeamID").alias("team_id"), F.inline(changes))
            .where(F.col("day_num").isNotNull())
            .groupBy("season", "team_id", "day_num").agg(F.sum("ranks").alias("ranks"), F.sum("systems").alias("systems")))


def team_days(facts: DataFrame, elo: DataFrame, rankings: DataFrame, params: EloParams = EloParams()) -> DataFrame:
    """Each team's record, rest, rating and mean external rank before every day on which it plays."""
    team = ["league", "season", "team_id"]
    margin = F.col("team_score") - F.col("opp_score")
    played = facts.groupBy(*team, "day_num").agg(F.count(F.lit(1)).alias("n"), F.sum("win").alias("w"),
                                                 F.count(margin).alias("m"), F.sum(margin).alias("s"))
    rated = elo.groupBy(*team, "day_num").agg(F.max_by("elo_after", "game_seq").alias("rating"))
    season = Window.partitionBy(*team).orderBy("day_num").rowsBetween(Window.unboundedPreceding, -1)
    career = Window.partitionBy("league", "team_id").orderBy("season", "day_num").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("rating").isNotNull(), F.struct("season", "rating")), ignorenulls=True).over(career)
    carried = params.base + params.carry_over * (F.col("last.rating") - params.base)
    days = played.join(rated, [*team, "day_num"], "left").withColumn("last", last).select(
        *team, "day_num", F.coalesce(F.sum("n").over(season), F.lit(0)).alias("games"),
        (F.sum("w").over(season) / F.sum("n").over(season)).alias("win_rate"),
        F.try_divide(F.sum("s").over(season), F.sum("m").over(season)).alias("avg_margin"),
        (F.col("day_num") - F.max("day_num").over(season)).alias("rest_days"),
        F.when(F.col("last").isNull(), params.base).when(F.col("last.season") == F.col("season"), F.col("last.rating"))
        .otherwise(carried).alias("elo"))
    # Within a day the team's own row comes first, so that day's editions do not count yet.
    both = days.withColumn("edition", F.lit(False)).unionByName(
        _rank_changes(rankings).withColumn("edition", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("season", "team_id").orderBy("day_num", "edition").rowsBetween(Window.unboundedPreceding, 0)
    ext_rank = F.try_divide(F.sum("ranks").over(so_far), F.sum("systems").over(so_far))
    return both.withColumn("ext_rank", ext_rank).where(~F.col("edition")).drop("edition", "ranks", "systems")


def pregame_features(facts: DataFrame, days: DataFrame) -> DataFrame:
    """One row per game: both teams as they stood before its day, and whether the lower id won."""
    low_won = F.col("team_id") == F.col("team_low")
    swapped = F.when(F.col("team_loc") == "H", "A").when(F.col("team_loc") == "A", "H").otherwise(F.col("team_loc"))
    games = facts.where(F.col("win") == 1).select(
        "league", "season", "day_num", "game_key", "team_low", "team_high",
        F.when(low_won, F.col("team_loc")).otherwise(swapped).alias("low_loc"), low_won.cast("bigint").alias("target_low_wins"))
    for side in ("low", "high"):
        state = days.select("league", "season", "day_num", F.col("team_id").alias(f"team_{side}"), *[
            F.col(c).alias(f"{c}_{side}") for c in ("games", "win_rate", "avg_margin", "rest_days", "ext_rank", "elo")])
        games = games.join(state, ["league", "season", "day_num", f"team_{side}"], "left")
    stats = [f"{c}_{side}" for side in ("low", "high") for c in ("games", "win_rate", "avg_margin", "rest_days", "ext_rank", "elo")]
    return games.select("league", "season", "day_num", "game_key", "team_low", "team_high", "low_loc", "target_low_wins", *stats)


# Rank path per season, system and team, with the editions of the consensus marked, as DuckDB SQL.
RANKING_HISTORY_SQL = """
WITH used AS (SELECT Season, SystemName, max(RankingDayNum) AS day FROM rankings WHERE RankingDayNum <= 133 GROUP BY ALL)
SELECT t.League AS league, r.Season AS season, r.SystemName AS system_name, r.TeamID AS team_id,
       r.RankingDayNum AS ranking_day_num, r.OrdinalRank AS ordinal_rank,
       lag(r.OrdinalRank) OVER path AS previous_rank, lag(r.OrdinalRank) OVER path - r.OrdinalRank AS rank_change,
       coalesce(r.RankingDayNum = u.day, false) AS in_consensus
FROM rankings r LEFT JOIN used u USING (Season, SystemName) LEFT JOIN teams t ON t.TeamID = r.TeamID
WINDOW path AS (PARTITION BY r.Season, r.SystemName, r.TeamID ORDER BY r.RankingDayNum)
"""

# Every game with both teams' record and current external ranks before its day (ratings left out).
PREGAME_RECORD_SQL = """
WITH g AS (SELECT row_number() OVER () AS n, *, least(WTeamID, LTeamID) AS low, greatest(WTeamID, LTeamID) AS high
           FROM regular_results),
sides AS (SELECT League, Season, DayNum, WTeamID AS team, 1 AS win, WScore - LScore AS margin FROM regular_results
          UNION ALL SELECT League, Season, DayNum, LTeamID, 0, LScore - WScore FROM regular_results),
asked AS (SELECT DISTINCT League, Season, DayNum, team FROM sides),
record AS (SELECT a.League, a.Season, a.DayNum, a.team, count(s.team) AS games, avg(s.win) AS win_rate,
                  avg(s.margin) AS avg_margin, a.DayNum - max(s.DayNum) AS rest_days
           FROM asked a LEFT JOIN sides s ON s.League = a.League AND s.Season = a.Season AND s.team = a.team
                AND s.DayNum < a.DayNum GROUP BY a.League, a.Season, a.DayNum, a.team),
editions AS (SELECT *, lead(RankingDayNum) OVER (PARTITION BY Season, SystemName ORDER BY RankingDayNum) AS next_day
             FROM (SELECT DISTINCT Season, SystemName, RankingDayNum FROM rankings)),
ranks AS (SELECT a.Season, a.DayNum, a.team, avg(r.OrdinalRank) AS ext_rank
          FROM (SELECT DISTINCT Season, DayNum, team FROM asked) a
          JOIN rankings r ON r.Season = a.Season AND r.TeamID = a.team AND r.RankingDayNum < a.DayNum
          JOIN editions e ON e.Season = r.Season AND e.SystemName = r.SystemName AND e.RankingDayNum = r.RankingDayNum
               AND coalesce(e.next_day, 9999) >= a.DayNum GROUP BY ALL)
SELECT g.League AS league, g.Season AS season, g.DayNum AS day_num, g.low AS team_low, g.high AS team_high,
       CAST(g.WTeamID = g.low AS BIGINT) AS target_low_wins,
       a.games AS games_low, a.win_rate AS win_rate_low, a.avg_margin AS avg_margin_low, a.rest_days AS rest_days_low,
       x.ext_rank AS ext_rank_low, b.games AS games_high, b.win_rate AS win_rate_high, b.avg_margin AS avg_margin_high,
       b.rest_days AS rest_days_high, y.ext_rank AS ext_rank_high
FROM g JOIN record a ON a.League = g.League AND a.Season = g.Season AND a.DayNum = g.DayNum AND a.team = g.low
JOIN record b ON b.League = g.League AND b.Season = g.Season AND b.DayNum = g.DayNum AND b.team = g.high
LEFT JOIN ranks x ON x.Season = g.Season AND x.DayNum = g.DayNum AND x.team = g.low
LEFT JOIN ranks y ON y.Season = g.Season AND y.DayNum = g.DayNum AND y.team = g.high
"""
