"""Team-season aggregates: record, recent form, efficiency and external rankings.

Each is one grouped aggregate keyed by (league, season, team_id).  Spark
plans the partial and final phases itself, so the shuffle carries one
partial row per team and task, not the games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TS = ("league", "season", "team_id")


def _floored(x, floor_value: float):
    """``max(x, floor)`` that keeps a null input null."""
    return F.when(x.isNotNull(), F.greatest(x, F.lit(floor_value)))


def season_record(facts: DataFrame, last_n: int = 5) -> DataFrame:
    """Record, scoring and the last ``last_n`` games' form per team-season.

    All rows count (repeats included, no day cutoff).  The form window takes
    the latest rows by (day_num, game_key), the final game included.  The
    row number and the aggregate share one partitioning, so one shuffle.
    """
    recent = Window.partitionBy(*TS).orderBy(
        F.col("day_num").desc(), F.col("game_key").desc_nulls_last(),
        F.col("team_score").desc_nulls_last(), F.col("opp_score").desc_nulls_last())
    ranked = facts.withColumn("_recent", F.row_number().over(recent))
    last = F.col("_recent") <= last_n

    def tail(x):
        return F.when(last, x)

    margin = F.col("team_score") - F.col("opp_score")
    agg = ranked.groupBy(*TS).agg(
        F.count(F.lit(1)).alias("games_played"),
        F.sum("win").cast("bigint").alias("wins"),
        F.avg("team_score").alias("avg_pts_for"),
        F.avg("opp_score").alias("avg_pts_against"),
        F.avg(margin).alias("avg_margin"),
        F.avg("num_ot").alias("avg_num_ot"),
        F.avg(tail(F.col("team_score"))).alias("last5_avg_pts_for"),
        F.avg(tail(F.col("opp_score"))).alias("last5_avg_pts_against"),
        F.avg(tail(margin)).alias("last5_avg_margin"),
        F.avg(tail(F.col("win"))).alias("last5_win_rate"),
        F.try_divide(F.sum(tail(F.col("fgm"))), F.sum(tail(F.col("fga")))).alias("last5_fg_pct"),
    )
    return agg.select(
        *TS, "games_played", "wins", (F.col("games_played") - F.col("wins")).alias("losses"),
        (F.col("wins") / F.col("games_played")).alias("win_rate"),
        "avg_pts_for", "avg_pts_against", "avg_margin", "avg_num_ot",
        "last5_avg_pts_for", "last5_avg_pts_against", "last5_avg_margin", "last5_win_rate",
        "last5_fg_pct",
    )


def season_efficiency(facts: DataFrame) -> DataFrame:
    """Shooting rates from season sums, box-score means, possessions and ratings."""
    c = F.col
    agg = facts.groupBy(*TS).agg(
        F.try_divide(F.sum("fgm"), F.sum("fga")).alias("fg_pct"),
        F.try_divide(F.sum("fgm3"), F.sum("fga3")).alias("fg3_pct"),
        F.try_divide(F.sum("ftm"), F.sum("fta")).alias("ft_pct"),
        F.try_divide(F.sum("opp_fgm"), F.sum("opp_fga")).alias("opp_fg_pct"),
        F.avg("oreb").alias("avg_oreb"), F.avg("dreb").alias("avg_dreb"),
        F.avg("ast").alias("avg_ast"), F.avg("tov").alias("avg_tov"),
        F.avg("stl").alias("avg_stl"), F.avg("blk").alias("avg_blk"),
        F.avg("opp_tov").alias("avg_opp_tov"),
        F.avg(c("fga") - c("oreb") + c("tov") + F.lit(0.475) * c("fta")).alias("avg_possessions"),
        F.avg((c("oreb") + c("dreb")) - (c("opp_oreb") + c("opp_dreb"))).alias("avg_reb_margin"),
        F.avg("team_score").alias("_pts_for"), F.avg("opp_score").alias("_pts_against"),
    )
    pace = _floored(c("avg_possessions"), 40.0)
    off = F.lit(100.0) * c("_pts_for") / pace
    dfn = F.lit(100.0) * c("_pts_against") / pace
    return agg.select(
        *TS, "fg_pct", "fg3_pct", "ft_pct", "opp_fg_pct", "avg_oreb", "avg_dreb", "avg_ast",
        "avg_tov", "avg_stl", "avg_blk", "avg_opp_tov", "avg_possessions", "avg_reb_margin",
        (c("avg_ast") / _floored(c("avg_tov"), 0.1)).alias("ast_to_ratio"),
        (c("avg_stl") + c("avg_blk")).alias("avg_stl_blk"),
        off.alias("off_rating"), dfn.alias("def_rating"), (off - dfn).alias("net_rating"),
    )


def ranking_consensus(rankings: DataFrame, teams: DataFrame, cutoff_day: int = 133) -> DataFrame:
    """Mean, median, best and count of ranks from each system's last edition up to the cutoff.

    The latest edition per (season, system) is a grouped max joined back by
    a semi join, not a window over the raw rankings: one heavy system then
    spreads over many editions instead of landing in one window partition.
    """
    early = rankings.where(F.col("RankingDayNum") <= cutoff_day)
    latest = (early.groupBy("Season", "SystemName")
              .agg(F.max("RankingDayNum").alias("RankingDayNum")))
    kept = early.join(latest, ["Season", "SystemName", "RankingDayNum"], "left_semi")
    agg = kept.groupBy(F.col("Season").alias("season"), F.col("TeamID").alias("team_id")).agg(
        F.avg("OrdinalRank").alias("ext_mean_rank"),
        F.median("OrdinalRank").cast("double").alias("ext_median_rank"),
        F.min("OrdinalRank").alias("ext_best_rank"),
        F.count(F.lit(1)).alias("ext_n_systems"),
    )
    leagues = teams.select(F.col("TeamID").alias("team_id"), F.col("League").alias("league"))
    return agg.join(leagues, "team_id", "left").select(
        "league", "season", "team_id", "ext_mean_rank", "ext_median_rank", "ext_best_rank",
        "ext_n_systems")


def _facts_sql():
    from tipoff.operators.conform import TEAM_GAMES_SQL
    return TEAM_GAMES_SQL


# Record and last-five form per team-season, as DuckDB SQL over `regular_results`.
SEASON_RECORD_SQL = f"""
WITH facts AS ({_facts_sql()}),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY league, season, team_id
           ORDER BY day_num DESC, game_key DESC NULLS LAST, team_score DESC NULLS LAST,
                    opp_score DESC NULLS LAST) AS rn
  FROM facts)
SELECT league, season, team_id, count(*) AS games_played, CAST(sum(win) AS BIGINT) AS wins,
       CAST(count(*) - sum(win) AS BIGINT) AS losses, sum(win) / count(*) AS win_rate,
       avg(team_score) AS avg_pts_for, avg(opp_score) AS avg_pts_against,
       avg(team_score - opp_score) AS avg_margin, avg(num_ot) AS avg_num_ot,
       avg(team_score) FILTER (WHERE rn <= 5) AS last5_avg_pts_for,
       avg(opp_score) FILTER (WHERE rn <= 5) AS last5_avg_pts_against,
       avg(team_score - opp_score) FILTER (WHERE rn <= 5) AS last5_avg_margin,
       avg(win) FILTER (WHERE rn <= 5) AS last5_win_rate,
       sum(fgm) FILTER (WHERE rn <= 5) / nullif(sum(fga) FILTER (WHERE rn <= 5), 0) AS last5_fg_pct
FROM ranked GROUP BY league, season, team_id
"""

# Shooting, box means, possessions and ratings per team-season.
SEASON_EFFICIENCY_SQL = f"""
WITH facts AS ({_facts_sql()}),
agg AS (
  SELECT league, season, team_id,
         sum(fgm) / nullif(sum(fga), 0) AS fg_pct, sum(fgm3) / nullif(sum(fga3), 0) AS fg3_pct,
         sum(ftm) / nullif(sum(fta), 0) AS ft_pct, sum(opp_fgm) / nullif(sum(opp_fga), 0) AS opp_fg_pct,
         avg(oreb) AS avg_oreb, avg(dreb) AS avg_dreb, avg(ast) AS avg_ast, avg(tov) AS avg_tov,
         avg(stl) AS avg_stl, avg(blk) AS avg_blk, avg(opp_tov) AS avg_opp_tov,
         avg(fga - oreb + tov + 0.475 * fta) AS avg_possessions,
         avg((oreb + dreb) - (opp_oreb + opp_dreb)) AS avg_reb_margin,
         avg(team_score) AS pts_for, avg(opp_score) AS pts_against
  FROM facts GROUP BY league, season, team_id)
SELECT league, season, team_id, fg_pct, fg3_pct, ft_pct, opp_fg_pct, avg_oreb, avg_dreb, avg_ast,
       avg_tov, avg_stl, avg_blk, avg_opp_tov, avg_possessions, avg_reb_margin,
       avg_ast / CASE WHEN avg_tov IS NULL THEN NULL ELSE greatest(avg_tov, 0.1) END AS ast_to_ratio,
       avg_stl + avg_blk AS avg_stl_blk,
       100.0 * pts_for / CASE WHEN avg_possessions IS NULL THEN NULL ELSE greatest(avg_possessions, 40) END AS off_rating,
       100.0 * pts_against / CASE WHEN avg_possessions IS NULL THEN NULL ELSE greatest(avg_possessions, 40) END AS def_rating,
       100.0 * pts_for / CASE WHEN avg_possessions IS NULL THEN NULL ELSE greatest(avg_possessions, 40) END
       - 100.0 * pts_against / CASE WHEN avg_possessions IS NULL THEN NULL ELSE greatest(avg_possessions, 40) END AS net_rating
FROM agg
"""

# Consensus of each system's last ranking edition up to day 133.
RANKING_CONSENSUS_SQL = """
WITH early AS (SELECT * FROM rankings WHERE RankingDayNum <= 133),
latest AS (SELECT Season, SystemName, max(RankingDayNum) AS day FROM early GROUP BY Season, SystemName),
kept AS (
  SELECT e.* FROM early e JOIN latest l
    ON e.Season = l.Season AND e.SystemName = l.SystemName AND e.RankingDayNum = l.day),
agg AS (
  SELECT Season AS season, TeamID AS team_id, avg(OrdinalRank) AS ext_mean_rank,
         CAST(median(OrdinalRank) AS DOUBLE) AS ext_median_rank, min(OrdinalRank) AS ext_best_rank,
         count(*) AS ext_n_systems
  FROM kept GROUP BY Season, TeamID)
SELECT t.League AS league, a.season, a.team_id, a.ext_mean_rank, a.ext_median_rank, a.ext_best_rank,
       a.ext_n_systems
FROM agg a LEFT JOIN teams t ON t.TeamID = a.team_id
"""

# Ten best mean margins per league-season, ties by team id.
MARGIN_LEADERS_SQL = f"""
SELECT league, season, rank, team_id, avg_margin, games_played, win_rate FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY league, season
                                    ORDER BY round(avg_margin, 6) DESC NULLS LAST, team_id) AS BIGINT) AS rank
  FROM ({SEASON_RECORD_SQL}))
WHERE rank <= 10
"""
