"""Entity resolution of feed team names to canonical ids, and conformed feed tables.

Matching is exact on the normalised name.  The candidate map (one row per
normalised name) and the per-feed-id map are aggregates whose size is
bounded by the team registry, so the planner can broadcast them by its size
threshold; nothing is hinted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.functions.expr import normalized_name, null_pair_high, null_pair_low
from tipoff.sources.feed import FEED_GAMES_SQL, FEED_LINES_SQL, game_day


def feed_team_names(games_raw: DataFrame, team_games_raw: DataFrame, lines_raw: DataFrame) -> DataFrame:
    """Distinct (feed name, feed id) over every naming role of the three feed tables."""
    pairs = F.array(F.struct(F.col("homeTeam").alias("n"), F.col("homeTeamId").alias("i")),
                    F.struct(F.col("awayTeam").alias("n"), F.col("awayTeamId").alias("i")))
    roles = F.array(F.struct(F.col("team").alias("n"), F.col("teamId").alias("i")),
                    F.struct(F.col("opponent").alias("n"), F.col("opponentId").alias("i")))
    both = (games_raw.select(F.inline(pairs))
            .unionByName(lines_raw.select(F.inline(pairs)))
            .unionByName(team_games_raw.select(F.inline(roles))))
    return (both.where(F.col("n").isNotNull())
            .select(F.col("n").alias("feed_name"), F.col("i").cast("bigint").alias("feed_team_id"))
            .distinct())


def name_candidates(teams: DataFrame, spellings: DataFrame, league_prefix: str = "M") -> DataFrame:
    """Normalised name -> smallest canonical id holding it as a name or alias."""
    names = (teams.where(F.col("League").startswith(league_prefix) & F.col("TeamName").isNotNull())
             .select(F.col("TeamName").alias("name"), "TeamID"))
    aliases = (spellings.where(F.col("TeamNameSpelling").isNotNull())
               .select(F.col("TeamNameSpelling").alias("name"), "TeamID"))
    return (names.unionByName(aliases)
            .groupBy(normalized_name(F.col("name")).alias("norm"))
            .agg(F.min("TeamID").alias("team_id")))


def team_id_map(feed_names: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each feed (name, id) with its canonical id, or null and ``mapped = false``."""
    keyed = feed_names.withColumn("norm", normalized_name(F.col("feed_name")))
    return (keyed.join(candidates, "norm", "left")
            .select("feed_name", "feed_team_id", "team_id",
                    F.col("team_id").isNotNull().alias("mapped")))


def feed_id_map(id_map: DataFrame) -> DataFrame:
    """Feed id -> smallest canonical id among its mapped names (one row per feed id)."""
    return (id_map.where(F.col("mapped")).groupBy("feed_team_id")
            .agg(F.min("team_id").alias("canonical_id")))


def _attach(df: DataFrame, ids: DataFrame, feed_col: str, out_col: str) -> DataFrame:
    m = ids.select(F.col("feed_team_id").alias(feed_col), F.col("canonical_id").alias(out_col))
    return df.join(m, feed_col, "left")


#: Columns of a feed game that its conformed row is made from.
CONFORMED_GAME_INPUTS = ("game_id", "season", "start_date", "home_team_id", "away_team_id", "home_score", "away_score", "status")


def conform_feed_games(games: DataFrame, ids: DataFrame) -> DataFrame:
    """Feed games with canonical home and away ids, game date and canonical pair."""
    out = _attach(_attach(games, ids, "home_team_id", "home_canonical_id"), ids, "away_team_id",
                  "away_canonical_id")
    h, a = F.col("home_canonical_id"), F.col("away_canonical_id")
    return out.select("game_id", "season", "start_date", game_day(F.col("start_date")).alias("game_date"),
                      "home_team_id", "away_team_id", "home_canonical_id", "away_canonical_id",
                      null_pair_low(h, a).alias("team_low"), null_pair_high(h, a).alias("team_high"),
                      "home_score", "away_score", "status")


def conform_feed_lines(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """Provider quotes with canonical ids, game date and canonical pair."""
    out = _attach(_attach(lines, ids, "home_team_id", "home_canonical_id"), ids, "away_team_id",
                  "away_canonical_id")
    h, a = F.col("home_canonical_id"), F.col("away_canonical_id")
    return out.select("game_id", "provider", "season", game_day(F.col("start_date")).alias("game_date"),
                      "home_canonical_id", "away_canonical_id", null_pair_low(h, a).alias("team_low"),
                      null_pair_high(h, a).alias("team_high"), "spread", "spread_open", "over_under")


def conform_feed_team_games(team_games: DataFrame, ids: DataFrame, teams: DataFrame) -> DataFrame:
    """Feed team games with canonical team and opponent ids, league and game date."""
    out = _attach(_attach(team_games, ids, "team_id", "canonical_team_id"), ids, "opponent_id",
                  "canonical_opp_id")
    leagues = teams.select(F.col("TeamID").alias("canonical_team_id"), F.col("League").alias("league"))
    out = out.join(leagues, "canonical_team_id", "left")

    def leaf(name):
        return F.col(name) if name in team_games.columns else F.lit(None).cast("bigint")

    return out.select("game_id", "team_id", "opponent_id", "canonical_team_id", "canonical_opp_id",
                      "league", "season", game_day(F.col("start_date")).alias("game_date"),
                      leaf("team_stats_points_total").cast("bigint").alias("team_stats_points_total"),
                      leaf("opponent_stats_points_total").cast("bigint").alias("opponent_stats_points_total"))


def mapping_summary(id_map: DataFrame, sample: int = 20) -> DataFrame:
    """Totals, mapped share and the first unmatched names in code-point order.

    The sample is a top-k of distinct unmatched names (bounded by ``sample``)
    stacked under the map rows, so one global aggregate yields both the
    counts and the list; no single-row join is needed.
    """
    unmatched = (id_map.where(~F.col("mapped")).select("feed_name").distinct()
                 .orderBy("feed_name").limit(sample))
    rows = id_map.select(F.col("mapped"), F.lit(None).cast("string").alias("sample_name"))
    tall = rows.unionByName(unmatched.select(F.lit(None).cast("boolean").alias("mapped"),
                                             F.col("feed_name").alias("sample_name")))
    agg = tall.agg(F.count("mapped").alias("total"), F.count_if(F.col("mapped")).alias("mapped"),
                   F.count_if(~F.col("mapped")).alias("unmapped"),
                   F.collect_list("sample_name").alias("names"))
    # Spark orders strings by their UTF-8 bytes, which is code-point order.
    return agg.select(
        "total", "mapped", "unmapped",
        F.coalesce(F.try_divide(F.col("mapped"), F.col("total")).cast("double"), F.lit(0.0)).alias("mapped_pct"),
        F.sort_array("names").alias("unmatched_sample"))


def feed_coverage(conformed_team_games: DataFrame) -> DataFrame:
    """Per season: team-game rows, distinct games and distinct mapped teams."""
    return conformed_team_games.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("game_id").alias("games"),
        F.count_distinct("canonical_team_id").alias("mapped_teams"))


# Distinct feed (name, id) over every naming role, as DuckDB SQL over the raw feed tables.
FEED_TEAM_NAMES_SQL = """
SELECT DISTINCT n AS feed_name, CAST(i AS BIGINT) AS feed_team_id FROM (
  SELECT homeTeam AS n, homeTeamId AS i FROM feed_games
  UNION ALL SELECT awayTeam, awayTeamId FROM feed_games
  UNION ALL SELECT homeTeam, homeTeamId FROM feed_lines
  UNION ALL SELECT awayTeam, awayTeamId FROM feed_lines
  UNION ALL SELECT team, teamId FROM feed_team_games
  UNION ALL SELECT opponent, opponentId FROM feed_team_games)
WHERE n IS NOT NULL
"""


def _norm_sql(col: str) -> str:
    return (f"trim(regexp_replace(replace(lower(coalesce({col}, '')), '&', ' and '), "
            f"'[^a-z0-9]+', ' ', 'g'))")


# Feed names resolved to the smallest men's team id with the same normalised name or alias.
TEAM_ID_MAP_SQL = f"""
WITH cand AS (
  SELECT {_norm_sql('name')} AS norm, min(TeamID) AS team_id FROM (
    SELECT TeamName AS name, TeamID FROM teams WHERE starts_with(League, 'M') AND TeamName IS NOT NULL
    UNION ALL
    SELECT TeamNameSpelling, TeamID FROM team_spellings WHERE TeamNameSpelling IS NOT NULL)
  GROUP BY 1),
names AS ({FEED_TEAM_NAMES_SQL})
SELECT n.feed_name, n.feed_team_id, c.team_id, c.team_id IS NOT NULL AS mapped
FROM names n LEFT JOIN cand c ON c.norm = {_norm_sql('n.feed_name')}
"""

# Per season: last-arrival team-game rows, distinct games and distinct mapped canonical teams.
FEED_COVERAGE_SQL = f"""
WITH tg AS (
  SELECT gameId AS game_id, teamId AS team_id, season FROM (
    SELECT *, row_number() OVER (PARTITION BY gameId, teamId ORDER BY fetched_at DESC) AS rn
    FROM feed_team_games)
  WHERE rn = 1),
ids AS (SELECT feed_team_id, min(team_id) AS canonical_id FROM ({TEAM_ID_MAP_SQL}) WHERE mapped
        GROUP BY feed_team_id)
SELECT season, count(*) AS rows, count(DISTINCT game_id) AS games, count(DISTINCT ids.canonical_id) AS mapped_teams
FROM tg LEFT JOIN ids ON tg.team_id = ids.feed_team_id
GROUP BY season
"""

# Feed games with canonical home and away ids (smallest mapped id per feed id), game date and pair.
CONFORM_FEED_GAMES_SQL = f"""
WITH g AS ({FEED_GAMES_SQL}),
ids AS (SELECT feed_team_id, min(team_id) AS canonical_id FROM ({TEAM_ID_MAP_SQL}) WHERE mapped
        GROUP BY feed_team_id)
SELECT g.game_id, g.season, g.start_date, TRY_CAST(substr(g.start_date, 1, 10) AS DATE) AS game_date,
       g.home_team_id, g.away_team_id, h.canonical_id AS home_canonical_id, a.canonical_id AS away_canonical_id,
       CASE WHEN h.canonical_id IS NULL OR a.canonical_id IS NULL THEN NULL
            ELSE least(h.canonical_id, a.canonical_id) END AS team_low,
       CASE WHEN h.canonical_id IS NULL OR a.canonical_id IS NULL THEN NULL
            ELSE greatest(h.canonical_id, a.canonical_id) END AS team_high,
       g.home_score, g.away_score, g.status
FROM g LEFT JOIN ids h ON g.home_team_id = h.feed_team_id LEFT JOIN ids a ON g.away_team_id = a.feed_team_id
"""

# Provider quotes with canonical home and away ids, game date and pair.
CONFORM_FEED_LINES_SQL = f"""
WITH l AS ({FEED_LINES_SQL}),
ids AS (SELECT feed_team_id, min(team_id) AS canonical_id FROM ({TEAM_ID_MAP_SQL}) WHERE mapped
        GROUP BY feed_team_id)
SELECT l.game_id, l.provider, l.season, TRY_CAST(substr(l.start_date, 1, 10) AS DATE) AS game_date,
       h.canonical_id AS home_canonical_id, a.canonical_id AS away_canonical_id,
       CASE WHEN h.canonical_id IS NULL OR a.canonical_id IS NULL THEN NULL
            ELSE least(h.canonical_id, a.canonical_id) END AS team_low,
       CASE WHEN h.canonical_id IS NULL OR a.canonical_id IS NULL THEN NULL
            ELSE greatest(h.canonical_id, a.canonical_id) END AS team_high,
       l.spread, l.spread_open, l.over_under
FROM l LEFT JOIN ids h ON l.home_team_id = h.feed_team_id LEFT JOIN ids a ON l.away_team_id = a.feed_team_id
"""
