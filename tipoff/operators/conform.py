"""Silver conforming: team-view game facts, registries, seeds, labels and splits.

Every function is a narrow projection or a single grouped aggregate over the
raw tables, so each plans to one scan with at most one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.functions.expr import game_key, null_pair_high, null_pair_low, seed_number

# Box-score statistics of the raw results, in stored order, with the names
# the team fact uses for them.
BOX_STATS = (
    ("FGM", "fgm"), ("FGA", "fga"), ("FGM3", "fgm3"), ("FGA3", "fga3"), ("FTM", "ftm"),
    ("FTA", "fta"), ("OR", "oreb"), ("DR", "dreb"), ("Ast", "ast"), ("TO", "tov"),
    ("Stl", "stl"), ("Blk", "blk"), ("PF", "pf"),
)
BOX_COLUMNS = tuple(name for _, name in BOX_STATS)

TEAM_GAME_COLUMNS = (
    "league", "season", "day_num", "team_id", "opp_team_id", "team_score", "opp_score",
    "team_loc", "num_ot", "win", "team_low", "team_high", "game_key", "row_quality_pass",
) + BOX_COLUMNS + tuple("opp_" + c for c in BOX_COLUMNS)


def _box(df: DataFrame, prefix: str, raw: str):
    name = prefix + raw
    if name in df.columns:
        return F.col(name).cast("double")
    return F.lit(None).cast("double")


def team_games(results: DataFrame) -> DataFrame:
    """Two team-view rows per winner/loser result row.

    The winner row keeps the stored venue; the loser row swaps ``H`` and
    ``A`` (``N`` and null pass through).  Box statistics become doubles,
    own and ``opp_``; tables without box scores get typed nulls.  Adds the
    canonical pair, the game key and the row quality flag.  One scan, no
    shuffle: both rows come from one ``inline`` of a two-element array.
    """
    def side(team, opp, score, opp_score, loc, win, own, other):
        fields = [
            F.col(team).alias("team_id"), F.col(opp).alias("opp_team_id"),
            F.col(score).cast("double").alias("team_score"),
            F.col(opp_score).cast("double").alias("opp_score"),
            loc.alias("team_loc"), F.lit(win).cast("bigint").alias("win"),
        ]
        fields += [_box(results, own, raw).alias(name) for raw, name in BOX_STATS]
        fields += [_box(results, other, raw).alias("opp_" + name) for raw, name in BOX_STATS]
        return F.struct(*fields)

    wloc = F.col("WLoc")
    lloc = F.when(wloc == "H", "A").when(wloc == "A", "H").otherwise(wloc)
    sides = F.array(
        side("WTeamID", "LTeamID", "WScore", "LScore", wloc, 1, "W", "L"),
        side("LTeamID", "WTeamID", "LScore", "WScore", lloc, 0, "L", "W"),
    )
    rows = results.select(
        F.col("League").alias("league"), F.col("Season").alias("season"),
        F.col("DayNum").alias("day_num"), F.col("NumOT").alias("num_ot"),
        F.inline(sides),
    )
    low = null_pair_low(F.col("team_id"), F.col("opp_team_id"))
    high = null_pair_high(F.col("team_id"), F.col("opp_team_id"))
    passing = (F.col("team_id").isNotNull() & F.col("opp_team_id").isNotNull()
               & F.col("team_score").isNotNull() & F.col("opp_score").isNotNull())
    return (
        rows.withColumn("team_low", low).withColumn("team_high", high)
        .withColumn("game_key", game_key(F.col("league"), F.col("season"), F.col("day_num"),
                                         F.col("team_low"), F.col("team_high")))
        .withColumn("row_quality_pass", passing)
        .select(*TEAM_GAME_COLUMNS)
    )


def team_dim(teams: DataFrame) -> DataFrame:
    """League registry rows with league tag and membership years (null where absent)."""
    def opt(name):
        return F.col(name) if name in teams.columns else F.lit(None)
    return teams.select(
        F.col("League").alias("league"), F.col("TeamID").alias("team_id"),
        F.col("TeamName").alias("team_name"),
        opt("FirstD1Season").cast("bigint").alias("first_season"),
        opt("LastD1Season").cast("bigint").alias("last_season"),
    )


def name_keys(teams: DataFrame, spellings: DataFrame) -> DataFrame:
    """Every team name and alias with its normalised matching key."""
    from tipoff.functions.expr import normalized_name
    names = teams.select(F.lit("name").alias("source"), F.col("TeamID").alias("team_id"),
                         F.col("TeamName").alias("raw_name"))
    aliases = spellings.select(F.lit("spelling").alias("source"), F.col("TeamID").alias("team_id"),
                               F.col("TeamNameSpelling").alias("raw_name"))
    both = names.unionByName(aliases)
    return both.withColumn("norm", normalized_name(F.col("raw_name")))


def parse_pair_ids(requested: DataFrame, teams: DataFrame) -> DataFrame:
    """Split ``season_low_high`` ids and attach the league of the first team.

    Missing or non-integer parts are null; more than three parts make all
    three null.  Malformed ids are kept.
    """
    parts = F.split(F.col("ID"), "_")

    def part(i):
        return F.when(F.size(parts) <= 3, F.get(parts, i).try_cast("bigint"))

    parsed = requested.select(
        "ID", part(0).alias("season"), part(1).alias("team_low"), part(2).alias("team_high"),
        F.col("Pred").cast("double").alias("Pred"),
    )
    leagues = teams.select(F.col("TeamID").alias("team_low"), F.col("League").alias("league"))
    return (parsed.join(leagues, "team_low", "left")
            .select("ID", "season", "team_low", "team_high", "league", "Pred"))


def seed_map(seeds: DataFrame) -> DataFrame:
    """Seed number per seeded team; rows whose code has no digits are left out."""
    return (seeds.select(F.col("League").alias("league"), F.col("Season").alias("season"),
                         F.col("TeamID").alias("team_id"), seed_number(F.col("Seed")).alias("seed_num"))
            .where(F.col("seed_num").isNotNull()))


def pair_labels(tourney: DataFrame, target_season: int = 2026) -> DataFrame:
    """Past tournament games as canonical pairs labelled by whether the lower id won."""
    w, l = F.col("WTeamID"), F.col("LTeamID")
    return (tourney.where((F.col("Season") < target_season) & w.isNotNull() & l.isNotNull())
            .select(F.col("League").alias("league"), F.col("Season").alias("season"),
                    F.col("DayNum").alias("day_num"), F.least(w, l).alias("team_low"),
                    F.greatest(w, l).alias("team_high"),
                    (w < l).cast("bigint").alias("target_low_wins")))


def temporal_split(labels: DataFrame, holdout_season: int = 2025, target_season: int = 2026,
                   holdout_league_prefix: str = "M") -> DataFrame:
    """Train or holdout per labelled pair: leagues with the prefix hold out one season."""
    holds = F.col("league").startswith(holdout_league_prefix)
    return (labels.where(F.col("season") < target_season)
            .withColumn("split", F.when(holds & (F.col("season") == holdout_season), "holdout")
                        .otherwise("train")))


def quality_pass_rate(facts: DataFrame) -> DataFrame:
    """Passing share of team-game rows per league-season and overall (one scan, grouping sets)."""
    agg = facts.groupingSets(
        [[F.col("league"), F.col("season")], []], F.col("league"), F.col("season"),
    ).agg(F.count(F.lit(1)).alias("rows"),
          F.count_if(F.col("row_quality_pass")).alias("passing"))
    return agg.select("league", "season", "rows", "passing",
                      F.round(F.lit(100.0) * F.col("passing") / F.col("rows"), 1).alias("pass_pct"))


def game_summary(facts: DataFrame) -> DataFrame:
    """Per game key: mean points both ways and the number of winning rows."""
    return (facts.where(F.col("game_key").isNotNull())
            .groupBy("game_key", "league", "season", "day_num")
            .agg(F.avg("team_score").alias("avg_team_score"),
                 F.avg("opp_score").alias("avg_opp_score"),
                 F.sum("win").cast("bigint").alias("wins")))


def _box_sql(side: str, prefix: str) -> str:
    return ", ".join(f"CAST({side}{raw} AS DOUBLE) AS {prefix}{name}" for raw, name in BOX_STATS)


# Team-view game facts from winner/loser results, as DuckDB SQL over `regular_results`.
TEAM_GAMES_SQL = f"""
WITH sides AS (
  SELECT League AS league, Season AS season, DayNum AS day_num, WTeamID AS team_id,
         LTeamID AS opp_team_id, CAST(WScore AS DOUBLE) AS team_score,
         CAST(LScore AS DOUBLE) AS opp_score, WLoc AS team_loc, NumOT AS num_ot,
         CAST(1 AS BIGINT) AS win, {_box_sql('W', '')}, {_box_sql('L', 'opp_')}
  FROM regular_results
  UNION ALL
  SELECT League, Season, DayNum, LTeamID, WTeamID, CAST(LScore AS DOUBLE), CAST(WScore AS DOUBLE),
         CASE WHEN WLoc = 'H' THEN 'A' WHEN WLoc = 'A' THEN 'H' ELSE WLoc END, NumOT,
         CAST(0 AS BIGINT), {_box_sql('L', '')}, {_box_sql('W', 'opp_')}
  FROM regular_results),
keyed AS (
  SELECT *,
         CASE WHEN team_id IS NOT NULL AND opp_team_id IS NOT NULL
              THEN least(team_id, opp_team_id) END AS team_low,
         CASE WHEN team_id IS NOT NULL AND opp_team_id IS NOT NULL
              THEN greatest(team_id, opp_team_id) END AS team_high
  FROM sides)
SELECT league, season, day_num, team_id, opp_team_id, team_score, opp_score, team_loc, num_ot, win,
       team_low, team_high,
       league || '_' || CAST(season AS VARCHAR) || '_' || CAST(day_num AS VARCHAR) || '_'
         || CAST(team_low AS VARCHAR) || '_' || CAST(team_high AS VARCHAR) AS game_key,
       (team_id IS NOT NULL AND opp_team_id IS NOT NULL AND team_score IS NOT NULL
        AND opp_score IS NOT NULL) AS row_quality_pass,
       {", ".join(BOX_COLUMNS)}, {", ".join("opp_" + c for c in BOX_COLUMNS)}
FROM keyed
"""

# Passing share of team-game rows per league-season plus a total row.
QUALITY_PASS_RATE_SQL = f"""
WITH facts AS ({TEAM_GAMES_SQL})
SELECT league, season, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE row_quality_pass) AS BIGINT) AS passing,
       round(100.0 * count(*) FILTER (WHERE row_quality_pass) / count(*), 1) AS pass_pct
FROM facts GROUP BY GROUPING SETS ((league, season), ())
"""

# Per game key: mean points both ways and winning rows.
GAME_SUMMARY_SQL = f"""
WITH facts AS ({TEAM_GAMES_SQL})
SELECT game_key, league, season, day_num, avg(team_score) AS avg_team_score,
       avg(opp_score) AS avg_opp_score, CAST(sum(win) AS BIGINT) AS wins
FROM facts WHERE game_key IS NOT NULL GROUP BY game_key, league, season, day_num
"""

# Seed number of each seeded team.
SEED_MAP_SQL = """
SELECT League AS league, Season AS season, TeamID AS team_id,
       CAST(regexp_extract(Seed, '(\\d+)', 1) AS BIGINT) AS seed_num
FROM tourney_seeds WHERE regexp_matches(Seed, '\\d')
"""

# Tournament games before 2026 as labelled canonical pairs.
PAIR_LABELS_SQL = """
SELECT League AS league, Season AS season, DayNum AS day_num,
       least(WTeamID, LTeamID) AS team_low, greatest(WTeamID, LTeamID) AS team_high,
       CAST(WTeamID < LTeamID AS BIGINT) AS target_low_wins
FROM tourney_results
WHERE Season < 2026 AND WTeamID IS NOT NULL AND LTeamID IS NOT NULL
"""

# Team registry with league tag and membership years.
TEAM_DIM_SQL = """
SELECT League AS league, TeamID AS team_id, TeamName AS team_name,
       CAST(FirstD1Season AS BIGINT) AS first_season, CAST(LastD1Season AS BIGINT) AS last_season
FROM teams
"""

# Labelled pairs with the train or holdout split (men's leagues hold out 2025).
TEMPORAL_SPLIT_SQL = f"""
SELECT *, CASE WHEN league LIKE 'M%' AND season = 2025 THEN 'holdout' ELSE 'train' END AS split
FROM ({PAIR_LABELS_SQL})
"""

# Every team name and alias with its normalised matching key.
NORMALIZE_NAMES_SQL = """
SELECT source, team_id, raw_name,
       trim(regexp_replace(replace(lower(coalesce(raw_name, '')), '&', ' and '), '[^a-z0-9]+', ' ', 'g')) AS norm
FROM (SELECT 'name' AS source, TeamID AS team_id, TeamName AS raw_name FROM teams
      UNION ALL
      SELECT 'spelling', TeamID, TeamNameSpelling FROM team_spellings)
"""
