"""Landed results-feed payloads: typed tables, last-arrival de-duplication and slices.

A game can land many times (overlapping backfill windows, daily drops,
late corrections).  "Last arrival wins" is a grouped ``max_by`` on
``fetched_at``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Feed game payload field -> typed column name.
GAME_RENAMES = (
    ("id", "game_id"), ("season", "season"), ("seasonType", "season_type"), ("status", "status"),
    ("startDate", "start_date"), ("homeTeamId", "home_team_id"), ("homeTeam", "home_team"),
    ("homeConference", "home_conference"), ("homePoints", "home_score"),
    ("awayTeamId", "away_team_id"), ("awayTeam", "away_team"), ("awayConference", "away_conference"),
    ("awayPoints", "away_score"), ("neutralSite", "neutral_site"), ("conferenceGame", "conference_game"),
    ("gameNotes", "notes"), ("homeTeamEloStart", "home_elo_start"), ("homeTeamEloEnd", "home_elo_end"),
    ("awayTeamEloStart", "away_elo_start"), ("awayTeamEloEnd", "away_elo_end"),
    ("homeSeed", "home_seed"), ("awaySeed", "away_seed"), ("excitement", "excitement"),
    ("fetched_at", "fetched_at"),
)

GAME_SCHEMA = T.StructType([
    T.StructField("game_id", T.LongType()), T.StructField("season", T.LongType()),
    T.StructField("season_type", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("start_date", T.StringType()), T.StructField("home_team_id", T.LongType()),
    T.StructField("home_team", T.StringType()), T.StructField("home_conference", T.StringType()),
    T.StructField("home_score", T.DoubleType()), T.StructField("away_team_id", T.LongType()),
    T.StructField("away_team", T.StringType()), T.StructField("away_conference", T.StringType()),
    T.StructField("away_score", T.DoubleType()), T.StructField("neutral_site", T.BooleanType()),
    T.StructField("conference_game", T.BooleanType()), T.StructField("notes", T.StringType()),
    T.StructField("home_elo_start", T.DoubleType()), T.StructField("home_elo_end", T.DoubleType()),
    T.StructField("away_elo_start", T.DoubleType()), T.StructField("away_elo_end", T.DoubleType()),
    T.StructField("home_seed", T.DoubleType()), T.StructField("away_seed", T.DoubleType()),
    T.StructField("excitement", T.DoubleType()), T.StructField("fetched_at", T.TimestampType()),
])

# Team-game payload fields that are not stat trees -> typed column name.
TEAM_GAME_RENAMES = (
    ("gameId", "game_id"), ("season", "season"), ("seasonType", "season_type"),
    ("startDate", "start_date"), ("teamId", "team_id"), ("team", "team"), ("conference", "conference"),
    ("opponentId", "opponent_id"), ("opponent", "opponent"), ("opponentConference", "opponent_conference"),
    ("neutralSite", "neutral_site"), ("isHome", "is_home"), ("conferenceGame", "conference_game"),
    ("gameType", "game_type"), ("gameMinutes", "game_minutes"), ("pace", "pace"),
)
STAT_TREES = ("teamStats", "opponentStats")

# Line payload fields -> typed column name; quote fields are renamed separately.
LINE_RENAMES = (
    ("gameId", "game_id"), ("season", "season"), ("seasonType", "season_type"),
    ("startDate", "start_date"), ("homeTeamId", "home_team_id"), ("homeTeam", "home_team"),
    ("awayTeamId", "away_team_id"), ("awayTeam", "away_team"), ("homeScore", "home_score"),
    ("awayScore", "away_score"),
)
QUOTE_RENAMES = (
    ("provider", "provider"), ("spread", "spread"), ("spreadOpen", "spread_open"),
    ("overUnder", "over_under"), ("overUnderOpen", "over_under_open"),
    ("homeMoneyline", "home_moneyline"), ("awayMoneyline", "away_moneyline"),
)
QUOTE_TYPES = {"provider": "string"}
LINE_TYPES = {
    "game_id": T.LongType(), "season": T.LongType(), "season_type": T.StringType(),
    "start_date": T.StringType(), "home_team_id": T.LongType(), "home_team": T.StringType(),
    "away_team_id": T.LongType(), "away_team": T.StringType(), "home_score": T.DoubleType(),
    "away_score": T.DoubleType(),
}

LINE_COLUMNS = tuple(n for _, n in LINE_RENAMES) + ("quote_position",) + \
    tuple(n for _, n in QUOTE_RENAMES) + ("fetched_at",)


def snake_case(name: str) -> str:
    """camelCase field name -> snake_case (``threePointFieldGoals`` -> ``three_point_field_goals``)."""
    return re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name).lower()


def _typed(df: DataFrame, source: str, target: T.DataType) -> Column:
    if source in df.columns:
        return F.col(source).cast(target)
    return F.lit(None).cast(target)


def keep_last(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row greatest by ``order`` (nulls lowest).

    A ``max_by`` over whole rows sorts them.  They are therefore dealt out by key first: a
    shuffled part is small, while a task that reads files may hold millions of wide rows.
    """
    payload = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*[F.col(c) for c in order]))
    out = df.repartition(*keys).groupBy(*keys).agg(best.alias("_row"))
    return out.select(*[F.col(k) for k in keys], *[F.col("_row." + c).alias(c) for c in payload]) \
        .select(*df.columns)


def normalize_games(raw: DataFrame) -> DataFrame:
    """Typed snake-case columns of game payloads; absent fields become typed nulls."""
    cols = []
    for (src, dst), field in zip(GAME_RENAMES, GAME_SCHEMA.fields):
        cols.append(_typed(raw, src, field.dataType).alias(dst))
    return raw.select(*cols)


def _last_of(rows: DataFrame, keys: list[str], order: list[str], columns) -> DataFrame:
    """``keep_last`` that ships only what ``columns`` and the choice of the row need."""
    needed = [c for c in rows.columns if c in {*columns, *keys, *order}]
    return keep_last(rows.select(*needed), keys, order).select(*columns)


def feed_games(raw: DataFrame, columns=tuple(GAME_SCHEMA.names)) -> DataFrame:
    """Last arrival of each feed game, typed."""
    return _last_of(normalize_games(raw), ["game_id"], ["fetched_at"], columns)


def _leaves(prefix: str, dtype: T.DataType, path: str):
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            yield from _leaves(f"{prefix}_{snake_case(f.name)}", f.dataType, f"{path}.`{f.name}`")
    else:
        yield prefix, path


def normalize_team_games(raw: DataFrame) -> DataFrame:
    """Typed team-game rows with both stat trees flattened to snake-case leaves.

    The stat trees are walked once from the schema, so any nesting the feed
    adds becomes columns without code changes; lists stay leaves.
    """
    cols = [(F.col(src) if src in raw.columns else F.lit(None)).alias(dst) for src, dst in TEAM_GAME_RENAMES]
    for tree in STAT_TREES:
        if tree in raw.columns:
            dtype = raw.schema[tree].dataType
            cols += [F.col(path).alias(name) for name, path in _leaves(snake_case(tree), dtype, f"`{tree}`")]
    cols.append(F.col("fetched_at"))
    return raw.select(*cols)


def feed_team_games(raw: DataFrame) -> DataFrame:
    """Last arrival of each (game, team) row, flattened."""
    return keep_last(normalize_team_games(raw), ["game_id", "team_id"], ["fetched_at"])


def explode_lines(raw: DataFrame) -> DataFrame:
    """One row per provider quote with its 1-based position; quote-less payloads keep one null row."""
    base = [_typed(raw, src, LINE_TYPES[dst]).alias(dst) for src, dst in LINE_RENAMES]
    exploded = raw.select(*base, F.col("fetched_at"),
                          F.posexplode_outer("lines").alias("_pos", "_q"))
    quote = [F.col("_q").getField(src).cast(QUOTE_TYPES.get(dst, "double")).alias(dst)
             for src, dst in QUOTE_RENAMES]
    return exploded.select(*[n for _, n in LINE_RENAMES],
                           (F.col("_pos") + 1).cast("bigint").alias("quote_position"),
                           *quote, "fetched_at")


def feed_lines(raw: DataFrame, columns=LINE_COLUMNS) -> DataFrame:
    """Last quote per (game, provider); a null provider is one key value."""
    return _last_of(explode_lines(raw), ["game_id", "provider"], ["fetched_at", "quote_position"], columns)


def backfill_windows(games_raw: DataFrame, window_days: int = 35) -> DataFrame:
    """Consecutive fetch windows per feed season, 1 Nov of the year before through 30 Apr."""
    seasons = games_raw.select(F.col("season").cast("bigint").alias("season")).distinct() \
        .where(F.col("season").isNotNull())
    first = F.make_date((F.col("season") - 1).cast("int"), F.lit(11), F.lit(1))
    last = F.make_date(F.col("season").cast("int"), F.lit(4), F.lit(30))
    n = F.floor(F.datediff(last, first) / window_days).cast("int")
    out = seasons.select("season", first.alias("_first"), last.alias("_last"),
                         F.explode(F.sequence(F.lit(0), n)).alias("window_index"))
    start = F.date_add(F.col("_first"), F.col("window_index") * window_days)
    end = F.least(F.date_add(start, window_days - 1), F.col("_last"))
    out = out.select("season", F.col("window_index").cast("bigint"), start.alias("start_date"),
                     end.alias("end_date"))
    label = F.concat_ws(":", F.col("season").cast("string"), F.col("start_date").cast("string"),
                        F.col("end_date").cast("string"))
    return out.withColumn("label", label)


def game_day(start_text: Column) -> Column:
    """Date of the first ten characters of an ISO start time; null when malformed."""
    return F.try_to_date(F.substring(start_text, 1, 10), "yyyy-MM-dd")


def daily_slice(games_raw: DataFrame, lines_raw: DataFrame, as_of, target_season: int = 2026,
                back_days: int = 3, ahead_days: int = 3) -> DataFrame:
    """Feed rows a daily refresh fetches: results back through as_of, quotes as_of forward."""
    day = F.to_date(F.lit(str(as_of)))
    g = (games_raw.where(F.col("season") == target_season)
         .select(F.lit("games").alias("dataset"), F.col("id").alias("game_id"),
                 game_day(F.col("startDate")).alias("start_date"), "fetched_at")
         .where(F.col("start_date").between(F.date_sub(day, back_days), day)))
    ln = (lines_raw.where(F.col("season") == target_season)
          .select(F.lit("lines").alias("dataset"), F.col("gameId").alias("game_id"),
                  game_day(F.col("startDate")).alias("start_date"), "fetched_at")
          .where(F.col("start_date").between(day, F.date_add(day, ahead_days))))
    return g.unionByName(ln)


def newest_fetch_day(games_raw: DataFrame):
    """Date of the newest landing: the default as-of day of a daily refresh."""
    row = games_raw.agg(F.max(F.to_date("fetched_at")).alias("d")).first()
    return row["d"] if row else None


def lines_for_teams(lines: DataFrame, team_names, start_date, end_date, season: int | None = None) -> DataFrame:
    """Quotes of games involving listed names in a date range, tagged with the matching name.

    ``team_names`` is a list or a one-column DataFrame.  A game of two listed
    teams appears once per name.
    """
    spark = lines.sparkSession
    if isinstance(team_names, DataFrame):
        names = team_names.select(F.col(team_names.columns[0]).alias("team_query")).distinct()
    else:
        names = spark.createDataFrame([(n,) for n in sorted(set(team_names))], "team_query string")
    day = game_day(F.col("start_date"))
    rows = lines.where(day.between(F.to_date(F.lit(str(start_date))), F.to_date(F.lit(str(end_date)))))
    if season is not None:
        rows = rows.where(F.col("season") == season)
    tagged = rows.withColumn("team_query", F.explode(F.array_distinct(F.array("home_team", "away_team"))))
    joined = tagged.join(names, "team_query")
    return joined.select(
        "team_query", "game_id", "season", "start_date", "home_team", "away_team", "home_score",
        "away_score", F.col("provider").alias("line_provider"), F.col("spread").alias("line_spread"),
        F.col("over_under").alias("line_over_under"))


# Last arrival per feed game, typed, as DuckDB SQL over `feed_games`.
FEED_GAMES_SQL = """
SELECT id AS game_id, season, seasonType AS season_type, status, startDate AS start_date,
       homeTeamId AS home_team_id, homeTeam AS home_team, homeConference AS home_conference,
       CAST(homePoints AS DOUBLE) AS home_score, awayTeamId AS away_team_id, awayTeam AS away_team,
       awayConference AS away_conference, CAST(awayPoints AS DOUBLE) AS away_score,
       neutralSite AS neutral_site, conferenceGame AS conference_game, gameNotes AS notes,
       homeTeamEloStart AS home_elo_start, homeTeamEloEnd AS home_elo_end,
       awayTeamEloStart AS away_elo_start, awayTeamEloEnd AS away_elo_end,
       homeSeed AS home_seed, awaySeed AS away_seed, excitement, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM feed_games)
WHERE rn = 1
"""

# One row per provider quote, last arrival per (game, provider).
FEED_LINES_SQL = """
WITH q AS (
  SELECT gameId AS game_id, season, seasonType AS season_type, startDate AS start_date,
         homeTeamId AS home_team_id, homeTeam AS home_team, awayTeamId AS away_team_id,
         awayTeam AS away_team, CAST(homeScore AS DOUBLE) AS home_score,
         CAST(awayScore AS DOUBLE) AS away_score, fetched_at, u.pos, u.quote
  FROM feed_lines
  LEFT JOIN LATERAL (
    SELECT CAST(i AS BIGINT) AS pos, lines[i] AS quote
    FROM generate_series(1, len(lines)) t(i)) u ON true),
flat AS (
  SELECT game_id, season, season_type, start_date, home_team_id, home_team, away_team_id, away_team,
         home_score, away_score, pos AS quote_position, quote.provider AS provider,
         CAST(quote.spread AS DOUBLE) AS spread, CAST(quote.spreadOpen AS DOUBLE) AS spread_open,
         CAST(quote.overUnder AS DOUBLE) AS over_under,
         CAST(quote.overUnderOpen AS DOUBLE) AS over_under_open,
         CAST(quote.homeMoneyline AS DOUBLE) AS home_moneyline,
         CAST(quote.awayMoneyline AS DOUBLE) AS away_moneyline, fetched_at
  FROM q)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id, provider
                               ORDER BY fetched_at DESC, quote_position DESC NULLS LAST) AS rn
  FROM flat)
WHERE rn = 1
"""

# Feed fetch windows per season.
BACKFILL_WINDOWS_SQL = """
WITH s AS (SELECT DISTINCT CAST(season AS BIGINT) AS season FROM feed_games WHERE season IS NOT NULL),
b AS (SELECT season, make_date(CAST(season - 1 AS INT), 11, 1) AS first_day,
             make_date(CAST(season AS INT), 4, 30) AS last_day FROM s),
w AS (SELECT season, first_day, last_day, CAST(i AS BIGINT) AS window_index
      FROM b, range(0, CAST(floor(datediff('day', first_day, last_day) / 35) AS BIGINT) + 1) t(i))
SELECT season, window_index, CAST(first_day + INTERVAL (35 * window_index) DAY AS DATE) AS start_date,
       CAST(least(first_day + INTERVAL (35 * window_index + 34) DAY, last_day) AS DATE) AS end_date,
       CAST(season AS VARCHAR) || ':' || strftime(first_day + INTERVAL (35 * window_index) DAY, '%Y-%m-%d')
       || ':' || strftime(least(first_day + INTERVAL (35 * window_index + 34) DAY, last_day), '%Y-%m-%d') AS label
FROM w
"""
