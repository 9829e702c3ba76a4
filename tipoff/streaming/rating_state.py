"""Elo ratings kept current while results arrive day by day.

After every batch of results the ratings of all teams are stored together with the day that
they stand for.  The next batch starts from the newest stored day before its own first game:
for a new day that is the last one, so only the day's games are rated.  A late result goes back
to a stored day before it and rates the games since then anew, so everything that follows from
it is corrected.  A version of the stored state counts once the log lists it, with the number of
its batch; a batch that is repeated after a stop is recognised by that number.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipoff.operators import conform, ratings
from tipoff.session import cut_lineage

LOG = "_batches"
LOG_SCHEMA = "batch bigint, checkpoint string, games string, states string"
#: Per league: the ratings of all teams after the games of day ``at_day`` of season ``at_season``.
STATE_SCHEMA = ("league string, at_season bigint, at_day bigint, team_id bigint, season bigint, day_num bigint, games bigint, "
                "elo double")
#: Newest days per league whose ratings stay stored, beside the last day of every season.
RECENT_DAYS = 10


def _log(spark: SparkSession, table_dir: str) -> list:
    """Processed batches, oldest first; none before the first one.  Any other read error is raised."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{table_dir}/{LOG}").orderBy("batch").collect()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def current_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each team's last game, number of games and rating: league, team_id, season, day_num, games, elo."""
    log = _log(spark, table_dir)
    states = spark.read.schema(STATE_SCHEMA).parquet(log[-1]["states"]) if log else spark.createDataFrame([], STATE_SCHEMA)
    newest = F.max(F.struct("at_season", "at_day")).over(Window.partitionBy("league"))
    return (states.withColumn("newest", newest).where(F.struct("at_season", "at_day") == F.col("newest"))
            .select("league", "team_id", "season", "day_num", "games", "elo"))


def rate_batch(batch: DataFrame, number: int, table_dir: str, checkpoint: str = "") -> None:
    """Rate the raw results of one micro-batch and store the new state.

    Reads the stored games from the first day that the batch touches on, of its leagues only.
    """
    spark, log = batch.sparkSession, _log(batch.sparkSession, table_dir)
    if any(row["checkpoint"] != checkpoint for row in log):
        raise ValueError(f"{table_dir} holds the ratings of another stream; its results would count twice")
    if log and number <= log[-1]["batch"]:
        return
    target = f"{table_dir}/{uuid.uuid4().hex}"
    batch.write.parquet(f"{target}/games")
    folders = [row["games"] for row in log] + [f"{target}/games"]
    old = spark.read.schema(STATE_SCHEMA).parquet(log[-1]["states"]) if log else spark.createDataFrame([], STATE_SCHEMA)

    day = F.struct(F.col("Season").cast("bigint").alias("s"), F.col("DayNum").cast("bigint").alias("d"))
    first = spark.read.parquet(f"{target}/games").groupBy(F.col("League").alias("league")).agg(F.min(day).alias("first"))
    at = F.struct(F.col("at_season").alias("s"), F.col("at_day").alias("d"))
    earlier = old.join(first, "league", "left").where(F.col("first").isNull() | (at < F.col("first"))).withColumn("at", at)
    base = (earlier.where(F.col("first").isNotNull())
            .withColumn("newest", F.max("at").over(Window.partitionBy("league"))).where("at = newest"))
    start = cut_lineage(base.select("league", "at", "team_id", "season", "day_num", "games", "elo"))
    since = first.join(start.groupBy("league").agg(F.first("at").alias("at")), "league", "left").select(
        F.col("league").alias("League"), "at")
    games = (spark.read.schema(batch.schema).parquet(*folders).join(F.broadcast(since), "League")
             .where(F.col("at").isNull() | (day > F.col("at"))).drop("at"))
    rated = ratings.elo_ratings(conform.team_games(games), with_seq=True, start=start)

    # Last game of every team and season, then each season's state: all teams' last games up to it.
    last = F.max_by(F.struct("day_num", F.col("elo_after").alias("elo")), "game_seq").alias("last")
    ends = cut_lineage(rated.groupBy("league", "season", "team_id").agg(last, F.count(F.lit(1)).alias("games"))
                       .select("league", "season", "team_id", "last.day_num", "games", "last.elo"))
    ends = start.select(*ends.columns).unionByName(ends)
    so_far = Window.partitionBy("league", "team_id").orderBy("season", "day_num").rowsBetween(Window.unboundedPreceding, 0)
    ends = ends.withColumn("games", F.sum("games").over(so_far))
    rated_days = (rated.groupBy("league", F.col("season").alias("at_season")).agg(F.max("day_num").alias("at_day")))
    states = (rated_days.join(ends, "league").where(F.col("season") <= F.col("at_season"))
              .groupBy("league", "at_season", "at_day", "team_id")
              .agg(F.max(F.struct("season", "day_num", "games", "elo")).alias("last"))
              .select("league", "at_season", "at_day", "team_id", "last.*"))
    every = earlier.select(*states.columns).unionByName(states)
    days = every.select("league", "at_season", "at_day").distinct()
    newer = F.row_number().over(Window.partitionBy("league").orderBy(F.desc("at_season"), F.desc("at_day")))
    in_season = F.row_number().over(Window.partitionBy("league", "at_season").orderBy(F.desc("at_day")))
    kept = days.withColumn("newer", newer).withColumn("in_season", in_season).where(
        (F.col("newer") <= RECENT_DAYS) | (F.col("in_season") == 1)).drop("newer", "in_season")
    every.join(kept, ["league", "at_season", "at_day"]).write.parquet(f"{target}/states")
    spark.createDataFrame([(number, checkpoint, f"{target}/games", f"{target}/states")], LOG_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(f"{table_dir}/{LOG}")


def follow_results(spark: SparkSession, drops_dir: str, table_dir: str, checkpoint_dir: str, raw_schema,
                   files_per_batch: int | None = None) -> DataFrame:
    """Rate every landed result that the checkpoint has not seen, then return the current ratings.

    The result equals one replay of all results in order.  Repeated rows are separate games, so
    a table belongs to one checkpoint; another one is refused.
    """
    reader = spark.readStream.schema(raw_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (reader.parquet(drops_dir).writeStream
             .foreachBatch(lambda batch, number: rate_batch(batch, number, table_dir, checkpoint_dir))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return current_ratings(spark, table_dir)
