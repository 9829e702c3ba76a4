"""Streaming watch on betting quotes: every change of a provider's numbers between fetches of a game.

Landed payloads are read as a stream.  For each game the stream keeps a log of every provider's
quotes, ordered by the time they were fetched.  A payload that lands late is inserted at its
place, so the changes before and after it are worked out anew.  Every time payloads of a game arrive, all of
its log's changes are written as one row together with the log's length; the row of the longest log
counts.  A log only grows, so neither the order of arrival, nor a replay, nor a restart with or
without the old checkpoint changes the result.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Quotes that differ from the provider's one before, with both quotes' numbers.
CHANGES = {"provider": "string", "at": "long", "season": "long", "previous_spread": "double", "spread": "double",
           "previous_over_under": "double", "over_under": "double"}
CHANGE_SCHEMA = ", ".join(f"{name} array<{kind}>" for name, kind in CHANGES.items())
REVISION_SCHEMA = f"game_id long, log_length long, {CHANGE_SCHEMA}"
MOVES_SCHEMA = ("game_id long, season long, provider string, fetched_at timestamp, previous_spread double, spread double, "
                "spread_move double, previous_over_under double, over_under double")


def payload_quotes(payloads: DataFrame) -> DataFrame:
    """One row per payload and provider: the game and the provider's last quote there."""
    def is_last(one, place):
        later = F.slice("lines", place + 2, F.size("lines"))
        return ~F.exists(later, lambda other: other["provider"].eqNullSafe(one["provider"]))

    def number(name):
        return F.nanvl(F.col(f"quote.{name}").cast("double"), F.lit(None).cast("double"))

    return payloads.withColumn("quote", F.explode(F.filter("lines", is_last))).select(
        F.col("gameId").cast("long").alias("game_id"),
        F.struct("quote.provider", F.unix_micros("fetched_at").alias("at"), F.col("season").cast("long").alias("season"),
                 number("spread").alias("spread"), number("overUnder").alias("over_under")).alias("quote"))


def log_changes(logs: DataFrame) -> DataFrame:
    """All changes within each game's log, an unordered set of quotes, beside the log's length."""
    def same(one, other, *names):
        found = F.lit(True)
        for name in names:
            found = found & one[name].eqNullSafe(other[name])
        return found

    ordered = logs.select("game_id", F.size("log").cast("long").alias("log_length"), F.array_sort("log").alias("log"))
    # Of payloads that differ though fetched at the same time, one counts.
    single = ordered.withColumn("log", F.filter("log", lambda quote, place: (place == 0) | ~same(
        quote, F.get("log", place - 1), "provider", "at")))
    steps = F.zip_with(F.slice("log", 1, F.size("log") - 1), F.slice("log", 2, F.size("log")),
                       lambda old, new: F.struct(old.alias("old"), new.alias("new")))
    changed = single.withColumn("step", F.filter(steps, lambda step: same(step["old"], step["new"], "provider") & ~same(
        step["old"], step["new"], "spread", "over_under")))
    return changed.select("game_id", "log_length", *[
        F.col(f"step.old.{name.removeprefix('previous_')}" if name.startswith("previous_") else f"step.new.{name}").alias(name)
        for name in CHANGES])


def read_moves(spark: SparkSession, table_dir: str) -> DataFrame:
    """The changes as of now; no rows before the first payload."""
    try:
        revisions = spark.read.schema(REVISION_SCHEMA).parquet(table_dir)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], MOVES_SCHEMA)
        raise
    newest = revisions.groupBy("game_id").agg(F.max_by(F.arrays_zip(*CHANGES), "log_length").alias("changes"))
    change = newest.select("game_id", F.inline("changes"))
    return change.select("game_id", "season", "provider", F.timestamp_micros("at").alias("fetched_at"), "previous_spread", "spread",
                         (F.col("spread") - F.col("previous_spread")).alias("spread_move"), "previous_over_under", "over_under")


def watch_lines(spark: SparkSession, drops_dir: str, table_dir: str, checkpoint_dir: str, raw_schema,
                files_per_batch: int | None = None) -> DataFrame:
    """Process every landed payload that the checkpoint has not seen, then return all changes.

    One row per quote whose spread or total differs from the provider's quote before it, null
    being a value of its own: ``season`` and ``fetched_at`` are those of the changed quote.
    Payloads without a quote of the provider are passed over; copies of a payload count once.
    """
    reader = spark.readStream.schema(raw_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    logs = payload_quotes(reader.parquet(drops_dir)).groupBy("game_id").agg(F.collect_set("quote").alias("log"))
    # A batch that is written twice, or anew under another checkpoint, only repeats rows that `read_moves` reduces.
    query = (logs.writeStream.outputMode("update")
             .foreachBatch(lambda grown, _: log_changes(grown).write.mode("append").parquet(table_dir))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_moves(spark, table_dir)


# Changes of a provider's quotes over the whole table at once.
LINE_MOVES_SQL = """
WITH payload AS (SELECT DISTINCT gameId, season, fetched_at, lines FROM feed_lines),
quote AS (
  SELECT gameId, season, fetched_at, i AS place, lines[i] AS q
  FROM payload, generate_series(1, len(lines)) t(i)),
last_quote AS (
  SELECT gameId AS game_id, season, fetched_at, q.provider AS provider, q.spread AS spread, q.overUnder AS over_under
  FROM quote
  QUALIFY row_number() OVER (PARTITION BY gameId, fetched_at, q.provider ORDER BY place DESC) = 1),
pair AS (
  SELECT *, lag(spread) OVER w AS previous_spread, lag(over_under) OVER w AS previous_over_under, row_number() OVER w AS n
  FROM last_quote WINDOW w AS (PARTITION BY game_id, provider ORDER BY fetched_at))
SELECT game_id, season, provider, fetched_at, previous_spread, spread, spread - previous_spread AS spread_move,
       previous_over_under, over_under
FROM pair
WHERE n > 1 AND (spread IS DISTINCT FROM previous_spread OR over_under IS DISTINCT FROM previous_over_under)
"""
