"""Feed jobs over one folder of raw tables: typed feed tables, resolution, lines, audits."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipoff.operators import lines as line_ops
from tipoff.operators import map_audit, reconcile, resolve
from tipoff.plans.layout import layer_path, new_run_id, output_root
from tipoff.session import cut_lineage, side_by_side
from tipoff.sources import feed, landed_json
from tipoff.sources.tables import read_optional, read_table, table_path


def feed_games(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_games(read_table(spark, folder, "feed_games"))


def feed_team_games(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_team_games(read_table(spark, folder, "feed_team_games"))


def feed_lines(spark: SparkSession, folder: str, columns=feed.LINE_COLUMNS) -> DataFrame:
    return feed.feed_lines(read_table(spark, folder, "feed_lines"), columns)


def feed_team_names(spark: SparkSession, folder: str) -> DataFrame:
    return resolve.feed_team_names(read_table(spark, folder, "feed_games"),
                                   read_table(spark, folder, "feed_team_games"),
                                   read_table(spark, folder, "feed_lines"))


def team_id_map(spark: SparkSession, folder: str) -> DataFrame:
    candidates = resolve.name_candidates(read_table(spark, folder, "teams"),
                                         read_table(spark, folder, "team_spellings"))
    return resolve.team_id_map(feed_team_names(spark, folder), candidates)


def _ids(spark: SparkSession, folder: str) -> DataFrame:
    return resolve.feed_id_map(team_id_map(spark, folder))


def conform_feed_games(spark: SparkSession, folder: str) -> DataFrame:
    games = feed.feed_games(read_table(spark, folder, "feed_games"), resolve.CONFORMED_GAME_INPUTS)
    return resolve.conform_feed_games(games, _ids(spark, folder))


def conform_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return resolve.conform_feed_lines(feed_lines(spark, folder), _ids(spark, folder))


def conform_feed_team_games(spark: SparkSession, folder: str) -> DataFrame:
    return resolve.conform_feed_team_games(feed_team_games(spark, folder), _ids(spark, folder),
                                           read_table(spark, folder, "teams"))


def mapping_summary(spark: SparkSession, folder: str) -> DataFrame:
    return resolve.mapping_summary(team_id_map(spark, folder))


def feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return resolve.feed_coverage(conform_feed_team_games(spark, folder))


def line_consensus(spark: SparkSession, folder: str) -> DataFrame:
    return line_ops.line_consensus(feed_lines(spark, folder))


def oriented_consensus(spark: SparkSession, folder: str) -> DataFrame:
    return line_ops.oriented_consensus(line_consensus(spark, folder), _ids(spark, folder))


def latest_pair_line(spark: SparkSession, folder: str) -> DataFrame:
    from tipoff.plans.silver import parse_pair_ids
    return line_ops.latest_pair_line(parse_pair_ids(spark, folder), oriented_consensus(spark, folder))


def provider_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return line_ops.provider_distribution(line_consensus(spark, folder))


def line_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return line_ops.line_integrity(feed_games(spark, folder), feed_lines(spark, folder))


def market_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.market_accuracy(feed_games(spark, folder), feed_lines(spark, folder))


def source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile official men's results with the feed.

    Also writes the scores that do not match, and final feed games with a team that has no
    canonical id, beside each other under the output root.
    """
    games, run_dir = feed_games(spark, folder), f"{output_root(spark)}/{new_run_id('reconciliation')}"
    conformed = resolve.conform_feed_games(games, _ids(spark, folder))
    counts = cut_lineage(reconcile.game_counts(read_table(spark, folder, "regular_results"),
                                               read_table(spark, folder, "tourney_results"), conformed))
    reconcile.unmatched_games(counts).write.parquet(layer_path(run_dir, "report", "unmatched_games"))
    unmapped = conformed.where((F.col("status") == "final") & F.col("team_low").isNull()).select("game_id")
    games.join(unmapped, "game_id", "left_semi").select(
        "game_id", "season", "home_team_id", "home_team", "home_score", "away_team_id", "away_team", "away_score") \
        .write.parquet(layer_path(run_dir, "report", "unmapped_feed_games"))
    return reconcile.reconcile(counts)


def backfill_windows(spark: SparkSession, folder: str) -> DataFrame:
    return feed.backfill_windows(read_table(spark, folder, "feed_games"))


def daily_slice(spark: SparkSession, folder: str, as_of: dt.date | str | None = None,
                target_season: int = 2026) -> DataFrame:
    """Daily refresh slice; ``as_of`` defaults to the newest landing day."""
    games = read_table(spark, folder, "feed_games")
    day = as_of if as_of is not None else feed.newest_fetch_day(games)
    return feed.daily_slice(games, read_table(spark, folder, "feed_lines"), day, target_season)


def lines_for_teams(spark: SparkSession, folder: str, team_names, start_date, end_date,
                    season: int | None = None) -> DataFrame:
    return feed.lines_for_teams(feed_lines(spark, folder), team_names, start_date, end_date, season)


FEED_DATASETS = (
    ("games", "feed_games", feed.feed_games, feed.GAME_SCHEMA),
    ("team_games", "feed_team_games", feed.feed_team_games, None),
    ("lines", "feed_lines", feed.feed_lines, None),
)


def _empty(spark: SparkSession, dataset: str):
    if dataset == "games":
        return spark.createDataFrame([], feed.GAME_SCHEMA)
    if dataset == "lines":
        fields = [T.StructField(n, feed.LINE_TYPES[n]) for _, n in feed.LINE_RENAMES]
        fields.append(T.StructField("quote_position", T.LongType()))
        fields += [T.StructField(n, T.StringType() if n == "provider" else T.DoubleType())
                   for _, n in feed.QUOTE_RENAMES]
        fields.append(T.StructField("fetched_at", T.TimestampType()))
        return spark.createDataFrame([], T.StructType(fields))
    types = {"game_id": T.LongType(), "season": T.LongType(), "team_id": T.LongType(),
             "opponent_id": T.LongType(), "neutral_site": T.BooleanType(), "is_home": T.BooleanType(),
             "conference_game": T.BooleanType(), "game_minutes": T.DoubleType(), "pace": T.DoubleType()}
    fields = [T.StructField(n, types.get(n, T.StringType())) for _, n in feed.TEAM_GAME_RENAMES]
    fields.append(T.StructField("fetched_at", T.TimestampType()))
    return spark.createDataFrame([], T.StructType(fields))


def ingest_feed(spark: SparkSession, raw_folder: str, bronze_folder: str) -> DataFrame:
    """Land the three feed sources as typed, de-duplicated tables and report each one.

    An absent or empty source is written as a typed empty table with status
    ``skipped``.  Row counts are read back from the written tables.
    """
    def landed(dataset: str, source: str, build, _):
        raw = read_optional(spark, raw_folder, source)
        target = f"{bronze_folder.rstrip('/')}/feed_{dataset}"
        if raw is None or raw.isEmpty():
            _empty(spark, dataset).write.mode("overwrite").parquet(target)
            reason = "source absent" if raw is None else "source empty"
            return dataset, "skipped", reason, 0
        build(raw).write.mode("overwrite").parquet(target)
        return dataset, "ok", None, spark.read.parquet(target).count()

    report = side_by_side([partial(landed, *each) for each in FEED_DATASETS])
    status = spark.createDataFrame(report, "dataset string, status string, reason string, rows bigint")
    status.coalesce(1).write.mode("overwrite").json(f"{bronze_folder.rstrip('/')}/_feed_status")
    return status


def landed_tables(spark: SparkSession, status: DataFrame, bronze_folder: str) -> dict[str, DataFrame]:
    """The typed tables that ``ingest_feed`` wrote from sources with rows, by source."""
    full = {row.dataset for row in status.where(F.col("status") == "ok").collect()}
    return {source: spark.read.parquet(f"{bronze_folder.rstrip('/')}/feed_{dataset}")
            for dataset, source, _, _ in FEED_DATASETS if dataset in full}


def feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Feed landing into a fresh run folder under the output root; returns the status report."""
    run_dir = f"{output_root(spark)}/{new_run_id('feed')}"
    return ingest_feed(spark, folder, layer_path(run_dir, "bronze", ""))


def land_json(spark: SparkSession, landing: str, target: str, schemas: dict[str, T.StructType]) -> DataFrame:
    """Turn landed JSON files into the raw and the typed feed tables; returns the status report.

    ``landing`` has a folder of text files per source that ``schemas`` names.  Payloads go to
    ``target``/raw, where every feed job can read them, broken lines to ``target``/broken and the
    typed tables to ``target``/typed.
    """
    for source, schema in schemas.items():
        lines = landed_json.parsed_lines(spark, f"{landing.rstrip('/')}/{source}", schema)
        landed_json.payloads(lines).write.parquet(table_path(f"{target}/raw", source))
        landed_json.broken_lines(lines).write.parquet(f"{target}/broken/{source}")
    return ingest_feed(spark, f"{target}/raw", f"{target}/typed")


def team_map_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check the teams found by name against the results that they played."""
    return map_audit.team_map_audit(feed_team_names(spark, folder), _ids(spark, folder), feed_games(spark, folder),
                                    read_table(spark, folder, "regular_results"), read_table(spark, folder, "tourney_results"))
