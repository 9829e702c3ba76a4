"""The silver layer: conformed tables and their reports, written once and read by everything after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.operators import conform, lines, resolve
from tipoff.plans.layout import layer_path, new_run_id, output_root, write_counted
from tipoff.session import side_by_side
from tipoff.sources import feed
from tipoff.sources.tables import TableSet

FEED_TABLES = ("feed_games", "feed_team_games", "feed_lines")


def silver_table(spark: SparkSession, run_dir: str, name: str) -> DataFrame:
    """A written silver table; the game fact's folder columns get their own types back."""
    df = spark.read.parquet(layer_path(run_dir, "silver", name))
    if name != "game_fact":
        return df
    return df.select(*[F.col(c).cast({"league": "string", "season": "bigint"}[c]).alias(c) if c in ("league", "season")
                       else F.col(c) for c in conform.TEAM_GAME_COLUMNS])


def write_silver(tables: TableSet, run_dir: str, landed: dict[str, DataFrame] | None = None) -> dict[str, int]:
    """Write all silver tables and reports of a run; returns the rows of each table.

    Feed tables are written only if all three feed sources are there, since teams are
    resolved from the names of all of them.  ``landed`` holds typed feed tables that are already
    written, by source; the others are made from the raw ones.
    """
    spark, counts, landed = tables.spark, {}, landed or {}

    def keep(name: str, df: DataFrame, folders=()) -> DataFrame:
        counts[name] = write_counted(df.repartition(*folders) if folders else df, layer_path(run_dir, "silver", name), folders)
        return silver_table(spark, run_dir, name)

    def report(name: str, df: DataFrame) -> None:
        df.write.json(layer_path(run_dir, "report", name))

    def typed(source: str, build) -> DataFrame:
        return landed[source] if source in landed else build(tables[source])

    def keep_results() -> None:
        facts = keep("game_fact", conform.team_games(tables["regular_results"]), ("league", "season"))
        keep("quality_flags", facts.select("league", "season", "day_num", "game_key", "team_id", "row_quality_pass"))
        keep("team_dim", conform.team_dim(tables["teams"]))

    if any(tables.optional(name) is None for name in FEED_TABLES):
        keep_results()
        return counts
    names = resolve.feed_team_names(*[tables[name] for name in FEED_TABLES])
    quotes = typed("feed_lines", feed.feed_lines)
    id_map = side_by_side([
        lambda: keep("team_id_map", resolve.team_id_map(names, resolve.name_candidates(tables["teams"], tables["team_spellings"]))),
        keep_results,
        lambda: keep("line_consensus", lines.line_consensus(quotes))])[0]
    ids = resolve.feed_id_map(id_map)

    def keep_team_games() -> None:
        team_games = keep("feed_team_games", resolve.conform_feed_team_games(
            typed("feed_team_games", feed.feed_team_games), ids, tables["teams"]))
        report("feed_coverage", resolve.feed_coverage(team_games))

    side_by_side([
        keep_team_games,
        lambda: keep("feed_games", resolve.conform_feed_games(typed("feed_games", feed.feed_games), ids)),
        lambda: keep("feed_lines", resolve.conform_feed_lines(quotes, ids)),
        lambda: report("team_mapping", resolve.mapping_summary(id_map))])
    return counts


def silver_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Write the silver layer of a folder of raw tables; returns its game fact, two rows per game."""
    run_dir = f"{output_root(spark)}/{new_run_id('silver')}"
    write_silver(TableSet(spark, folder), run_dir)
    return silver_table(spark, run_dir, "game_fact")
