"""Raw input tables as they land: one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The eleven raw datasets a run consumes.
RAW_TABLES = (
    "teams", "team_spellings", "regular_results", "tourney_results", "tourney_seeds",
    "tourney_slots", "rankings", "requested_pairs", "feed_games", "feed_team_games", "feed_lines",
)

# Datasets a run cannot do without.
REQUIRED_TABLES = (
    "teams", "team_spellings", "regular_results", "tourney_results", "rankings", "requested_pairs",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_optional(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """The table, or None when it is absent."""
    try:
        return read_table(spark, folder, name)
    except AnalysisException:
        return None


class TableSet:
    """Lazily opened raw tables of one folder, each read at most once per job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame | None] = {}

    def optional(self, name: str) -> DataFrame | None:
        if name not in self._frames:
            self._frames[name] = read_optional(self.spark, self.folder, name)
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        df = self.optional(name)
        if df is None:
            raise FileNotFoundError(f"table {name!r} not found under {self.folder}")
        return df
