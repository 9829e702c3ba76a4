"""Payloads landed as JSON text, sound and broken."""

import datetime as dt
import json

from tipoff.sources.feed import feed_lines, keep_last

SCHEMA = "id bigint, name string, score double, seen timestamp, sides array<struct<team:string,points:bigint>>, stats struct<total:bigint>"

#: Made-up lines that are not one complete, well-typed object.
BROKEN = ['{"id": 1, "name": "cut', '{"id": "one"}', '{"id": 1.5}', '{"id": 99999999999999999999}', "[]", "null", '"id"', "17", '[{"id": 1}]',
          '{"id": 1}}', '{"id": 1} {"id": 2}', '{"id": 1},{"id": 2}', '{"id": 1}]}', '{"sides": [{"points": "many"}]}', '{"stats": 4}',
          '{"seen": "yesterday"}', "id=1"]


def test_last_arrivals_are_sorted_in_shuffled_parts_only(spark, tmp_path):
    """A task that reads a large file never holds its rows for a sort."""
    spark.createDataFrame([(k % 7, k, f"note {k}") for k in range(50)], "game_id bigint, fetched_at bigint, notes string").write.parquet(
        f"{tmp_path}/games")
    last = keep_last(spark.read.parquet(f"{tmp_path}/games"), ["game_id"], ["fetched_at"])
    assert {tuple(row) for row in last.collect()} == {(k % 7, k, f"note {k}") for k in range(43, 50)}
    plan = last._jdf.queryExecution().sparkPlan().toString()
    before_shuffle = last._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]
    assert "SortAggregate" in plan and "Sort" not in before_shuffle and "Scan parquet" in before_shuffle


def test_asked_columns_of_quotes_come_from_the_same_rows(spark, sf_tiny):
    """Only they and what decides between arrivals are shuffled."""
    raw, columns = spark.read.parquet(f"{sf_tiny}/feed_lines.parquet"), ("game_id", "home_moneyline")
    few, whole = feed_lines(raw, columns), feed_lines(raw).select(*columns)
    assert few.exceptAll(whole).isEmpty() and few.count() == whole.count() > 0
    assert "away_team" not in few._jdf.queryExecution().optimizedPlan().toString().split("Relation")[0]
