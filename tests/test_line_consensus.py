"""The quotes' consensus per game, on rows made up for the test."""

from tipoff.operators.lines import line_consensus

QUOTES = "game_id long, season long, start_date string, home_team_id long, away_team_id long, provider string, " \
         "spread double, spread_open double, over_under double"


def test_consensus_shuffles_quotes_once_and_counts_each_provider_once(spark):
    game = (2026, "2026-01-05T00:00:00Z", 7, 8)
    quotes = spark.createDataFrame([
        (1, *game, "a", -4.0, None, 140.0), (1, *game, "b", -5.0, -3.0, 141.0), (1, *game, "b", -7.0, -2.0, None),
        (1, *game, "c", None, None, None), (2, *game, None, None, None, None)], QUOTES)
    found = line_consensus(quotes)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {tuple(row) for row in found.collect()} == {(1, *game, -5.0, -2.5, 140.5, 3), (2, *game, None, None, None, 0)}
