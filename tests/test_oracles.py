"""Spark results against independent DuckDB SQL over the same raw tables."""

import pytest

from duckdb_rows import assert_same_rows, duck
from tipoff.operators import checks, conform, history, lines, reconcile, resolve, season
from tipoff.plans import analysis
from tipoff.plans import feed as feed_jobs
from tipoff.plans import ratings as rating_jobs
from tipoff.plans import silver
from tipoff.sources import feed

CASES = {
    "silver_conform": (silver.silver_conform, conform.TEAM_GAMES_SQL),
    "quality_pass_rate": (silver.quality_pass_rate, conform.QUALITY_PASS_RATE_SQL),
    "game_summary": (silver.game_summary, conform.GAME_SUMMARY_SQL),
    "seed_map": (silver.seed_map, conform.SEED_MAP_SQL),
    "pair_labels": (silver.pair_labels, conform.PAIR_LABELS_SQL),
    "team_dim": (silver.team_dim, conform.TEAM_DIM_SQL),
    "season_record": (silver.season_record, season.SEASON_RECORD_SQL),
    "season_efficiency": (silver.season_efficiency, season.SEASON_EFFICIENCY_SQL),
    "ranking_consensus": (silver.ranking_consensus, season.RANKING_CONSENSUS_SQL),
    "feed_games": (feed_jobs.feed_games, feed.FEED_GAMES_SQL),
    "feed_lines": (feed_jobs.feed_lines, feed.FEED_LINES_SQL),
    "backfill_windows": (feed_jobs.backfill_windows, feed.BACKFILL_WINDOWS_SQL),
    "feed_team_names": (feed_jobs.feed_team_names, resolve.FEED_TEAM_NAMES_SQL),
    "team_id_map": (feed_jobs.team_id_map, resolve.TEAM_ID_MAP_SQL),
    "line_consensus": (feed_jobs.line_consensus, lines.LINE_CONSENSUS_SQL),
    "prediction_contract": (analysis.prediction_contract, checks.PREDICTION_CONTRACT_SQL),
    "freshness_check": (analysis.freshness_check, checks.FRESHNESS_CHECK_SQL),
    "confidence_tails": (analysis.confidence_tails, checks.CONFIDENCE_TAILS_SQL),
    "margin_leaders": (silver.margin_leaders, season.MARGIN_LEADERS_SQL),
    "temporal_split": (silver.temporal_split, conform.TEMPORAL_SPLIT_SQL),
    "provider_distribution": (feed_jobs.provider_distribution, lines.PROVIDER_DISTRIBUTION_SQL),
    "line_integrity": (feed_jobs.line_integrity, lines.LINE_INTEGRITY_SQL),
    "feed_coverage": (feed_jobs.feed_coverage, resolve.FEED_COVERAGE_SQL),
    "conform_feed_games": (feed_jobs.conform_feed_games, resolve.CONFORM_FEED_GAMES_SQL),
    "conform_feed_lines": (feed_jobs.conform_feed_lines, resolve.CONFORM_FEED_LINES_SQL),
    "ranking_history": (rating_jobs.ranking_history, history.RANKING_HISTORY_SQL),
    "pregame_record": (lambda spark, folder: rating_jobs.pregame_features(spark, folder).drop(
        "game_key", "low_loc", "elo_low", "elo_high"), history.PREGAME_RECORD_SQL),
    "source_reconciliation": (feed_jobs.source_reconciliation, reconcile.RECONCILE_SQL),
    "market_accuracy": (feed_jobs.market_accuracy, reconcile.MARKET_ACCURACY_SQL),
    "normalize_names": (silver.normalize_names, conform.NORMALIZE_NAMES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    job, sql = CASES[name]
    rows, cols = duck(folder, sql)
    assert_same_rows(job(spark, folder), rows, cols)
