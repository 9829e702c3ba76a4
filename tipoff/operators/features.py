"""Gold features: the wide team-season table and the 33 low-minus-high pair inputs.

Every team-season input is keyed by (league, season, team_id); the wide
table is a chain of left joins on that key from the season record, so each
input is shuffled once on the same key and the joins reuse that
partitioning.  Pair features attach the wide table twice (lower and higher
id) and derive all inputs in a single projection driven by ``FEATURES``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TS = ["league", "season", "team_id"]

# The 33 model inputs in model order: (name, team column, default, sign).
# sign +1 is low minus high, -1 is high minus low; None marks derived inputs.
FEATURES = (
    ("diff_win_rate", "win_rate", None, 1),
    ("diff_avg_margin", "avg_margin", None, 1),
    ("diff_avg_pts_for", "avg_pts_for", None, 1),
    ("diff_defense_proxy", "avg_pts_against", None, -1),
    ("diff_last5_win_rate", "last5_win_rate", None, 1),
    ("diff_last5_avg_margin", "last5_avg_margin", None, 1),
    ("diff_elo", "season_end_elo", 1500.0, 1),
    ("diff_heat_1g", "pre_tourney_heat_1g", 0.0, 1),
    ("diff_heat_3g", "pre_tourney_heat_3g", 0.0, 1),
    ("diff_heat_5g", "pre_tourney_heat_5g", 0.0, 1),
    ("diff_heat_trend", "heat_trend", 0.0, 1),
    ("diff_abs_heat_5g", "abs_heat_5g", 0.0, 1),
    ("diff_seed", "seed_num", 8.0, 1),
    ("diff_sos", "sos", 1500.0, 1),
    ("diff_fg_pct", "fg_pct", 0.45, 1),
    ("diff_fg3_pct", "fg3_pct", 0.33, 1),
    ("diff_ft_pct", "ft_pct", 0.70, 1),
    ("diff_opp_fg_pct", "opp_fg_pct", 0.45, 1),
    ("diff_reb_margin", "avg_reb_margin", 0.0, 1),
    ("diff_ast_to_ratio", "ast_to_ratio", 1.0, 1),
    ("diff_stl_blk", "avg_stl_blk", 0.0, 1),
    ("diff_possessions", "avg_possessions", 65.0, 1),
    ("seed_product", "seed_num", 8.0, None),
    ("consensus_low_spread_filled", None, 0.0, None),
    ("diff_sw_heat_5g", "pre_tourney_sw_heat_5g", 0.0, 1),
    ("diff_heat_volatility", "pre_tourney_heat_volatility_5g", 0.0, 1),
    ("diff_quality", "quality", 0.0, 1),
    ("diff_quality_minus_elo", None, None, None),
    ("diff_off_rating", "off_rating", 100.0, 1),
    ("diff_def_rating", "def_rating", 100.0, -1),
    ("diff_net_rating", "net_rating", 0.0, 1),
    ("diff_massey_rank", "ext_mean_rank", 175.0, -1),
    ("diff_massey_best", "ext_best_rank", 175.0, -1),
)
FEATURE_NAMES = tuple(f[0] for f in FEATURES)

TEAM_COLUMNS = (
    "games_played", "wins", "losses", "win_rate", "avg_pts_for", "avg_pts_against", "avg_margin",
    "avg_num_ot", "last5_avg_pts_for", "last5_avg_pts_against", "last5_avg_margin", "last5_win_rate",
    "last5_fg_pct", "fg_pct", "fg3_pct", "ft_pct", "opp_fg_pct", "avg_oreb", "avg_dreb", "avg_ast",
    "avg_tov", "avg_stl", "avg_blk", "avg_opp_tov", "avg_possessions", "avg_reb_margin", "ast_to_ratio",
    "avg_stl_blk", "off_rating", "def_rating", "net_rating", "season_end_elo", "sos",
    "pre_tourney_heat_1g", "pre_tourney_heat_3g", "pre_tourney_heat_5g", "pre_tourney_sw_heat_5g",
    "pre_tourney_heat_volatility_5g", "heat_trend", "abs_heat_5g", "ext_mean_rank", "ext_median_rank",
    "ext_best_rank", "ext_n_systems", "quality",
)


def team_season_features(record: DataFrame, efficiency: DataFrame, season_end: DataFrame | None,
                         sos: DataFrame | None, snapshot: DataFrame | None, rankings: DataFrame | None,
                         quality: DataFrame | None) -> DataFrame:
    """Wide team-season table; an absent input gives typed null columns (one schema always)."""
    out = record.join(efficiency, TS, "left")
    for part in (season_end, sos, snapshot, quality):
        if part is not None:
            out = out.join(part, TS, "left")
    if rankings is not None:
        out = out.join(rankings.drop("league"), ["season", "team_id"], "left")
    for c in TEAM_COLUMNS:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("double"))
    return out.select(*TS, *[F.col(c).cast("double").alias(c) if c not in ("games_played", "wins", "losses")
                             else F.col(c) for c in TEAM_COLUMNS])


def pair_features(pairs: DataFrame, team: DataFrame, seed_nums: DataFrame,
                  lines: DataFrame | None = None) -> DataFrame:
    """The 33 model inputs for (league, season, team_low, team_high) rows.

    Defaults replace a missing side before subtracting.  ``lines`` carries
    ``consensus_low_spread`` per pair row (joined on ``ID``); without it the
    spread is 0.
    """
    used = sorted({f[1] for f in FEATURES if f[1] and f[1] != "seed_num"})
    seeds = seed_nums.groupBy("league", "season", "team_id").agg(F.min("seed_num").cast("double").alias("seed_num"))
    side = team.select(*TS, *used).join(seeds, TS, "full")
    low = side.select(*[F.col(c).alias(f"{c}_low") if c not in ("league", "season") else F.col(c)
                        for c in side.columns]).withColumnRenamed("team_id_low", "team_low")
    high = side.select(*[F.col(c).alias(f"{c}_high") if c not in ("league", "season") else F.col(c)
                         for c in side.columns]).withColumnRenamed("team_id_high", "team_high")
    out = pairs.join(low, ["league", "season", "team_low"], "left").join(high, ["league", "season", "team_high"], "left")
    if lines is not None and "consensus_low_spread" not in out.columns:
        out = out.join(lines.select("ID", "consensus_low_spread"), "ID", "left")
    spread = F.col("consensus_low_spread") if "consensus_low_spread" in out.columns else F.lit(None).cast("double")

    def side_value(col, default, which):
        c = F.col(f"{col}_{which}")
        return c if default is None else F.coalesce(c, F.lit(default))

    values = {}
    for name, col, default, sign in FEATURES:
        if name == "seed_product":
            values[name] = side_value(col, default, "low") * side_value(col, default, "high")
        elif name == "consensus_low_spread_filled":
            values[name] = F.coalesce(spread, F.lit(0.0))
        elif name == "diff_quality_minus_elo":
            values[name] = values["diff_quality"] - values["diff_elo"] / 100.0
        else:
            lo, hi = side_value(col, default, "low"), side_value(col, default, "high")
            values[name] = (lo - hi) if sign == 1 else (hi - lo)
    keep = [c for c in pairs.columns]
    seeds_out = [F.col("seed_num_low").cast("bigint").alias("seed_low"),
                 F.col("seed_num_high").cast("bigint").alias("seed_high")]
    return out.select(*keep, *seeds_out, *[values[n].cast("double").alias(n) for n in FEATURE_NAMES])


def feature_completeness(features: DataFrame) -> DataFrame:
    """Rows with every input non-null (total, good, bad) and nulls per input, as metric rows."""
    complete = F.lit(True)
    for n in FEATURE_NAMES:
        complete = complete & F.col(n).isNotNull()
    agg = features.agg(F.count(F.lit(1)).alias("total"), F.count_if(complete).alias("good"),
                       *[F.count_if(F.col(n).isNull()).alias(n) for n in FEATURE_NAMES])
    agg = agg.withColumn("bad", F.col("total") - F.col("good"))
    stack = ["total", "good", "bad", *FEATURE_NAMES]
    return agg.unpivot([], stack, "metric", "value").select(
        F.when(F.col("metric").isin("total", "good", "bad"), "rows").otherwise("nulls").alias("kind"),
        "metric", F.col("value").cast("bigint").alias("value"))
