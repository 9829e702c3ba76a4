"""Leaderboards and top-k reports, ranked within every league-season.

Ranks come from ``row_number`` over a (league, season) window followed by a
rank filter, which Spark turns into a per-partition group limit before the
full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LS = ("league", "season")


def margin_leaders(record: DataFrame, top: int = 10) -> DataFrame:
    """Top teams by mean scoring margin (rounded to 6 places, ties by id)."""
    w = Window.partitionBy(*LS).orderBy(F.round("avg_margin", 6).desc_nulls_last(), F.col("team_id"))
    return (record.withColumn("rank", F.row_number().over(w).cast("bigint"))
            .where(F.col("rank") <= top)
            .select(*LS, "rank", "team_id", "avg_margin", "games_played", "win_rate"))


def _seeded(seeds: DataFrame) -> DataFrame:
    """One seed number per seeded team-season (repeated seed rows collapse)."""
    return seeds.groupBy(*LS, "team_id").agg(F.min("seed_num").alias("seed_num"))


def power_rankings(seed_nums: DataFrame, season_end: DataFrame, record: DataFrame, teams: DataFrame,
                   top: int | None = None) -> DataFrame:
    """Seeded teams ranked by season-end Elo, with name, seed, record and recent form."""
    names = teams.select(F.col("TeamID").alias("team_id"), F.col("TeamName").alias("team_name"))
    base = (_seeded(seed_nums).join(season_end, [*LS, "team_id"])
            .join(record.select(*LS, "team_id", "wins", "losses", "last5_win_rate"), [*LS, "team_id"], "left")
            .join(names, "team_id", "left"))
    w = Window.partitionBy(*LS).orderBy(F.col("season_end_elo").desc(), F.col("team_id"))
    out = base.withColumn("rank", F.row_number().over(w).cast("bigint"))
    if top is not None:
        out = out.where(F.col("rank") <= top)
    return out.select(*LS, "rank", "team_id", "team_name", "seed_num", "season_end_elo", "wins", "losses",
                      "last5_win_rate")


def hot_and_cold(seed_nums: DataFrame, snapshot: DataFrame, season_end: DataFrame, n: int = 10) -> DataFrame:
    """Seeded teams among the ``n`` hottest or ``n`` coldest by pre-tournament 5-game heat."""
    base = (_seeded(seed_nums).select(*LS, "team_id")
            .join(snapshot, [*LS, "team_id"], "left").join(season_end, [*LS, "team_id"], "left"))
    heat = F.col("pre_tourney_heat_5g")
    hot = Window.partitionBy(*LS).orderBy(heat.desc_nulls_last(), F.col("team_id"))
    cold = Window.partitionBy(*LS).orderBy(heat.asc_nulls_last(), F.col("team_id"))
    out = (base.withColumn("hot_rank", F.row_number().over(hot).cast("bigint"))
           .withColumn("cold_rank", F.row_number().over(cold).cast("bigint")))
    return out.where((F.col("hot_rank") <= n) | (F.col("cold_rank") <= n)).select(
        *LS, "team_id", "hot_rank", "cold_rank", F.col("pre_tourney_heat_1g").alias("heat_1g"),
        F.col("pre_tourney_heat_3g").alias("heat_3g"), F.col("pre_tourney_heat_5g").alias("heat_5g"),
        "season_end_elo")


def underdog_watch(seeds: DataFrame, seed_nums: DataFrame, snapshot: DataFrame, season_end: DataFrame,
                   min_seed: int = 7, keep: int = 15, judged: int = 10, alert_above: float = 0.35) -> DataFrame:
    """Hot lower seeds and their Elo chance against the opposite seed of their region.

    The opponent lookup is an equi-join on (league, season, region, seed
    number), not a self cross join.
    """
    from tipoff.functions.expr import elo_win_prob
    codes = (seeds.select(F.col("League").alias("league"), F.col("Season").alias("season"),
                          F.col("TeamID").alias("team_id"), F.col("Seed").alias("seed")).distinct()
             .withColumn("region", F.substring("seed", 1, 1))
             .withColumn("seed_num", F.regexp_extract("seed", r"(\d+)", 1).try_cast("bigint")))
    code = codes.groupBy(*LS, "team_id").agg(F.min_by(F.struct("seed", "region", "seed_num"), "seed").alias("c"))
    code = code.select(*LS, "team_id", "c.seed", "c.region", "c.seed_num")
    heat = snapshot.select(*LS, "team_id", F.col("pre_tourney_heat_5g").alias("heat_5g"))
    cand = code.where(F.col("seed_num") >= min_seed).join(heat, [*LS, "team_id"], "left")
    w = Window.partitionBy(*LS).orderBy(F.col("heat_5g").desc_nulls_last(), F.col("team_id"))
    top = cand.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= keep)
    opp = (codes.select(*LS, "region", F.col("seed_num").alias("opp_seed"), F.col("team_id").alias("opponent_id"))
           .groupBy(*LS, "region", "opp_seed").agg(F.min("opponent_id").alias("opponent_id")))
    top = top.withColumn("opp_seed", F.when(F.col("rank") <= judged, F.lit(17) - F.col("seed_num")))
    out = top.join(opp, [*LS, "region", "opp_seed"], "left")
    elo = season_end.select(*LS, "team_id", "season_end_elo")
    out = (out.join(elo, [*LS, "team_id"], "left")
           .join(elo.select(*LS, F.col("team_id").alias("opponent_id"), F.col("season_end_elo").alias("opp_elo")),
                 [*LS, "opponent_id"], "left"))
    p = F.when(F.col("opponent_id").isNotNull(), elo_win_prob(F.col("season_end_elo"), F.col("opp_elo")))
    return out.select(*LS, "rank", "team_id", "seed", "heat_5g", "opponent_id", p.alias("win_prob"),
                      (p > alert_above).alias("alert"))


def heat_histogram(snapshot: DataFrame, seed_nums: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width bins of seeded teams' pre-tournament 5-game heat per league-season."""
    x = F.col("pre_tourney_heat_5g")
    base = (snapshot.join(_seeded(seed_nums).select(*LS, "team_id"), [*LS, "team_id"], "left_semi")
            .where(x.isNotNull()))
    span = Window.partitionBy(*LS)
    lo, hi = F.min(x).over(span), F.max(x).over(span)
    b = (base.withColumn("lo", lo).withColumn("hi", hi)
         .withColumn("bin", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
             F.least(F.floor(bins * (x - F.col("lo")) / (F.col("hi") - F.col("lo"))), F.lit(bins - 1)) + 1)
                     .cast("bigint")))
    return b.groupBy(*LS, "bin", "lo", "hi").agg(F.count(F.lit(1)).alias("count")).select(
        *LS, "bin", (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / bins).alias("bin_lo"), "count")


def team_search(teams: DataFrame, terms: DataFrame) -> DataFrame:
    """Resolve each ``term`` to the lowest matching team id: an integer is an id, else a case-insensitive regex.

    Ids meet the registry in an equi-join.  Patterns have no key to join on, so the asked
    ones are each tried on every team name.  Letter case is ignored in any script; a term that
    is no valid pattern matches nothing.
    """
    asked = terms.select(F.col("term").cast("string").alias("term")).distinct()
    is_id = F.col("term").rlike(r"^\s*-?[0-9]+\s*$")
    reg = teams.select(F.col("TeamID").alias("team_id"), F.col("TeamName").alias("team_name"),
                       F.col("League").alias("league"))
    by_id = asked.where(is_id).withColumn("team_id", F.trim("term").try_cast("bigint")).join(reg, "team_id")
    pattern = F.concat(F.lit("(?iu)"), "term")
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern)
    by_name = (asked.where(~is_id).withColumn("pattern", F.when(compiled.isNotNull(), pattern))
               .join(reg, F.regexp_like("team_name", F.col("pattern"))).drop("pattern"))
    best = by_id.select("term", *reg.columns).unionByName(by_name).groupBy("term").agg(
        F.min_by(F.struct("team_id", "team_name", "league"), "team_id").alias("b"),
        F.count(F.lit(1)).alias("match_count"))
    return asked.join(best, "term", "left").select("term", "b.team_id", "b.team_name", "b.league",
                                                   F.coalesce("match_count", F.lit(0)).cast("bigint").alias("match_count"))
