"""Bracket analytics: exact slot odds, momentum odds, advancement, picks, replays and scenarios.

Instead of sampling brackets, the odds are computed exactly: for a slot with
sides L and R, P(slot, t) = P(L, t) * sum_u P(R, u) * p(t beats u).  A bracket
is small (some 70 teams and slots) however much data there is, so each one is
a group of its own: seeds, slots, strengths and whatever else a job needs meet
in one shuffle by league and season, and the slot tree is walked in memory.
More seasons or leagues only add groups, which spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.functions.expr import clamp, elo_win_prob, logit, sigmoid

LS = ("league", "season")
#: Columns of the rows that meet in a bracket's group; ``kind`` says what a row is.
PART = {"a": "string", "b": "string", "c": "string", "team": "bigint", "other": "bigint", "value": "double"}
ODDS_SCHEMA = "league string, season bigint, slot string, team_id bigint, prob double"


def seed_nodes(seeds: DataFrame) -> DataFrame:
    """Seed codes as bracket leaves: (league, season, node, team_id)."""
    return seeds.select(F.col("League").alias("league"), F.col("Season").alias("season"),
                        F.col("Seed").alias("node"), F.col("TeamID").alias("team_id")).distinct()


def slot_table(slots: DataFrame) -> DataFrame:
    return slots.select(F.col("League").alias("league"), F.col("Season").alias("season"), F.col("Slot").alias("slot"),
                        F.col("StrongSeed").alias("strong"), F.col("WeakSeed").alias("weak")).distinct()


def elo_strength(season_end: DataFrame) -> DataFrame:
    return season_end.select(*LS, "team_id", F.col("season_end_elo").alias("rating"))


def part(kind: str, rows: DataFrame, **columns: str) -> DataFrame:
    """Rows of one kind for the bracket groups; ``columns`` names where each column of ``PART`` comes from."""
    filled = [(F.col(columns[name]) if name in columns else F.lit(None)).cast(dtype).alias(name) for name, dtype in PART.items()]
    return rows.select(*LS, F.lit(kind).alias("kind"), *filled)


class Bracket:
    """The rows of one league-season: who holds which seed, and which two sides meet in each slot."""

    def __init__(self, rows: pd.DataFrame):
        self._kinds = dict(tuple(rows.groupby("kind")))
        self.seeds = {a: int(team) for a, team in self.rows("seed", "a", "team")}
        self.teams = sorted(set(self.seeds.values()))
        self.place = {team: i for i, team in enumerate(self.teams)}

    def rows(self, kind: str, *columns: str) -> list[tuple]:
        found = self._kinds.get(kind)
        return [] if found is None else sorted(set(found[list(columns)].itertuples(index=False, name=None)))

    def slots(self) -> Iterator[tuple[str, str, str]]:
        """Every slot after the slots that feed it; one that feeds itself comes last."""
        left = {slot: (strong, weak) for slot, strong, weak in self.rows("slot", "a", "b", "c")}
        while left:
            ready = [slot for slot, sides in left.items() if not any(side in left for side in sides)]
            for slot in ready or list(left):
                yield slot, *left.pop(slot)

    def chances(self) -> np.ndarray:
        """How likely the team of each row beats that of each column: from pairs if there are any, else from ratings."""
        table = np.full((len(self.teams),) * 2, 0.5)
        if "pair" in self._kinds:
            for low, high, chance in self.rows("pair", "team", "other", "value"):
                if low in self.place and high in self.place and chance == chance:
                    table[self.place[low], self.place[high]] = chance
                    table[self.place[high], self.place[low]] = 1 - chance
            return table
        known = dict(self.rows("rating", "team", "value"))
        ratings = np.asarray([known.get(team, np.nan) for team in self.teams], dtype=float)
        ratings = np.where(np.isnan(ratings), 1500.0, ratings)
        return 1 / (1 + 10 ** (-(ratings[:, None] - ratings) / 400))

    def odds(self) -> dict[str, np.ndarray]:
        """Chance of each team to win each slot; slots with an unknown side are left out."""
        beats = self.chances()
        nodes = {seed: np.eye(len(self.teams))[self.place[team]] for seed, team in self.seeds.items()}
        found = {}
        for slot, strong, weak in self.slots():
            if strong in nodes and weak in nodes:
                one, other = nodes[strong], nodes[weak]
                found[slot] = nodes[slot] = one * (beats @ other) + other * (beats @ one)
        return found


def by_bracket(parts: list[DataFrame], walk: Callable[[Bracket], list[tuple]], schema: str) -> DataFrame:
    """Apply ``walk`` to every bracket and put league and season before the rows that it returns."""
    names = [field.split()[0] for field in schema.split(", ")]

    def apply(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = [(*key, *row) for row in walk(Bracket(rows))] if (rows["kind"] == "slot").any() else []
        return pd.DataFrame(found, columns=names, dtype=object)

    rows = parts[0]
    for more in parts[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy(*LS).applyInPandas(apply, schema)


def tree_parts(seeds: DataFrame, slots: DataFrame) -> list[DataFrame]:
    return [part("seed", seed_nodes(seeds), a="node", team="team_id"),
            part("slot", slot_table(slots), a="slot", b="strong", c="weak")]


def pair_part(pair_probs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Chances of the lower id to win; a pair table without a league gets it from the seeds of its teams."""
    if "league" not in pair_probs.columns:
        low = seed_nodes(seeds).select(*LS, F.col("team_id").alias("team_low")).distinct()
        pair_probs = pair_probs.join(low, ["season", "team_low"])
    return part("pair", pair_probs, team="team_low", other="team_high", value="Pred")


def bracket_odds(seeds: DataFrame, slots: DataFrame, strength: DataFrame | None = None,
                 pair_probs: DataFrame | None = None) -> DataFrame:
    """Exact chance that each team wins each slot: (league, season, slot, team_id, prob).

    Chances come from a pair table keyed on the lower id if given (0.5 for an absent pair),
    else from Elo ratings (1500 for an absent team).
    """
    chances = part("rating", strength, team="team_id", value="rating") if pair_probs is None else pair_part(pair_probs, seeds)

    def walk(bracket: Bracket) -> list[tuple]:
        return [(slot, team, float(prob)) for slot, odds in bracket.odds().items()
                for team, prob in zip(bracket.teams, odds) if prob > 0]

    return by_bracket([*tree_parts(seeds, slots), chances], walk, ODDS_SCHEMA)


def momentum_odds(seeds: DataFrame, slots: DataFrame, strength: DataFrame, start_heat: DataFrame,
                  shift: float = 0.03, decay: float = 0.5, upset_boost: float = 4.0,
                  favourite_boost: float = 0.25, step: float = 0.25) -> DataFrame:
    """Slot odds when heat shifts each game's log-odds, grows after upsets and decays.

    The state is (slot, team, heat).  A winner's new heat depends only on its
    own heat and its unadjusted chance, so the state table is complete;
    heat is rounded to ``step`` after each game to bound the states.
    """
    def walk(bracket: Bracket) -> list[tuple]:
        beats = bracket.chances()
        start = {team: heat for team, heat in bracket.rows("heat", "team", "value") if heat == heat}
        nodes = {seed: (np.asarray([bracket.place[team]]), np.asarray([start.get(team, 0.0)]), np.ones(1))
                 for seed, team in bracket.seeds.items()}
        found = []
        for slot, strong, weak in bracket.slots():
            if strong not in nodes or weak not in nodes:
                continue
            (one, one_heat, one_prob), (other, other_heat, other_prob) = nodes[strong], nodes[weak]
            plain = beats[one][:, other]
            safe = np.clip(plain, 0.005, 0.995)
            wins = 1 / (1 + np.exp(-(np.log(safe / (1 - safe)) + shift * (one_heat[:, None] - other_heat))))
            mass = one_prob[:, None] * other_prob
            states = []
            for team, heat, chance, prob in ((one[:, None], one_heat[:, None], plain, mass * wins),
                                             (other, other_heat, 1 - plain, mass * (1 - wins))):
                boost = np.where(chance < 0.5, upset_boost * (1 + np.abs(chance - 0.5)), favourite_boost)
                steps = (decay * heat + boost) / step
                steps = np.sign(steps) * np.floor(np.abs(steps) + 0.5)
                states.append(np.stack([np.broadcast_to(team, prob.shape).ravel(), steps.ravel(), prob.ravel()]))
            team, steps, prob = np.concatenate(states, axis=1)
            lowest, span = steps.min(), int(np.ptp(steps)) + 1
            summed = np.bincount((team * span + steps - lowest).astype(int), weights=prob)
            held = np.flatnonzero(summed)
            nodes[slot] = held // span, (held % span + lowest) * step, summed[held]
            total = np.bincount(nodes[slot][0], weights=nodes[slot][2], minlength=len(bracket.teams))
            found += [(slot, bracket.teams[i], float(total[i])) for i in np.flatnonzero(total > 0)]
        return found

    return by_bracket([*tree_parts(seeds, slots), part("rating", strength, team="team_id", value="rating"),
                       part("heat", start_heat, team="team_id", value="pre_tourney_heat_5g")], walk, ODDS_SCHEMA)


def tournament_replay(seeds: DataFrame, slots: DataFrame, results: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Set the odds and picks of past brackets against what happened, one row per slot.

    A slot's winner is the one of its two teams that beat the other in ``results`` (raw game
    rows); it is unknown without such a row, if rows contradict each other or if a side is
    unknown, and then later slots that it feeds are unknown too.  ``forecasts`` holds chances
    ``Pred`` of the lower id per league, season and pair; brackets without any have no odds.
    Only league-seasons with results are listed.
    """
    def walk(bracket: Bracket) -> list[tuple]:
        beaten = set(bracket.rows("result", "team", "other"))
        if not beaten:
            return []
        odds = bracket.odds() if bracket.rows("pair", "team") else {}
        holder, found = dict(bracket.seeds), []
        for slot, strong, weak in bracket.slots():
            one, other = holder.get(strong), holder.get(weak)
            won, lost = (one, other) in beaten, (other, one) in beaten
            holder[slot] = winner = None if won == lost else one if won else other
            pick = pick_prob = winner_prob = None
            if slot in odds:
                pick_at = int(np.argmax(odds[slot]))
                pick, pick_prob = bracket.teams[pick_at], float(odds[slot][pick_at])
                winner_prob = None if winner is None else float(odds[slot][bracket.place[winner]])
            found.append((slot, one, other, winner, winner_prob, pick, pick_prob))
        return found

    played = results.select(F.col("League").alias("league"), F.col("Season").alias("season"), "WTeamID", "LTeamID")
    return by_bracket([*tree_parts(seeds, slots), part("result", played, team="WTeamID", other="LTeamID"),
                       pair_part(forecasts, seeds)], walk,
                      "league string, season bigint, slot string, strong_team_id bigint, weak_team_id bigint, "
                      "winner_id bigint, winner_prob double, pick_id bigint, pick_prob double")


def advancement_table(odds: DataFrame, seeds: DataFrame) -> DataFrame:
    """Chance per seeded team of winning a slot of each round (r1..r6), 0 when none."""
    rounds = odds.where(F.col("slot").startswith("R")).withColumn("round", F.substring("slot", 2, 1).try_cast("int"))
    wide = rounds.groupBy(*LS, "team_id").pivot("round", [1, 2, 3, 4, 5, 6]).agg(F.sum("prob"))
    teams = seeds.select(F.col("League").alias("league"), F.col("Season").alias("season"),
                         F.col("TeamID").alias("team_id"), F.col("Seed").alias("seed")) \
        .groupBy(*LS, "team_id").agg(F.min("seed").alias("seed"))
    out = teams.join(wide, [*LS, "team_id"], "left")
    return out.select(*LS, "team_id", "seed",
                      *[F.coalesce(F.col(str(k)), F.lit(0.0)).alias(f"r{k}") for k in range(1, 7)])


def round_heat_stats(odds: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Probability-weighted distribution of winners' starting heat per round."""
    heat = snapshot.select(*LS, "team_id", F.coalesce(F.col("pre_tourney_heat_5g"), F.lit(0.0)).alias("x"))
    rows = (odds.where(F.col("slot").startswith("R"))
            .withColumn("round", F.substring("slot", 2, 1).try_cast("bigint"))
            .join(heat, [*LS, "team_id"], "left").withColumn("x", F.coalesce(F.col("x"), F.lit(0.0)))
            .groupBy(*LS, "round", "x").agg(F.sum("prob").alias("w")).where(F.col("w") > 0))
    key = [*LS, "round"]
    total = Window.partitionBy(*key)
    upto = Window.partitionBy(*key).orderBy("x").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    share = rows.withColumn("share", F.sum("w").over(upto) / F.sum("w").over(total))
    agg = share.groupBy(*key).agg(
        (F.sum(F.col("w") * F.col("x")) / F.sum("w")).alias("mean_heat"),
        (F.sum(F.col("w") * F.col("x") * F.col("x")) / F.sum("w")).alias("_m2"),
        F.min(F.when(F.col("share") >= 0.5 - 1e-12, F.col("x"))).alias("median_heat"),
        F.min(F.when(F.col("share") >= 0.9 - 1e-12, F.col("x"))).alias("p90_heat"),
        F.max("x").alias("max_heat"))
    var = F.greatest(F.col("_m2") - F.col("mean_heat") * F.col("mean_heat"), F.lit(0.0))
    return agg.select(*key, "mean_heat", "median_heat", F.sqrt(var).alias("sd_heat"), "p90_heat", "max_heat")


def _t_two_sided_p(r, n):
    """Two-sided p-value of Pearson r with n - 2 degrees of freedom (exact finite series)."""
    df = n - 2
    theta = F.abs(F.atan2(r, F.sqrt(F.greatest(F.lit(1.0) - r * r, F.lit(0.0)))))
    c2 = F.cos(theta) * F.cos(theta)
    def further(first, last):
        """Numbers of the terms after the first one; none if ``last`` is below ``first``."""
        return F.when(last >= first, F.sequence(F.lit(first), last.cast("int"))).otherwise(F.array().cast("array<int>"))

    even_terms = F.aggregate(
        further(1, F.floor((df - 2) / 2)),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
        lambda acc, k: F.struct((acc["term"] * (2 * k - 1) / (2 * k) * c2).alias("term"),
                                (acc["total"] + acc["term"] * (2 * k - 1) / (2 * k) * c2).alias("total")),
        lambda acc: acc["total"])
    odd_terms = F.aggregate(
        further(2, F.floor((df - 1) / 2)),
        F.struct(F.cos(theta).alias("term"), F.cos(theta).alias("total")),
        lambda acc, k: F.struct((acc["term"] * (2 * k - 2) / (2 * k - 1) * c2).alias("term"),
                                (acc["total"] + acc["term"] * (2 * k - 2) / (2 * k - 1) * c2).alias("total")),
        lambda acc: acc["total"])
    odd_sum = F.when(df >= 3, odd_terms).otherwise(F.lit(0.0))
    inside = F.when(df % 2 == 0, F.sin(theta) * even_terms) \
        .otherwise(F.lit(2.0 / 3.141592653589793) * (theta + F.sin(theta) * odd_sum))
    return F.greatest(F.lit(0.0), F.lit(1.0) - inside)


def heat_advancement_corr(advancement: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Pearson r between starting heat and last-16 odds per league-season, with its p-value."""
    heat = snapshot.select(*LS, "team_id", "pre_tourney_heat_5g")
    rows = advancement.join(heat, [*LS, "team_id"], "left") \
        .withColumn("x", F.coalesce(F.col("pre_tourney_heat_5g"), F.lit(0.0))).withColumn("y", F.col("r2"))
    agg = rows.groupBy(*LS).agg(F.count(F.lit(1)).alias("n"), F.covar_pop("x", "y").alias("cov"),
                                F.stddev_pop("x").alias("sx"), F.stddev_pop("y").alias("sy"))
    r = F.when((F.col("sx") > 0) & (F.col("sy") > 0),
               F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("cov") / (F.col("sx") * F.col("sy")))))
    out = agg.withColumn("r", r)
    return out.select(*LS, "n", "r", F.when((F.col("n") >= 3) & F.col("r").isNotNull(),
                                            _t_two_sided_p(F.col("r"), F.col("n"))).alias("p_value"))


STRATEGIES = (("chalk", 0.40), ("upset", 0.25))


def bracket_picks(odds: DataFrame, seeds: DataFrame, slots: DataFrame) -> DataFrame:
    """Modal, chalk and upset picks per slot, with first-round upsets flagged.

    Modal picks are each slot's likeliest winner.  The other strategies follow the tree and
    take the weak side's pick if its odds for the slot reach the strategy's threshold.
    """
    def walk(bracket: Bracket) -> list[tuple]:
        chance: dict[str, dict[int, float]] = {}
        for slot, team, prob in bracket.rows("odds", "a", "team", "value"):
            chance.setdefault(slot, {})[int(team)] = prob
        picks = [dict(bracket.seeds) for _ in STRATEGIES]
        below = {seed: {team} for seed, team in bracket.seeds.items()}
        found = []
        for slot, strong, weak in bracket.slots():
            known = chance.get(slot, {})
            below[slot] = below.get(strong, set()) | below.get(weak, set())
            chosen = [("modal", min(known, key=lambda team: (-known[team], team)))] if known else []
            for (name, threshold), pick in zip(STRATEGIES, picks):
                if strong in pick and weak in pick:
                    enough = known.get(pick[weak], 0.0) >= threshold - 1e-12
                    pick[slot] = pick[weak if enough else strong]
                    chosen.append((name, pick[slot]))
            found += [(name, slot, team, known.get(team), slot.startswith("R1") and team in below.get(weak, ()))
                      for name, team in chosen]
        return found

    return by_bracket([*tree_parts(seeds, slots), part("odds", odds, a="slot", team="team_id", value="prob")], walk,
                      "league string, season bigint, strategy string, slot string, team_id bigint, prob double, upset boolean")


def strategy_comparison(picks: DataFrame) -> DataFrame:
    """Picks of the three strategies side by side for rounds 3 to 6."""
    late = picks.where(F.substring("slot", 1, 2).isin("R3", "R4", "R5", "R6"))
    wide = late.groupBy(*LS, "slot").pivot("strategy", ["modal", "chalk", "upset"]).agg(
        F.first("team_id").alias("team"), F.first("prob").alias("prob"))
    return wide.select(*LS, "slot", *[F.col(f"{s}_{f}").alias(f"{s}_{f}")
                                       for s in ("modal", "chalk", "upset") for f in ("team", "prob")])


def opening_matchups(seeds: DataFrame, slots: DataFrame, strength: DataFrame,
                     alert_below: float = 0.65) -> DataFrame:
    """First-round slots: strong side's chance, the pick and an upset alert (null awaiting a play-in)."""
    table = slot_table(slots).where(F.col("slot").startswith("R1"))
    leaves = seed_nodes(seeds).groupBy(*LS, "node").agg(F.min("team_id").alias("team_id"))
    out = (table.join(leaves.select(*LS, F.col("node").alias("strong"), F.col("team_id").alias("strong_team_id")),
                      [*LS, "strong"], "left")
           .join(leaves.select(*LS, F.col("node").alias("weak"), F.col("team_id").alias("weak_team_id")),
                 [*LS, "weak"], "left"))
    rs = strength.select(*LS, F.col("team_id").alias("strong_team_id"), F.col("rating").alias("_rs"))
    rw = strength.select(*LS, F.col("team_id").alias("weak_team_id"), F.col("rating").alias("_rw"))
    out = out.join(rs, [*LS, "strong_team_id"], "left").join(rw, [*LS, "weak_team_id"], "left")
    known = F.col("strong_team_id").isNotNull() & F.col("weak_team_id").isNotNull()
    p = F.when(known, elo_win_prob(F.col("_rs"), F.col("_rw")))
    return out.select(*LS, "slot", "strong_team_id", "weak_team_id", p.alias("p_strong"),
                      F.when(known, F.when(p >= 0.5, F.col("strong_team_id")).otherwise(F.col("weak_team_id")))
                      .alias("pick"),
                      F.when(known, p < alert_below).alias("upset_alert"))


def directed_probability(parsed: DataFrame, asked: DataFrame) -> DataFrame:
    """P(a beats b) from a table keyed on the lower id: Pred, 1 - Pred, or 0.5 when unknown."""
    pp = parsed.where(F.col("season").isNotNull() & F.col("team_low").isNotNull() & F.col("team_high").isNotNull()) \
        .select("season", F.col("team_low").alias("_lo"), F.col("team_high").alias("_hi"), F.col("Pred").alias("_pred"))
    q = asked.select("season", "team_a", "team_b").withColumn("_lo", F.least("team_a", "team_b")) \
        .withColumn("_hi", F.greatest("team_a", "team_b"))
    out = q.join(pp, ["season", "_lo", "_hi"], "left")
    p = F.when((F.col("team_a") == F.col("team_b")) | F.col("_pred").isNull(), F.lit(0.5)) \
        .when(F.col("team_a") == F.col("_lo"), F.col("_pred")).otherwise(F.lit(1.0) - F.col("_pred"))
    return out.select("season", "team_a", "team_b", p.alias("p"))


def scenario_predictions(parsed: DataFrame, seeds: DataFrame, league: str, season: int,
                         favoured: DataFrame, overrides: DataFrame, boost: float = 0.5) -> DataFrame:
    """What-if predictions for one league-season's entrants: overrides, else a log-odds boost."""
    ent = seeds.where((F.col("League") == league) & (F.col("Season") == season)) \
        .select(F.col("TeamID").alias("team_id")).distinct()
    fav = favoured.select(F.col(favoured.columns[0]).alias("team_id")).distinct().withColumn("_fav", F.lit(True))
    ov = overrides.select("ID", F.col("Pred").alias("_override"))
    rows = (parsed.join(ent.withColumnRenamed("team_id", "team_low").withColumn("_el", F.lit(True)), "team_low", "left")
            .join(ent.withColumnRenamed("team_id", "team_high").withColumn("_eh", F.lit(True)), "team_high", "left")
            .join(fav.withColumnRenamed("team_id", "team_low").withColumnRenamed("_fav", "_fl"), "team_low", "left")
            .join(fav.withColumnRenamed("team_id", "team_high").withColumnRenamed("_fav", "_fh"), "team_high", "left")
            .join(ov, "ID", "left"))
    inside = (F.col("season") == season) & F.coalesce(F.col("_el"), F.lit(False)) & F.coalesce(F.col("_eh"), F.lit(False))
    fl, fh = F.coalesce(F.col("_fl"), F.lit(False)), F.coalesce(F.col("_fh"), F.lit(False))
    z = logit(clamp(F.col("Pred"), 0.005, 0.995))
    boosted = F.when(fl & ~fh, sigmoid(z + boost)).when(fh & ~fl, sigmoid(z - boost))
    reason = F.when(inside & F.col("_override").isNotNull(), "override") \
        .when(inside & (fl != fh), "boost").otherwise("none")
    new = F.when(reason == "override", F.col("_override")).when(reason == "boost", boosted).otherwise(F.col("Pred"))
    return rows.select("ID", "Pred", new.alias("new_pred"), (new - F.col("Pred")).alias("shift"), reason.alias("reason"))
