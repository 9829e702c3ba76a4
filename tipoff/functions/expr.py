"""Column expressions: names, seeds, pairs and probability arithmetic.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_name(name: Column) -> Column:
    """Matching key of a team name.

    Lower-case; ``&`` becomes `` and ``; each run of characters outside
    ``a-z0-9`` (accented letters included) becomes one space; outer spaces
    trimmed; a null name gives the empty string.
    """
    text = F.lower(F.coalesce(name, F.lit("")))
    text = F.regexp_replace(text, "&", " and ")
    text = F.regexp_replace(text, "[^a-z0-9]+", " ")
    return F.trim(text)


def seed_number(seed: Column) -> Column:
    """First run of digits of a seed code as a number (``W16a`` -> 16)."""
    return F.regexp_extract(seed, r"(\d+)", 1).try_cast("bigint")


def null_pair_low(a: Column, b: Column) -> Column:
    """Smaller of two ids, null unless both are known."""
    return F.when(a.isNotNull() & b.isNotNull(), F.least(a, b))


def null_pair_high(a: Column, b: Column) -> Column:
    """Larger of two ids, null unless both are known."""
    return F.when(a.isNotNull() & b.isNotNull(), F.greatest(a, b))


def game_key(league: Column, season: Column, day: Column, low: Column, high: Column) -> Column:
    """``league_season_day_low_high``; null when any part is null."""
    sep = F.lit("_")
    return F.concat(
        league, sep, season.cast("string"), sep, day.cast("string"), sep,
        low.cast("string"), sep, high.cast("string"),
    )


def clamp(x: Column, lo: float, hi: float) -> Column:
    """Two-sided clip that keeps nulls null."""
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def logit(p: Column) -> Column:
    return F.log(p / (F.lit(1.0) - p))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def elo_win_prob(rating_a: Column, rating_b: Column, default: float = 1500.0) -> Column:
    """Chance that a beats b from two Elo ratings; a missing rating counts as ``default``."""
    diff = F.coalesce(rating_a, F.lit(default)) - F.coalesce(rating_b, F.lit(default))
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), -diff / F.lit(400.0)))
