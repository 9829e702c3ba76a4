"""Column expressions shared by the operators."""

from tipoff.functions.expr import (
    clamp,
    elo_win_prob,
    game_key,
    logit,
    normalized_name,
    null_pair_high,
    null_pair_low,
    seed_number,
    sigmoid,
)
