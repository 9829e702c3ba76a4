"""Gradient-boosted trees for one league's training pairs.

A league plays a few dozen tournament games a season, so its whole training set fits
in one task: fits are groups of a Spark job, and many groups run side by side.
Trees are grown level by level on quantile bins with Newton steps for the log-loss.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64
#: Pull of leaf values towards zero.
SHRINK = 1.0
#: Histogram cells that are weighed at once, few enough to stay in a core's cache.
CACHED_CELLS = 10_240
#: Below this width a cumulative sum is faster than adding line by line.
NARROW = 400


@dataclass
class BoostedTrees:
    """Complete trees of one depth: split features and thresholds by level order, then leaf values."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    importances: np.ndarray

    def probability(self, inputs: np.ndarray, trees: int | None = None) -> np.ndarray:
        """Win probabilities by all trees, or by the first ``trees`` of them."""
        rows, total = np.arange(len(inputs)), np.full(len(inputs), self.base)
        inner = self.features.shape[1]
        for features, thresholds, leaves in zip(self.features[:trees], self.thresholds[:trees], self.leaves[:trees]):
            node = np.zeros(len(inputs), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (inputs[rows, features[node]] > thresholds[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def grow(inputs: np.ndarray, labels: np.ndarray, rounds: int, depth: int, rate: float, rows_share: float,
         columns_share: float, min_child: int, seed: int) -> BoostedTrees:
    """Fit ``rounds`` trees, each on a random share of the rows and columns."""
    columns = np.arange(inputs.shape[1])[None]
    return grow_together(inputs, labels, columns, rounds, depth, [rate], rows_share, columns_share, [min_child], seed)[0]


def grow_together(inputs: np.ndarray, labels: np.ndarray, own_columns: np.ndarray, rounds: int, depth: int, rates: list[float],
                  rows_share: float, columns_share: float, min_child: list[int], seed: int) -> list[BoostedTrees]:
    """Fit several models of the same rows at once, each the same as if it were fitted by itself.

    ``own_columns`` has a row of input columns per model, all of one length, ``rates`` and
    ``min_child`` a value per model.  With one seed all models draw the same rows and places of
    columns, so one array operation does a step of all of them.
    """
    draw = np.random.default_rng(seed)
    count, (models, width) = len(inputs), own_columns.shape
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in inputs.T]
    bins = np.array([np.searchsorted(cut, column, side="left") for cut, column in zip(cuts, inputs.T)])
    # Thresholds by column and bin; a split always lies below a column's last bin.
    edges = np.full((inputs.shape[1], BINS), np.inf)
    for column, cut in enumerate(cuts):
        edges[column, :len(cut)] = cut
    share = labels.mean()
    base = float(np.log(share / (1 - share)))
    features = np.zeros((models, rounds, 2 ** depth - 1), np.int64)
    thresholds = np.full(features.shape, np.inf)
    leaves, importances = np.zeros((models, rounds, 2 ** depth)), np.zeros((models, width))
    each, drawn = np.arange(models)[:, None], max(1, round(columns_share * width))
    # Histograms have a line per bin: the drawn columns of all models side by side, each with its nodes.
    line = models * drawn
    starts, places = bins * line, np.arange(line).reshape(models, drawn, 1)
    flat_bins, every_row = bins.ravel(), np.arange(count)
    total = np.full((models, count), base)
    for tree in range(rounds):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        used = np.flatnonzero(draw.random(count) < rows_share)
        columns = np.sort(draw.choice(width, drawn, replace=False))
        node = np.zeros((models, count), dtype=np.int64)
        place = starts[:, used][own_columns[:, columns]]
        place += places
        weights = [np.broadcast_to(part[:, None, used], place.shape).ravel() for part in (slope, curve)]
        for level in range(depth):
            nodes, first = 2 ** level, 2 ** level - 1
            gain = split_gains(*[np.bincount(place.ravel(), part, BINS * line * nodes).reshape(BINS, -1)
                                 for part in (None, *weights)], np.repeat(min_child, drawn * nodes))
            highest = gain.max(axis=0).reshape(models, drawn, nodes)
            best, most = highest.argmax(axis=1), highest.max(axis=1)
            edge = gain[:, (each * drawn + best) * nodes + np.arange(nodes)].argmax(axis=0)
            feature, splits = columns[best], most > 1e-9
            source = own_columns[each, feature]
            features[:, tree, first:first + nodes] = np.where(splits, feature, 0)
            thresholds[:, tree, first:first + nodes] = np.where(splits, edges[source, edge], np.inf)
            np.add.at(importances, (np.nonzero(splits)[0], feature[splits]), most[splits])
            own_node = each * nodes + node
            right = flat_bins.take((source * count).take(own_node) + every_row) > np.where(splits, edge, BINS).take(own_node)
            node = 2 * node + right
            if level < depth - 1:
                place *= 2
                place += right[:, None, used].astype(np.int64)
        leaf = node + each * 2 ** depth
        sums = [np.bincount(leaf[:, used].ravel(), part[:, used].ravel(), models * 2 ** depth).reshape(models, -1)
                for part in (slope, curve)]
        leaves[:, tree] = np.reshape(rates, (-1, 1)) * sums[0] / (sums[1] + SHRINK)
        total += leaves[:, tree].ravel()[leaf]
    return [BoostedTrees(base, *parts) for parts in zip(features, thresholds, leaves, importances)]


def split_gains(n: np.ndarray, g: np.ndarray, h: np.ndarray, fewest: np.ndarray) -> np.ndarray:
    """Gain of a split after each bin (rows) of each column, 0 where a side would hold under ``fewest`` rows.

    Takes histograms, which it may sum up in place.
    """
    if g.shape[1] < NARROW:
        n, g, h = (sums.cumsum(axis=0) for sums in (n, g, h))
    else:
        for sums in (n, g, h):
            for before, here in zip(sums, sums[1:]):
                np.add(before, here, out=here)
    gain, lines = np.empty(g.shape), max(1, CACHED_CELLS // g.shape[1])
    all_g, all_h, lowest, highest = g[-1].copy(), h[-1].copy(), np.maximum(fewest, 1), n[-1] - fewest
    for at in range(0, BINS, lines):
        rows, left_g, left_h, found = (table[at:at + lines] for table in (n, g, h, gain))
        right_g, right_h = all_g - left_g, all_h - left_h
        both_g, both_h = left_g + right_g, left_h + right_h
        for top, bottom in ((left_g, left_h), (right_g, right_h), (both_g, both_h)):
            bottom += SHRINK
            top *= top
            top /= bottom
        np.add(left_g, right_g, out=found)
        found -= both_g
        np.copyto(found, 0, where=(rows < lowest) | (rows > highest))
    return gain
