"""Document fingerprints from closed syncmers.

A run of ``LONG`` bytes is an anchor if the smallest hash among the ``SHORT``-byte runs
inside it stands at one of its edges.  That depends on the run alone, so an edit moves
no anchor beyond its own surroundings, and equal passages have equal anchors wherever
they stand.  The first and the last run are anchors too, so that every byte lies in one.
A fingerprint keeps all anchors with their positions, and two texts are as alike as the
anchors that they have in the same order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.llm.texts import small_batches, texts_of

LONG = 24
SHORT = 8
#: An anchor in a fingerprint: bytes since the anchor before it, and its hash.
ANCHOR = np.dtype([("step", "u1"), ("hash", ">u4")])
#: Places of an anchor up to which its bit mask is made anew each time.
FEW = 8


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` bytes; ``length`` is a power of two."""
    hashes, width, factor = codes, 1, 0x9E3779B97F4A7C15
    while width < length:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
    return hashes


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions and hashes of a text's closed syncmers and of its first and last run.

    A text that is too short to have one is its own anchor; an empty text has none.
    """
    data = text.encode()
    codes = np.frombuffer(data.ljust(SHORT, b"\0"), dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    inner = run_hashes(codes, SHORT)
    order = mixed(inner)
    places = LONG - SHORT + 1
    if not data or len(order) < places:
        whole = mixed(np.asarray([np.bitwise_xor.reduce(order * np.arange(1, len(order) + 1, dtype=np.uint64)) + np.uint64(len(data))]))
        return np.zeros(min(1, len(data)), np.int64), whole[:len(data)]
    least, span = order, 1
    while 2 * span <= places:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if span < places:
        least = np.minimum(least[:span - places], least[places - span:])
    chosen = (order[:len(least)] == least) | (order[places - 1:] == least)
    chosen[[0, -1]] = True
    at = np.flatnonzero(chosen)
    hashes = (inner[at] * np.uint64(0xA0761D6478BD642F) + inner[at + SHORT]) * np.uint64(0xE7037ED1A0B428DB)
    return at, mixed(hashes + inner[at + places - 1])


def fingerprint_of(text: str) -> bytes:
    """All anchors of a text in the order of their positions."""
    at, hashes = anchors(text)
    found = np.empty(len(at), dtype=ANCHOR)
    found["step"], found["hash"] = np.diff(at, prepend=0), hashes >> np.uint64(32)
    return found.tobytes()


def fingerprint(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add the fingerprint of each text column under its new name; null counts as empty."""
    def digest(batches):
        for batch in small_batches(batches, next(iter(columns))):
            for text, name in columns.items():
                batch = batch.append_column(name, pa.array(map(fingerprint_of, texts_of(batch, text)), pa.binary()))
            yield batch.drop_columns(list(columns))

    kept = [field for field in texts.schema.fields if field.name not in columns]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"`{n}` binary" for n in columns.values()])
    return texts.mapInArrow(digest, schema)


def likeness(one: Column, other: Column) -> Column:
    """Share of their anchors that two fingerprinted texts have in common in the same order, from 0 to 1.

    Two empty texts are alike; an empty one is like no other.
    """
    @F.pandas_udf("double")
    def alike(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series([likeness_of(a, b) for a, b in zip(first, second)], dtype="float64")

    return alike(one, other)


def likeness_of(one: bytes, other: bytes) -> float:
    if one == other or not one or not other:
        return float(one == other)
    own, others = (np.frombuffer(value, dtype=ANCHOR)["hash"].astype(np.uint32) for value in (one, other))
    return 2 * in_same_order(own, others) / (len(own) + len(others))


def in_same_order(own: np.ndarray, others: np.ndarray) -> int:
    """Length of the longest common subsequence.

    Common ends are counted at once and values of one side only are left out.  The rest is
    solved a row at a time, with a row of the table as the bits of one number.
    """
    ends = 0
    for _ in range(2):  # from the front, then from the back
        size = min(len(own), len(others))
        differing = np.flatnonzero(own[:size] != others[:size])
        same = int(differing[0]) if len(differing) else size
        own, others, ends = own[same:][::-1], others[same:][::-1], ends + same
    own, others = own[np.isin(own, others)], others[np.isin(others, own)]
    places: dict[int, list[int]] = {}
    for place, value in enumerate(own.tolist()):
        places.setdefault(value, []).append(place)
    masks = {value: sum(1 << place for place in found) for value, found in places.items() if len(found) > FEW}
    full = (1 << len(own)) - 1
    row = full
    for value in others.tolist():
        mask = masks.get(value) or sum(1 << place for place in places[value])
        met = row & mask
        row = ((row + met) | (row - met)) & full
    return ends + len(own) - row.bit_count()
