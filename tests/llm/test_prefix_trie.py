"""The trie of conversations against one built by listing every opening, on made-up turns."""

import hashlib

import numpy as np
import pytest

from tipoff.llm import prefix_trie as trie


def listed(conversations):
    """Rows of the trie from all openings of ``{conv_id: [(role, text), ...]}``."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    name = {opening: min((i for i in ids if i is not None), default=None) for opening, ids in members.items()}
    rows = set()
    for opening, ids in members.items():
        below = [o for o in members if o[:len(opening)] == opening]
        leaves = [o for o in below if not any(len(p) == len(o) + 1 and p[:-1] == o for p in members)]
        ends = sorted((i for i in ids if len(conversations[i]) == len(opening)), key=lambda i: (i is not None, i))
        rows.add((name[opening], len(opening), name[opening[:-1]] if opening else None, len(ids),
                  sum(len(o) == len(opening) + 1 for o in below), len(leaves),
                  sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o),
                  hashlib.sha256(",".join("" if i is None else str(i) for i in ends).encode()).hexdigest()))
    return rows


def made_up(count, seed):
    draw = np.random.default_rng(seed)
    texts = ["hi", "well then", "é\U0001f600", ""]
    return {int(i): [(["user", "assistant"][t % 2], texts[draw.integers(len(texts))]) for t in range(draw.integers(0, 6))]
            for i in draw.permutation(count * 3)[:count]}


def found(spark, conversations, partitions):
    turns = [(i, turn, role, text, "x") for i, said in conversations.items() for turn, (role, text) in enumerate(said)]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, key string").repartition(partitions)
    every = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    result = [tuple(row) for row in trie.prefix_trie(rows, every).collect()]
    assert len(result) == len(set(result))
    return set(result)


@pytest.mark.parametrize("stretch", [1, 3, 20_000])
def test_against_all_openings(spark, monkeypatch, stretch):
    monkeypatch.setattr(trie, "STRETCH", stretch)
    for seed, count in ((1, 1), (2, 7), (3, 150)):
        conversations = made_up(count, seed)
        assert found(spark, conversations, 3) == listed(conversations), (seed, count)


def test_stretches_alone():
    """Without Spark: shares of stretches of any size add up to the same counts."""
    def key(turns):
        return b"".join(hashlib.md5(f"{len(role)}:{role}{text}".encode()).digest() for role, text in turns)

    conversations = made_up(80, 9)
    order = sorted((key(turns), i) for i, turns in conversations.items())
    sums = [np.cumsum([0, *(len(text) for _, text in conversations[i])]) for _, i in order]
    for size in (1, 2, 5, 80):
        total = 0
        for at in range(0, len(order), size):
            keys = [k for k, _ in order[at:at + size]]
            before = trie.shared_turns(order[at - 1][0], keys[0]) if at else -1
            after = trie.shared_turns(keys[-1], order[at + size][0]) if at + size < len(order) else -1
            for row in trie.Stretch([i for _, i in order[at:at + size]], keys, sums[at:at + size], before, after).rows():
                total += sum(node["n_convs"] for node in row.get("nodes") or ()) + (row.get("n_convs") or 0)
        assert total == sum(len(turns) + 1 for turns in conversations.values())


def test_nulls_repeats_and_long_texts(spark):
    # Made-up turns: one conversation without an id, one with nulls, a very long text, two rows with one turn number.
    rows = [(None, 0, "user", "a"), (5, None, None, None), (5, 1, "user", "a"), (6, 0, "user", "long " * 300_000),
            (7, 0, "user", "b"), (7, 0, "user", "a"), (8, 0, "user", "a"), (8, 0, "user", "b")]
    nodes = trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    root = next(node for node in nodes if node.depth == 0)
    assert (root.conv_id, root.parent_conv_id, root.n_convs) == (5, None, 5)
    assert [node.n_convs for node in nodes if node.depth == 2 and node.conv_id == 7] == [2]
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert trie.prefix_trie(empty).count() == 0
