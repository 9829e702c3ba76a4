"""Removal of repeating passages against looking at every passage."""

import random
from collections import Counter

import pytest

from tipoff.llm.repeats import drop_repeats, maximal_repeats, remove_repeats, repeated_spans


def by_every_passage(rows, least):
    """Bytes removed, runs and rest of each document, from a count of all passages."""
    data = [(text or "").encode() for _, text in rows]
    seen = Counter(d[i:i + least] for d in data for i in range(len(d) - least + 1))
    for (doc_id, _), d in zip(rows, data):
        gone = [False] * len(d)
        for i in range(len(d) - least + 1):
            if seen[d[i:i + least]] > 1:
                gone[i:i + least] = [True] * least
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield doc_id, len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)


def made_up_rows(seed, count=60):
    """Made-up texts with copied, shifted and overlapping passages, runs of one letter and copies."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdé ") for _ in range(draw.randint(1, 9)))
    shared = [" ".join(word() for _ in range(draw.randint(10, 90))) for _ in range(6)]
    rows = []
    for k in range(count):
        parts = [" ".join(word() for _ in range(draw.randint(0, 60)))]
        for _ in range(draw.randint(0, 3)):
            passage = draw.choice(shared)
            first = draw.randrange(len(passage) // 2)
            parts += [passage[first:first + draw.randint(20, 500)], word()]
        rows.append((k, "".join(parts)))
    return rows + [(900, "a" * 450), (901, "xyz" * 90), (902, None), (903, ""), (904, rows[0][1]), (904, rows[0][1]), (None, rows[3][1])]


@pytest.mark.parametrize("seed,crowded", [(1, 20_000), (2, 1)])
def test_equals_every_passage(spark, seed, crowded, monkeypatch):
    monkeypatch.setattr("tipoff.llm.repeats.repeated_spans", lambda d, least: repeated_spans(d, least, crowded))
    rows = made_up_rows(seed)
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), least=200).collect()
    assert Counter((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found) == Counter(by_every_passage(rows, 200))


def test_maximal_repeats_have_all_occurrences():
    found = {(length, tuple(sorted(places))) for length, places in maximal_repeats([b"xabcdey", b"zabcdeq", b"wabcdr"], 3)}
    assert found == {(5, ((0, 1), (1, 1))), (4, ((0, 1), (1, 1), (2, 1)))}


def test_other_columns_stay_and_cut_letters_go(spark):
    passage = "é" * 150  # its last repetition ends after the first byte of the ä
    rows = [(1, "ü" + passage + "ä", "p"), (2, passage, "q"), (3, None, None)]
    kept = drop_repeats(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert {tuple(r) for r in kept} == {(1, "ü", "p"), (2, "", "q"), (3, None, None)}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
