"""The similarity join against comparing all pairs."""

import random

import numpy as np
import pytest

from tipoff.llm.similar import Shingler, connected, document_classes, keep_one_of_each, similar_documents


def all_pairs(rows):
    """Partners and smallest connected id of each document, from every pair."""
    shingle = Shingler()
    sets = [set(shingle(text or "").tolist()) for _, text in rows]
    linked = [[i != j and ((a or "") == (b or "") or bool(s and t and len(s & t) >= 0.8 * len(s | t)))
               for j, ((_, b), t) in enumerate(zip(rows, sets))] for i, ((_, a), s) in enumerate(zip(rows, sets))]
    smallest = [i for i, _ in rows]
    for _ in rows:
        smallest = [min([smallest[i]] + [smallest[j] for j in range(len(rows)) if linked[i][j]]) for i in range(len(rows))]
    return {(rows[i][0], smallest[i], sum(linked[i])) for i in range(len(rows))}


def near_copies(count, words, edits, seed):
    """Made-up texts that differ from one original in a few words."""
    draw = random.Random(seed)
    original = [f"w{draw.randrange(10_000)}" for _ in range(words)]
    for _ in range(count):
        text = list(original)
        for _ in range(edits):
            text[draw.randrange(words)] = f"x{draw.randrange(10_000)}"
        yield " ".join(text)


@pytest.mark.parametrize("bucket,block", [(64, 400), (4, 5)])
def test_links_equal_all_pairs(spark, bucket, block):
    texts = [*near_copies(40, 300, 4, 1), *near_copies(3, 90, 1, 2), *near_copies(12, 400, 1, 3)]
    texts += ["", None, "!!", "!!", "two words", "Two words.", "one two three four five six", *texts[:3]]
    rows = list(enumerate(texts))
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), recall=0.9999, bucket=bucket, block=block)
    assert {(r.doc_id, r.class_id, r.links) for r in found.collect()} == all_pairs(rows)


def test_recall_on_documents(spark, sf_tiny):
    documents = spark.read.parquet(f"{sf_tiny}/documents.parquet").select("doc_id", "text")
    expected = all_pairs([(r.doc_id, r.text) for r in documents.collect()])
    found = {(r.doc_id, r.class_id, r.links) for r in document_classes(spark, sf_tiny).collect()}
    assert len(found & expected) >= 0.99 * len(expected)


def test_one_of_each_class_stays(spark):
    rows = [(4, "a b c d e f", "x"), (2, "A b c d e f!", "y"), (2, "A b c d e f!", "y"), (None, "other words", "z"), (9, None, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, links string"))
    assert {tuple(r) for r in kept.collect()} == {rows[1], rows[3], rows[4]} and kept.count() == 3


def test_unlike_texts_stay_whatever_their_ids(spark):
    rows = [(None, "one text without an id"), (None, "quite another one with none"), (3, "first of two under an id"), (3, "and here the second text")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame(rows, kept.schema).collect()))


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_random_graph(spark):
    draw = np.random.default_rng(4)
    edges = draw.integers(0, 300, (220, 2)).tolist() + [[k, k + 1] for k in range(1000, 1040)]
    smallest = {n: n for edge in edges for n in edge}
    for _ in range(400):
        for a, b in edges:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = {r.node: r.component for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: s for n, s in smallest.items() if n in found}
    assert all(a == b or (a in found and b in found) for a, b in edges)
