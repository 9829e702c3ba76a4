"""Toxicity scores on made-up words and on held-out documents."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tipoff.llm import toxicity

PLAIN = "the river runs past old stone houses and quiet gardens where people walk in spring".split()
#: Made-up words that stand for insults; the second one appears with changing endings.
RUDE = ["zorf", "blentak"]


def made_up(rows, seed=0):
    """Texts of plain words; every fourth one also has a rude word."""
    draw, out = np.random.default_rng(seed), []
    for number in range(rows):
        words = draw.choice(PLAIN, 30).tolist()
        toxic = number % 4 == 0
        if toxic:
            words[7], words[20] = RUDE[0], RUDE[1] + "aeiou"[number // 4 % 5] * 2
        out.append((number, " ".join(words), int(toxic)))
    return out


@pytest.fixture(scope="module")
def model(spark):
    rows = spark.createDataFrame(made_up(400), "doc_id long, text string, toxic int")
    return toxicity.train(rows, rows)


def test_learns_words_and_beginnings(spark, model):
    tries = [(1, "people walk past zorf houses"), (2, "old blentakxyz and blentakqq gardens of stone, zorf"),
             (3, "people walk past stone houses"), (4, None), (5, ""), (6, "123 ..."), (6, "123 ..."), (None, "zorf " * 200_000)]
    found = toxicity.score(spark.createDataFrame(tries, "doc_id long, text string"), model).collect()
    assert len(found) == len(tries)
    by_id = {row.doc_id: row for row in found}
    assert by_id[2].score > by_id[1].score > 0.5 > by_id[3].score
    assert by_id[2].predicted == 1 and by_id[3].predicted == 0
    assert by_id[4].score == by_id[5].score == by_id[6].score < 0.7
    assert by_id[None].score > by_id[3].score


def test_weights_are_sparse(model):
    assert 0 < len(model.slots) < 200


def test_no_labels_no_model(spark):
    rows = spark.createDataFrame([(1, "a b", None), (2, "c d", 0)], "doc_id long, text string, toxic int")
    assert toxicity.train(rows, rows) is None
    assert [row.score for row in toxicity.score(rows, None).collect()] == [0.0, 0.0]
    assert toxicity.score(rows.limit(0), None).count() == 0


def test_features_of_a_short_text():
    numbers = toxicity.WordNumbers()
    near, apart = toxicity.slots_of("left right", numbers), toxicity.slots_of("left mid right", numbers)
    # Two words, the stem "righ" and one pair; then also "mid", two pairs and the skip pair in place of the pair.
    assert len(near) == 4 and len(apart) == 7
    assert len(set(near) - set(apart)) == 1
    assert toxicity.slots_of("", numbers).size == 0


def test_held_out_documents(spark, data_root):
    """On documents whose labels were not learned, most toxic ones are found and clean ones stay."""
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("toxic is not null")
    found = (toxicity.document_toxicity(spark, folder).join(labels, "doc_id").filter("held_out").groupBy("toxic")
             .agg(F.avg("predicted").alias("share")).collect())
    share = {row.toxic: row.share for row in found}
    assert share[1] > 0.75
    assert share[0] < 0.01
