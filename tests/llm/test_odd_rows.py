"""Clashing column names, repeated rows and scripts without blanks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tipoff.llm import bpe, chat, lines, nearest, repeats, similar


@pytest.mark.parametrize("operator", [lines.drop_recurring_lines, repeats.drop_repeats, similar.keep_one_of_each])
def test_columns_of_any_name_stay(spark, operator):
    names = ["text_id", "TEXT_KEY", "spans", "lines", "own_text", "chosen_id", "chosen_text", "component", "_text_id", "_own_id"]
    documents = spark.createDataFrame([(1, "one two three four five six"), (2, "another text of its own here"), (3, None)], "doc_id long, text string")
    documents = documents.withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    found = operator(documents)
    assert found.columns == documents.columns
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == sorted(map(tuple, documents.collect()), key=lambda r: r[0])


@pytest.mark.parametrize("block", [4096, 8])
def test_repeated_vectors_count_once(spark, monkeypatch, block):
    """Also with many small blocks, whose lists meet in the merge tree."""
    monkeypatch.setattr(nearest, "QUERY_BLOCK", block)
    monkeypatch.setattr(nearest, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(nearest, "FAN_IN", 3)
    vectors = np.random.default_rng(3).integers(-3, 4, (60, 4))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, vector array<long>")
    twice = table.unionByName(table.filter("vec_id % 3 = 0")).unionByName(table.filter("vec_id = 7").withColumn("vector", F.array(*[F.lit(9).cast("long")] * 4)))
    rows = nearest.search(twice.filter("vec_id % 6 = 0"), twice, k=5).collect()
    found = {(r.query_id, r["rank"]): (-r.score, r.vec_id) for r in rows}
    assert len(rows) == len(found)
    for query in range(0, 60, 6):
        best = sorted((-int(vectors[query] @ vectors[k]), k) for k in range(60) if k != query)[:5]
        assert [found[query, rank] for rank in range(1, 6)] == best


def test_vectors_of_unequal_length_are_an_error(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [1, 2, 3, 4])], "vec_id long, vector array<long>")
    with pytest.raises(Exception, match="unequal length"):
        nearest.search(table, table).collect()


def test_windows_keep_their_budget_in_any_script(spark):
    """Made-up turns in a script that writes no blanks."""
    turns = [(1, k, "assistant" if k % 2 else "user", "这是一个很长的句子" * 20) for k in range(12)]
    windows = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget=500, history=200).collect()
    codec = bpe.load_codec()
    assert len(windows) > 1
    for window in windows:
        found = chat.READ_TURN.findall(window.text)
        assert sum(len(codec.encode(role)) + len(codec.encode(text)) + 3 for role, text in found) <= 500
