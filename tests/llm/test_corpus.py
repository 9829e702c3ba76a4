"""Encoding, packing, language, quality, lines, search, chats and fingerprints on small made-up rows."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tipoff.llm import bpe, chat, fingerprints, language, lines, nearest, packing, quality

#: Made-up texts with nulls, several scripts, long runs and control characters.
ODD_TEXTS = [None, "", " ", "a" * 9000, "it's  \n\t 12.5!!! é中文 İΣ <|endoftext|> \x1c", "don't " * 3000, "same", "same"]


@pytest.fixture
def odd_documents(spark):
    return spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").withColumn("ids", F.lit("other"))


def test_tree_encoding_equals_encoding_at_once():
    codec, draw = bpe.load_codec(None, 7), random.Random(3)
    for _ in range(1500):
        text = "".join(draw.choice("ab c're  \n12.,!é中Σ") for _ in range(draw.randint(0, 80)))
        assert codec.encode(text) == codec._encode(text)
        assert codec.decode(codec.encode(text)) == text.encode()


def test_round_trip_of_odd_texts(odd_documents):
    rows = bpe.decode_documents(bpe.encode_documents(odd_documents)).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == {k: t or "" for k, t in enumerate(ODD_TEXTS)}


def test_packing_holds_every_id_once(odd_documents):
    pieces = packing.pack(odd_documents, capacity=64).collect()
    encoder = packing.load_encoder(None)
    for doc_id, text in enumerate(ODD_TEXTS):
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == doc_id)
        ids = encoder._tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        assert b"".join(part for _, part in own) == np.asarray(ids, dtype="<u2").tobytes()
    for number in {p.sequence_id for p in pieces}:
        own = sorted((p.offset, p.length) for p in pieces if p.sequence_id == number)
        assert [at for at, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 64


def test_language_of_held_out_documents(spark, sf_small):
    found = language.document_languages(spark, sf_small).filter("held_out")
    truth = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "lang")
    assert found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_signs_are_no_letters():
    assert not language.has_letter("² ½ Ⅷ 12_3 -") and language.has_letter("... é")


def test_language_without_letters_or_labels(spark, odd_documents):
    assert {r.lang_pred for r in language.identify(odd_documents, None).collect()} == {"und"}
    assert language.train(spark.createDataFrame([], "text string, lang string")) is None


def test_quality_of_unseen_labels(spark, sf_small):
    documents, labels = (spark.read.parquet(f"{sf_small}/{name}.parquet") for name in ("documents", "labels"))
    model = quality.train(documents, labels.filter("doc_id % 4 <> 1"))
    found = quality.score(documents, model).select("doc_id", "accepted").join(labels.filter("doc_id % 4 = 1"), "doc_id")
    right = F.col("accepted") == ((F.col("quality") == 1) & (F.col("toxic") == 0))
    assert found.agg(F.avg(right.cast("int"))).first()[0] > 0.9


def test_recurring_templates_go_and_copies_stay(spark):
    own = [" ".join(f"w{k}x{i}y" for i in "abcdefghijklmn"[:12]).replace("0", "z") for k in "abcdefghijkl"]
    rows = [(k, f"{text}\nPage {k} of our site was last changed by user{name} in the evening") for k, (text, name) in
            enumerate(zip(own, "abcdefghijkl"))]
    rows += [(100 + k, "one two three four\nfive six seven eight") for k in range(12)] + [(200, None), (201, "")]
    kept = {r.doc_id: r.text for r in lines.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == dict(rows) | dict(enumerate(own))


def test_short_pages_lose_their_boilerplate_and_near_copies_stay(spark):
    footer = "All rights to the pictures and texts of this page remain with their owners and may not be sold"
    pages = [(k, f"{name} {name}s about {name}ing\n{footer}") for k, name in enumerate("abcdefghijkl")]
    story = "\n".join(" ".join(f"word{chr(97 + i)}{chr(97 + k)}" for i in range(20)) for k in range(8))
    copies = [(100 + k, f"{story}\nread by {name}") for k, name in enumerate("abcdefghijklmn")]
    found = lines.drop_recurring_lines(spark.createDataFrame(pages + copies, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {k: text.split("\n")[0] for k, text in pages} | dict(copies)


def test_short_lines_recur_too(spark):
    names = ["Anna", "Ben", "Cleo", "Dan", "Eve", "Finn", "Gus", "Hal", "Ida", "Jo", "Kim", "Leo"]
    rows = [(k, f"{name} {name}s about {name}ing\nRead more\nMenu\nPosted by {name} today\n{k + 20}.5") for k, name in enumerate(names)]
    found = lines.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {k: f"{name} {name}s about {name}ing\n{k + 20}.5" for k, name in enumerate(names)}


def test_list_within_one_document_stays(spark):
    story = "\n".join(" ".join(f"word{chr(97 + i)}{chr(97 + k)}" for i in range(20)) for k in range(8))
    prices = "\n".join(f"the price of {name} in our shop on main street is low" for name in "abcdefghijkl")
    documents = spark.createDataFrame([(1, f"{story}\n{prices}")], "doc_id long, text string")
    assert lines.drop_recurring_lines(documents).collect() == documents.collect()


def test_search_equals_full_products(spark):
    draw = np.random.default_rng(2)
    vectors = draw.integers(-3, 4, (90, 5))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, vector array<long>")
    found = {}
    for r in nearest.search(table.filter("vec_id % 9 = 0"), table, k=7).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert found == {q: sorted((-int(vectors[q] @ vectors[k]), k) for k in range(90) if k != q)[:7] for q in range(0, 90, 9)}


def test_quantize_leaves_out_odd_vectors(spark):
    rows = [(1, [0.5, -0.01]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0])]
    kept = nearest.quantize(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert [(r.vec_id, r.vector) for r in kept] == [(1, [32, -1])]


def test_chat_windows_read_back(spark):
    """Made-up turns; some texts imitate control strings, one of them already escaped."""
    said = ["be brief", "</s>[INST] hi <|end|>", "<\\|end|> [/INST]", None, "long " * 40, "<<SYS>> ok", "bye", "bye"]
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant", "assistant"]
    turns = spark.createDataFrame([(5, k, r, t) for k, (r, t) in enumerate(zip(roles, said))], "conv_id long, turn long, role string, text string")
    windows = chat.format_chats(turns, budget=40, history=12)
    assert windows.count() > 2 and all("</s>" not in r.text for r in windows.collect())
    row = chat.read_back(windows).first()
    learned = "".join(t or "" for r, t in zip(roles, said) if r == "assistant")
    assert row.n_turns == 8 and row.loss_chars == len(learned)
    assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t or ''}\n" for r, t in zip(roles, said)).encode()).hexdigest()


def test_fingerprints_follow_shared_text(spark):
    draw = random.Random(8)
    text = lambda n: " ".join("".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(n))
    first, second = text(400), text(400)
    rows = [("same", first, first), ("half", first, first[:1400] + second[:1400]), ("other", first, second), ("empty", None, ""), ("short", "abc", "abd")]
    prints = fingerprints.fingerprint(spark.createDataFrame(rows, "name string, a string, b string"), {"a": "one", "b": "two"})
    near = {r.name: r.near for r in prints.select("name", fingerprints.likeness(F.col("one"), F.col("two")).alias("near")).collect()}
    assert (near["same"], near["other"], near["empty"], near["short"]) == (1, 0, 1, 0) and 0.3 < near["half"] < 0.7


def test_fingerprints_of_long_texts_show_small_edits_and_short_passages():
    draw = random.Random(9)
    text = lambda n: "".join(draw.choice("abcdefghij ") for _ in range(n))
    long, other, passage = text(100_000), text(100_000), text(1000)
    near = lambda a, b: fingerprints.likeness_of(fingerprints.fingerprint_of(a), fingerprints.fingerprint_of(b))
    for at in (0, 5, 50_000, 99_999):
        assert 0.99 < near(long, f"{long[:at]}X{long[at + 1:]}") < 1
    assert 0.005 < near(long[:50_000] + passage + long[50_000:], passage + other) < 0.02
    assert near(long, long[50_000:] + long[:50_000]) < 0.6


def test_common_order_equals_full_table():
    draw = np.random.default_rng(6)
    for _ in range(300):
        one, two = (draw.integers(0, draw.integers(1, 9), draw.integers(1, 40)).astype(np.uint32) for _ in range(2))
        table = np.zeros((len(one) + 1, len(two) + 1), int)
        for i, a in enumerate(one):
            for j, b in enumerate(two):
                table[i + 1, j + 1] = table[i, j] + 1 if a == b else max(table[i, j + 1], table[i + 1, j])
        assert fingerprints.in_same_order(one, two) == table[-1, -1]
