"""Toxicity of documents by sparse logistic regression over hashed word sequences.

The features of a text are its words, their stems (so that an inflected word is known by its
beginning), its pairs of neighbouring words and its pairs with one word skipped between them,
all hashed into a fixed number of slots.  The weights are
learned with FTRL-proximal: every slot has a learning rate of its own, and an L1 penalty
keeps the weights of uninformative slots at exactly 0, so the model that the tasks receive
is small whatever it was trained on.
"""

from __future__ import annotations

import re
import struct
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.texts import read_table, small_batches, texts_of

#: Labelled documents of each class that training draws at most.
SAMPLE_DOCUMENTS = 2000
#: Slots that features are hashed into, as a power of two.
SLOT_BITS = 20
PASSES = 5
#: Numbers of letters after which a longer word is cut to make its stems.
STEMS = (4, 6)
#: A document counts as toxic from this score on.
TOXIC_FROM = 0.7
WORD = re.compile(r"[^\W\d_]+")


class WordNumbers(dict):
    """32-bit numbers of each word met so far, its own and then its stems', as bytes.

    A word that is no longer than a stem has its own number in that place.  Forgets all words
    when there are too many.
    """

    def __missing__(self, word: str) -> bytes:
        if len(self) >= 100_000:
            self.clear()
        forms = [word, *(word[:size] + "-" if len(word) > size else word for size in STEMS)]
        self[word] = numbers = struct.pack(f"<{len(forms)}I", *(zlib.crc32(form.encode()) for form in forms))
        return numbers


def slots_of(text: str, numbers: WordNumbers) -> np.ndarray:
    """The distinct slots of a text's words, stems, word pairs and skip pairs, ascending."""
    forms = np.frombuffer(b"".join(map(numbers.__getitem__, WORD.findall(text.lower()))), dtype="<u4")
    words = forms[::1 + len(STEMS)]
    spread, turn = np.uint32(0x9E3779B1), np.uint32(0x85EBCA77)
    mixed = [forms * spread]
    for kind, gap in enumerate((1, 2), start=1):
        pairs = words[:-gap] * turn + words[gap:]
        mixed.append((pairs ^ (pairs >> np.uint32(15)) ^ np.uint32(kind)) * spread)
    return np.unique(np.concatenate(mixed) >> np.uint32(32 - SLOT_BITS))


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    """Slots with a weight other than 0, their weights, and the offset."""

    slots: np.ndarray
    weights: np.ndarray
    offset: float

    def dense(self) -> np.ndarray:
        weights = np.zeros(1 << SLOT_BITS, dtype=np.float32)
        weights[self.slots] = self.weights
        return weights


def fit(examples: list[np.ndarray], toxic: np.ndarray, passes: int = PASSES, rate: float = 1.0,
        steadiness: float = 1.0, sparsity: float = 8.0, decay: float = 0.1, seed: int = 3) -> ToxicityModel:
    """FTRL-proximal over the slots of each example, one example at a time in a shuffled order.

    Examples of the rarer class are shown as many times more often as they are fewer.
    ``sparsity`` is the L1 and ``decay`` the L2 penalty; the offset, kept in a slot of its
    own after all others, is not penalised by L1.
    """
    bias = 1 << SLOT_BITS
    pulls, squares = np.zeros(bias + 1), np.zeros(bias + 1)
    penalty = np.full(bias + 1, sparsity)
    penalty[bias] = 0

    def weights(at):
        pull = pulls[at]
        over = np.abs(pull) - penalty[at]
        return np.where(over > 0, -np.sign(pull) * over / ((steadiness + np.sqrt(squares[at])) / rate + decay), 0.0)

    counts = np.bincount(toxic, minlength=2)
    shown = np.repeat(np.arange(len(examples)), np.maximum(1, np.round(counts.max() / np.maximum(counts, 1))).astype(int)[toxic])
    draw = np.random.default_rng(seed)
    for _ in range(passes):
        for row in draw.permutation(shown):
            at = np.append(examples[row], bias)
            now = weights(at)
            error = sigmoid(now.sum()) - toxic[row]
            grown = squares[at] + error * error
            pulls[at] += error - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * now
            squares[at] = grown
    final = weights(np.arange(bias + 1))
    kept = np.flatnonzero(final[:bias])
    return ToxicityModel(kept.astype(np.uint32), final[kept].astype(np.float32), float(final[bias]))


def train(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ToxicityModel | None:
    """Learn from ``text`` of documents and ``toxic`` of labels; None unless both classes occur.

    At most ``sample_documents`` labelled ids of each class are drawn by a hash of the id, and
    only the slots of their texts reach the driver.  An id with several labels counts as toxic
    if any of them says so; of documents that share an id one is used.  Null ids, labels and
    texts are left out.
    """
    marked = (labels.filter("doc_id is not null and toxic is not null")
              .groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max("toxic").cast("int").alias("is_toxic")))
    drawn = None
    for kind in (0, 1):
        some = marked.filter(F.col("is_toxic") == kind).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(sample_documents)
        drawn = some if drawn is None else drawn.unionByName(some)
    sample = (documents.select("doc_id", "text").filter("text is not null")
              .join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled_id")).dropDuplicates(["labelled_id"]))

    def describe(batches):
        numbers = WordNumbers()
        for batch in small_batches(batches):
            slots = [slots_of(text, numbers).astype("<u4").tobytes() for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("is_toxic"), pa.array(slots, pa.binary())], ["toxic", "slots"])

    table = (sample.select("is_toxic", "text").mapInArrow(describe, "toxic int, slots binary").toArrow()
             .sort_by([("slots", "ascending"), ("toxic", "ascending")]))
    toxic = np.asarray(table.column("toxic").to_pylist())
    if len(np.unique(toxic)) < 2:
        return None
    return fit([np.frombuffer(slots, dtype="<u4") for slots in table.column("slots").to_pylist()], toxic)


def score(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``TOXIC_FROM`` on).

    A null text counts as empty; a text without words gets the score of the offset alone.
    Without a model every score is 0.  Repeated rows are scored one by one.
    """
    def judge(batches):
        weights, numbers = model.dense() if model else None, WordNumbers()
        for batch in small_batches(batches):
            sums = [weights[slots_of(text, numbers)].sum(dtype=np.float64) if model else 0.0 for text in texts_of(batch)]
            found = sigmoid(np.asarray(sums) + model.offset) if model else np.zeros(len(sums))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64()),
                                              pa.array((found >= TOXIC_FROM).astype(np.int32))], ["doc_id", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        judge, "doc_id long, score double, predicted int")


def is_held_out(doc_id: Column) -> Column:
    """The third of the documents whose labels training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from the labels outside the held-out third, then score all documents."""
    documents = read_table(spark, folder, "documents")
    model = train(documents, read_table(spark, folder, "labels").filter(~is_held_out(F.col("doc_id"))))
    return score(documents, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
