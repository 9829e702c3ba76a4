"""Quality classifier trained from two views that teach each other.

One classifier sees a document's text (its words and the make-up of its characters),
the other only its page data (source, language, length).  Both start from labelled
documents.  In every round each one labels the unlabelled documents it is sure of for
the other.  At the end both are calibrated on labelled documents that neither has
seen, and combined into one probability that scores every document.
"""

from __future__ import annotations

import math
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.texts import read_table, small_batches, texts_of

#: About how many labelled and unlabelled documents training draws at most.
LABELLED = 8000
UNLABELLED = 2000
ROUNDS = 3
#: A label passes to the other view if it is right with at least this probability.
CONFIDENT = 0.98
#: A word counts if so many training documents have it.
WORD_DOCUMENTS = 4
WORD = re.compile(r"[^\W\d_]+")
SIGNS = np.frombuffer(b"#$%&*|!?.,;:=<>{}[]()/\\_@+~^\"'-", dtype=np.uint8)


def make_up(text: str, words: list[str], distinct: int) -> list[float]:
    """Shares of kinds of characters, repetition of words, and length."""
    counts = np.bincount(np.frombuffer(text.encode(), dtype=np.uint8), minlength=256)
    size = max(1, int(counts.sum()))
    signs = counts[SIGNS] / size
    return [counts[65:91].sum() / size, counts[48:58].sum() / size, counts[:33].sum() / size, *signs, signs.sum(),
            distinct / max(1, len(words)), distinct / max(1.0, len(words) ** 0.7), math.log1p(len(words)),
            math.log1p(size / max(1, len(words)))]


def page_traits(row: dict) -> list[str]:
    length = int(math.log2(max(1, row["n_chars"] or 1)))
    return [f"source {row['source']}", f"lang {row['lang']}", f"length {length}"]


def number_of(word: str) -> int:
    return zlib.crc32(word.encode())


@dataclass
class Examples:
    """Sparse 0/1 features (pairs of row and feature number) beside dense ones."""

    rows: np.ndarray
    features: np.ndarray
    dense: np.ndarray

    @classmethod
    def of(cls, features: list[np.ndarray], dense: np.ndarray) -> Examples:
        return cls(np.repeat(np.arange(len(features)), [len(f) for f in features]), np.concatenate(features), dense)

    def take(self, chosen: np.ndarray) -> Examples:
        """The given rows, each once."""
        place = np.full(len(self.dense), -1)
        place[chosen] = np.arange(len(chosen))
        kept = place[self.rows] >= 0
        return Examples(place[self.rows[kept]], self.features[kept], self.dense[chosen])


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class LinearView:
    """Logistic regression over one view; features weigh in by how unlike their classes are."""

    weights: dict[int, float]
    dense: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    offset: float

    @classmethod
    def fit(cls, examples: Examples, good: np.ndarray, steps: int = 150, rate: float = 0.1, decay: float = 1e-4) -> LinearView:
        names, columns, counts = np.unique(examples.features, return_inverse=True, return_counts=True)
        often = counts >= WORD_DOCUMENTS
        place = np.cumsum(often) - 1
        kept = often[columns]
        names, rows, columns = names[often], examples.rows[kept], place[columns[kept]]
        in_good = np.bincount(columns, weights=good[rows], minlength=len(names))
        in_bad = np.bincount(columns, minlength=len(names)) - in_good
        bad = len(good) - good.sum()
        ratio = np.log((in_good + 0.5) / (good.sum() + 1)) - np.log((in_bad + 0.5) / (bad + 1))
        noise = np.sqrt(1 / (in_good + 0.5) + 1 / (in_bad + 0.5))
        ratio = np.sign(ratio) * np.maximum(np.abs(ratio) - 1.5 * noise, 0)
        centre, spread = examples.dense.mean(axis=0), examples.dense.std(axis=0) + 1e-6
        dense = np.clip((examples.dense - centre) / spread, -5, 5)
        values = [np.ones(len(names)), np.zeros(dense.shape[1]), np.zeros(1)]
        first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        used = ratio[columns] != 0
        rows, columns = rows[used], columns[used]
        for step in range(1, steps + 1):
            margin = np.bincount(rows, weights=(values[0] * ratio)[columns], minlength=len(good)) + dense @ values[1] + values[2]
            error = (sigmoid(margin) - good) / len(good)
            slopes = [np.bincount(columns, weights=error[rows], minlength=len(names)) * ratio + decay * (values[0] - 1) / max(1, len(names)),
                      dense.T @ error + decay * values[1], error.sum(keepdims=True)]
            for value, slope, one, two in zip(values, slopes, first, second):
                one += 0.1 * (slope - one)
                two += 0.01 * (slope * slope - two)
                value -= rate * (one / (1 - 0.9 ** step)) / (np.sqrt(two / (1 - 0.99 ** step)) + 1e-9)
        weights = values[0] * ratio
        return cls({int(n): float(w) for n, w in zip(names, weights) if w}, values[1], centre, spread, float(values[2][0]))

    def margins(self, sums: np.ndarray, dense: np.ndarray) -> np.ndarray:
        """Log-odds of being good, from the summed weights of sparse features and the dense ones."""
        return sums + np.clip((dense - self.centre) / self.spread, -5, 5) @ self.dense + self.offset

    def of(self, examples: Examples) -> np.ndarray:
        each = np.asarray([self.weights.get(f, 0.0) for f in examples.features.tolist()])
        return self.margins(np.bincount(examples.rows, weights=each, minlength=len(examples.dense)), examples.dense)


def calibrate(margins: np.ndarray, good: np.ndarray, steps: int = 60) -> np.ndarray:
    """Factors (offset last) that turn columns of margins into log-odds, by Newton's method with a mild pull to 0."""
    inputs = np.column_stack([margins, np.ones(len(good))])
    pull = np.diag([0.1] * (inputs.shape[1] - 1) + [1e-3])
    factors = np.zeros(inputs.shape[1])
    for _ in range(steps):
        chance = sigmoid(inputs @ factors)
        slope = inputs.T @ (chance - good) + pull @ factors
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + pull
        factors -= np.clip(np.linalg.solve(curve, slope), -1, 1)
    return factors


@dataclass
class QualityModel:
    content: LinearView
    page: LinearView
    factors: np.ndarray

    def probability(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        return sigmoid(np.column_stack([np.clip(content, -15, 15), np.clip(page, -15, 15), np.ones(len(page))]) @ self.factors)


def co_train(content: Examples, page: Examples, good: np.ndarray, rounds: int = ROUNDS) -> QualityModel:
    """Train both views; ``good`` is 1, 0, or -1 where there is no label."""
    known = np.flatnonzero(good >= 0)
    fold = np.arange(len(known)) % 4
    unseen, pool = known[fold == 0], np.flatnonzero(good < 0)
    views, taught = (content, page), [(known[fold != 0], good[known[fold != 0]])] * 2
    for number in range(rounds + 1):
        models = [LinearView.fit(view.take(rows), labels) for view, (rows, labels) in zip(views, taught)]
        margins = [np.clip(model.of(view), -15, 15) for model, view in zip(models, views)]
        if number == rounds or not len(pool):
            break
        lessons = []
        for margin in margins:
            chance = sigmoid(np.column_stack([margin, np.ones(len(margin))]) @ calibrate(margin[unseen, None], good[unseen]))
            sure = pool[np.maximum(chance[pool], 1 - chance[pool]) >= CONFIDENT]
            lessons.append((sure, (chance[sure] > 0.5).astype(int)))
        taught = [(np.concatenate([known[fold != 0], rows]), np.concatenate([good[known[fold != 0]], labels]))
                  for rows, labels in reversed(lessons)]
    return QualityModel(*models, calibrate(np.column_stack(margins)[unseen], good[unseen]))


def train(documents: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Train on samples of labelled and unlabelled documents; None without labels of both kinds.

    A document is good if its ``quality`` is 1 and it is not ``toxic``.  The samples are drawn
    by hashes and hold about ``LABELLED`` and ``UNLABELLED`` documents, whatever the tables hold.
    """
    marked = labels.filter("doc_id is not null and quality is not null").select(
        F.col("doc_id").alias("labelled_id"), ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int").alias("good"))
    drawn = marked.filter(F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 30)) < (1 << 30) * min(1.0, LABELLED / max(1, marked.count())))
    share = min(1.0, UNLABELLED / max(1, documents.count()))
    rows = documents.select("doc_id", "text", "source", "lang", "n_chars")
    sample = (rows.join(F.broadcast(drawn), rows.doc_id == drawn.labelled_id, "left")
              .filter(F.col("good").isNotNull() | (F.pmod(F.xxhash64("text", "doc_id"), F.lit(1 << 30)) < (1 << 30) * share))
              .drop("doc_id", "labelled_id"))

    def describe(batches):
        for batch in small_batches(batches):
            out = []
            for row in batch.to_pylist():
                words = WORD.findall((row["text"] or "").lower())
                distinct = set(words)
                out.append({"good": -1 if row["good"] is None else row["good"], "traits": page_traits(row),
                            "stats": make_up(row["text"] or "", words, len(distinct)),
                            "words": np.sort(np.asarray([number_of(w) for w in distinct], dtype="<u4")).tobytes()})
            yield pa.RecordBatch.from_pylist(out, pa.schema([("good", pa.int32()), ("traits", pa.list_(pa.string())),
                                                             ("stats", pa.list_(pa.float64())), ("words", pa.binary())]))

    table = sample.mapInArrow(describe, "good int, traits array<string>, stats array<double>, words binary").toArrow()
    table = table.sort_by([("words", "ascending"), ("good", "ascending")])
    good = np.asarray(table.column("good").to_pylist())
    if not {0, 1} <= set(good.tolist()) or (good >= 0).sum() < 8:
        return None
    order = np.random.default_rng(5).permutation(len(good))
    words, traits, stats = (table.column(name).to_pylist() for name in ("words", "traits", "stats"))
    content = Examples.of([np.frombuffer(words[i], dtype="<u4").astype(np.int64) for i in order], np.asarray(stats)[order])
    page = Examples.of([np.asarray([number_of(t) for t in traits[i]]) for i in order], np.zeros((len(order), 1)))
    return co_train(content, page, good[order])


class Remembered(dict):
    """Weight of each word met so far."""

    def __init__(self, weights: dict[int, float]):
        self._weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > 200_000:
            self.clear()
        self[word] = weight = self._weights.get(number_of(word), 0.0)
        return weight


def chances(batch: pa.RecordBatch, model: QualityModel | None, known: Remembered) -> np.ndarray:
    """Probability of being good for each document of a batch; 0 without any letter, 1 without a model."""
    sums, stats, pages, empty = [], [], [], []
    columns = [batch.column(name).to_pylist() for name in ("source", "lang", "n_chars")]
    for text, source, lang, n_chars in zip(texts_of(batch), *columns):
        words = WORD.findall(text.lower())
        distinct = set(words)
        empty.append(not words)
        sums.append(sum(map(known.__getitem__, distinct)))
        stats.append(make_up(text, words, len(distinct)))
        traits = page_traits({"source": source, "lang": lang, "n_chars": n_chars})
        pages.append(sum(model.page.weights.get(number_of(t), 0.0) for t in traits) if model else 0.0)
    found = np.ones(len(sums)) if model is None else model.probability(
        model.content.margins(np.asarray(sums), np.asarray(stats)),
        model.page.margins(np.asarray(pages), np.zeros((len(pages), 1))))
    return np.where(empty, 0.0, found)


def score(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """Score every whole document: ``doc_id``, ``quality`` (0 to 1) and ``accepted`` (from 0.5 on).

    A document without any letter, a null text included, has quality 0.  Without a model all
    others have quality 1.  Null page data count as a value of their own.
    """
    def judge(batches):
        known = Remembered(model.content.weights if model else {})
        for batch in small_batches(batches):
            found = chances(batch, model, known)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found), pa.array(found >= 0.5)],
                                             ["doc_id", "quality", "accepted"])

    rows = documents.select(F.col("doc_id").cast("long"), "text", "source", "lang", "n_chars")
    return rows.mapInArrow(judge, "doc_id long, quality double, accepted boolean")


def keep_accepted(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """The documents that ``score`` accepts, with all their columns."""
    def keep(batches):
        known = Remembered(model.content.weights if model else {})
        for batch in small_batches(batches):
            yield batch.filter(pa.array(chances(batch, model, known) >= 0.5))

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the labelled documents and score all of them."""
    documents = read_table(spark, folder, "documents")
    return score(documents, train(documents, read_table(spark, folder, "labels")))
