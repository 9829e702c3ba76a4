"""Language identification with a small convolutional network over bytes.

Every byte has a learned embedding.  Filters of several widths run over it, each
keeps its highest response in a window of fixed length, and a softmax over these
maxima gives the window's language.  The network is trained in numpy on windows from
a bounded sample of labelled documents; all windows of every text are then scored in
batches, and a text takes the language with the highest mean probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.texts import read_table, small_batches, texts_of

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
#: Training documents a language gives at most, about, and windows a document gives at most.
SAMPLE_DOCUMENTS = 1000
SAMPLE_WINDOWS = 6
UNDETERMINED = "und"


def has_letter(text: str) -> bool:
    """Whether a text has a letter; signs like ², ½ or Ⅷ are none."""
    return any(map(str.isalpha, text))


def windows_of(text: bytes) -> np.ndarray:
    """Consecutive windows of a text's bytes; the last one is filled up with zeros."""
    count = -(-len(text) // WINDOW)
    return np.frombuffer(text.ljust(count * WINDOW, b"\0"), dtype=np.uint8).reshape(count, WINDOW)


@dataclass
class ByteNet:
    """Weights of the network and the languages it tells apart."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    output: np.ndarray
    offset: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 7) -> ByteNet:
        draw = np.random.default_rng(seed)
        normal = lambda *shape, scale: (draw.standard_normal(shape) * scale).astype(np.float32)
        return cls(languages, normal(256, EMBEDDING, scale=0.5),
                   [normal(w * EMBEDDING, FILTERS, scale=(w * EMBEDDING) ** -0.5) for w in WIDTHS],
                   [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
                   normal(FILTERS * len(WIDTHS), len(languages), scale=0.1), np.zeros(len(languages), np.float32))

    def _patches(self, windows: np.ndarray, width: int) -> np.ndarray:
        embedded = self.embedding[windows]
        rows, length, size = embedded.shape
        step = embedded.strides
        return as_strided(embedded, (rows, length - width + 1, width * size), (step[0], step[1], step[2]))

    def _pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Highest response of each filter in each window, and where it was."""
        highest, places = [], []
        for width, weights, bias in zip(WIDTHS, self.filters, self.biases):
            patches = self._patches(windows, width)
            response = (patches.reshape(-1, patches.shape[2]) @ weights).reshape(*patches.shape[:2], -1)
            places.append(response.argmax(axis=1))
            highest.append(np.take_along_axis(response, places[-1][:, None], axis=1)[:, 0] + bias)
        return np.maximum(np.concatenate(highest, axis=1), 0), places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        highest = []
        for width, weights, bias in zip(WIDTHS, self.filters, self.biases):
            patches = self._patches(windows, width)
            response = patches.reshape(-1, patches.shape[2]) @ weights
            highest.append(response.reshape(*patches.shape[:2], -1).max(axis=1) + bias)
        return softmax(np.maximum(np.concatenate(highest, axis=1), 0) @ self.output + self.offset)

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 8, rate: float = 0.01,
            batch: int = 128, seed: int = 11) -> ByteNet:
        """Train by gradient descent with Adam's step sizes; languages weigh the same in total."""
        weight = 1 / np.maximum(np.bincount(labels, minlength=len(self.languages)), 1)
        weight = (weight / weight[labels].mean()).astype(np.float32)
        values = [self.embedding, *self.filters, *self.biases, self.output, self.offset]
        first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
        draw = np.random.default_rng(seed)
        for _ in range(epochs):
            order = draw.permutation(len(windows))
            for at in range(0, len(order), batch):
                step += 1
                chosen = order[at:at + batch]
                slopes = self._slopes(windows[chosen], labels[chosen], weight[labels[chosen]])
                for value, slope, one, two in zip(values, slopes, first, second):
                    one += 0.1 * (slope - one)
                    two += 0.01 * (slope * slope - two)
                    value -= rate * (one / (1 - 0.9 ** step)) / (np.sqrt(two / (1 - 0.99 ** step)) + 1e-7)
        return self

    def _slopes(self, windows: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        pooled, places = self._pooled(windows)
        rows = np.arange(len(windows))
        error = softmax(pooled @ self.output + self.offset)
        error[rows, labels] -= 1
        error *= weight[:, None] / len(windows)
        back = (error @ self.output.T) * (pooled > 0)
        embedding, filters, biases = np.zeros_like(self.embedding), [], []
        for k, (width, weights, place) in enumerate(zip(WIDTHS, self.filters, places)):
            own = back[:, k * FILTERS:(k + 1) * FILTERS]
            span = windows[rows[:, None, None], place[:, :, None] + np.arange(width)]
            patches = self.embedding[span].reshape(len(windows), FILTERS, -1)
            filters.append(np.einsum("nf,nfp->pf", own, patches))
            biases.append(own.sum(axis=0))
            np.add.at(embedding, span, (own[:, :, None] * weights.T[None]).reshape(*span.shape, EMBEDDING))
        return [embedding, *filters, *biases, pooled.T @ error, error.sum(axis=0)]


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def train(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ByteNet | None:
    """Fit the network on ``text`` and ``lang`` of labelled rows; None if there are none.

    About ``sample_documents`` rows a language are drawn by a hash of their text, and at
    most ``SAMPLE_WINDOWS`` evenly spaced windows of each reach the driver.
    """
    rows = labelled.filter("text is not null and lang is not null").select("text", "lang")
    counts = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample_documents / n))])
    drawn = rows.filter(F.pmod(F.xxhash64("text", "lang"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def cut(batches):
        for batch in small_batches(batches):
            found = [(lang, window.tobytes()) for lang, text in zip(batch.column("lang").to_pylist(), texts_of(batch))
                     if has_letter(text)
                     for window in spaced(windows_of(text.encode()), SAMPLE_WINDOWS)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                                  pa.array([x[1] for x in found], pa.binary())], ["lang", "part"])

    sample = drawn.mapInArrow(cut, "lang string, part binary").toArrow().sort_by([("lang", "ascending"), ("part", "ascending")])
    if not len(sample):
        return None
    languages, labels = np.unique(np.asarray(sample.column("lang").to_pylist(), dtype=object), return_inverse=True)
    windows = np.frombuffer(b"".join(sample.column("part").to_pylist()), dtype=np.uint8).reshape(-1, WINDOW)
    return ByteNet.fresh(languages.tolist()).fit(windows, labels)


def spaced(windows: np.ndarray, most: int) -> np.ndarray:
    return windows[np.unique(np.linspace(0, len(windows) - 1, min(most, len(windows))).astype(int))] if len(windows) else windows


def identify(documents: DataFrame, net: ByteNet | None) -> DataFrame:
    """Language of every whole text: ``doc_id``, ``lang_pred``, ``score``.

    The score is the language's mean probability over the text's windows.  A text that is
    null or has no letter is ``und`` with score 0, and so is every text without a network.
    """
    def predict(batches):
        for batch in small_batches(batches, limit=1 << 20):
            texts = texts_of(batch)
            parts = [windows_of(text.encode()) if net and has_letter(text) else None for text in texts]
            known = [part for part in parts if part is not None]
            languages, scores = [UNDETERMINED] * len(parts), [0.0] * len(parts)
            if known:
                windows = np.concatenate(known)
                found = np.concatenate([net.probabilities(windows[i:i + 64]) for i in range(0, len(windows), 64)])
                bytes_in = np.maximum((windows != 0).sum(axis=1), 1)[:, None]
                starts = np.cumsum([0, *map(len, known)])[:-1]
                means = np.add.reduceat(found * bytes_in, starts) / np.add.reduceat(bytes_in, starts)
                best = iter(zip(means.argmax(axis=1), means.max(axis=1)))
                for row, part in enumerate(parts):
                    if part is not None:
                        language, score = next(best)
                        languages[row], scores[row] = net.languages[language], min(1.0, float(score))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(languages), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def is_held_out(doc_id: Column) -> Column:
    """The quarter of the documents that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from labelled documents outside the held-out quarter, then identify all documents."""
    documents = read_table(spark, folder, "documents")
    net = train(documents.filter(~is_held_out(F.col("doc_id"))))
    return identify(documents, net).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
