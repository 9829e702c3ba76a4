"""Byte-level BPE encoding and decoding as a tree reduction over each text.

A text is halved until its parts are short.  Parts are encoded on their own, and
two neighbours are joined by encoding a window around their seam again.  The
window grows on either side until it ends at a place where every encoding of any
surrounding text must cut: after a letter and before a character that is none.
No match of the split pattern runs across such a place, and the matches behind it
do not depend on what stands before it, so the tokens outside the window are final.
Joining is associative, and every level of the tree handles only its seams.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.texts import read_table, small_batches, texts_of

#: How the vocabulary splits text before it merges bytes; part of the vocabulary's definition.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


class TreeCodec:
    """Encodes and decodes texts of any length with one rank table."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, leaf_chars: int = 4096):
        self._encode = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary
        self._bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._bytes[rank] = token
        self._leaf = leaf_chars

    def encode(self, text: str) -> list[int]:
        return self._reduce(text, 0, len(text))

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of the leaves, concatenated pairwise up the tree."""
        parts = [b"".join(map(self._bytes.__getitem__, ids[i:i + self._leaf]))
                 for i in range(0, len(ids), self._leaf)]
        while len(parts) > 1:
            parts = [b"".join(parts[i:i + 2]) for i in range(0, len(parts), 2)]
        return parts[0] if parts else b""

    def _reduce(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self._leaf:
            return self._encode(text[start:end])
        middle = (start + end) // 2
        left, right = self._reduce(text, start, middle), self._reduce(text, middle, end)
        first, last = middle, middle
        while first > start and not self._always_cut(text, first):
            first -= 1
        while last < end and not self._always_cut(text, last):
            last += 1
        if first == last:
            return left + right
        kept = len(left) - self._covering(reversed(left), text[first:middle])
        dropped = self._covering(iter(right), text[middle:last])
        return left[:kept] + self._encode(text[first:last]) + right[dropped:]

    @staticmethod
    def _always_cut(text: str, at: int) -> bool:
        return text[at - 1].isalpha() and not text[at].isalpha()

    def _covering(self, ids: Iterator[int], text: str) -> int:
        """How many of the tokens, taken in turn, spell the text next to the seam."""
        left, count = len(text.encode()), 0
        while left > 0:
            left -= len(self._bytes[next(ids)])
            count += 1
        return count


@lru_cache(maxsize=2)
def load_codec(folder: str | None = None, leaf_chars: int = 4096) -> TreeCodec:
    """Codec of the rank file in a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return TreeCodec(ranks, leaf_chars=leaf_chars)


def encode_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``ids`` (array of int).

    A null or empty text gives an empty array.  Repeated rows are encoded each for
    itself; columns other than ``doc_id`` and ``text`` are ignored.
    """
    def encode(batches):
        codec = load_codec(tokenizer_dir)
        for batch in small_batches(batches):
            ids = [np.asarray(codec.encode(text), dtype=np.int32) for text in texts_of(batch)]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(ends, np.concatenate(ids))], ["doc_id", "ids"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encoded documents with what their ids say: ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded`` (bytes)."""
    def decode(batches):
        codec = load_codec(tokenizer_dir)
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                rows = [row.values.to_numpy(zero_copy_only=False) for row in part.column("ids")]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"),
                    "n_tokens": pa.array(map(len, rows), pa.int64()),
                    "ids_sha256": [hashlib.sha256(row.astype("<u4").tobytes()).hexdigest() for row in rows],
                    "decoded": pa.array([codec.decode(row.tolist()) for row in rows], pa.binary()),
                })

    return encoded.mapInArrow(decode, "doc_id long, n_tokens long, ids_sha256 string, decoded binary")


def round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and digest both."""
    decoded = decode_documents(encode_documents(read_table(spark, folder, "documents")))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
