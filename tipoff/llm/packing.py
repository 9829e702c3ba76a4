"""Packing of tokenised documents into sequences of a fixed length.

Documents are dealt at random into groups of bounded size that are packed side by
side.  Within a group, pieces go by falling length into the first sequence that has
room (first-fit decreasing); a tournament tree over the free room of all sequences
finds it in logarithmic time.  Sequences that end up with much free room are cut up
again and filled to the brim, so that padding stays small whatever the lengths are.
"""

from __future__ import annotations

import os
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tipoff.llm.texts import read_table, small_batches, texts_of

CAPACITY = 4096
END_OF_DOCUMENT = 2
#: Characters of text in one packing group, on average.
GROUP_CHARS = 8_000_000
#: A sequence with more free room than this is filled by cutting.
SPARE = 16
#: Words whose ids a worker remembers.
REMEMBERED = 450_000
TOKENIZER_FILE = "word_bpe_49k.json"
PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary"


def is_latin(text: str) -> bool:
    """Whether all characters are Latin-1, which has one composed and one lower form of each."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class WordEncoder:
    """Ids of whole texts, put together from the remembered ids of their words.

    This tokenizer drops white space and never merges across it, so a text's ids are
    those of its space-separated words in order.  Each new word is encoded once, from
    its runs of letters, digits or signs.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._merges = Tokenizer(self._tokenizer.model)
        self._ids: dict[str, bytes] = {}
        self._split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self._letters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 16-bit integers."""
        latin = list(map(is_latin, texts))
        split = [(text.lower() if plain else text).replace("\n", " ").split(" ")
                 for text, plain in zip(texts, latin)]
        if len(self._ids) > REMEMBERED:
            self._ids.clear()
        self._learn_latin(set().union(*(words for words, plain in zip(split, latin) if plain)).difference(self._ids))
        for word in set().union(*(words for words, plain in zip(split, latin) if not plain)).difference(self._ids):
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids  # composed and lowered by its own rules
            self._ids[word] = self._packed(ids)
        return [b"".join(map(self._ids.__getitem__, words)) for words in split]

    def _learn_latin(self, words: set[str]) -> None:
        """Remember lower-case words of Latin-1 letters, digits and signs."""
        ids = self._ids
        runs = set(filter(str.isalpha, words))
        others = words.difference(runs)
        ended = [word for word in others if word[-1:] in (".", ",") and word[:-1].isalpha()]
        made_of = {word: tuple(self._split.findall(word)) for word in others.difference(ended)}
        runs.update(".,", (word[:-1] for word in ended), *made_of.values())
        new = list(runs.difference(ids))
        spelled = [run if run.isascii() and run.isprintable() else "".join(map(self._letters.__getitem__, run.encode())) for run in new]
        for run, encoding in zip(new, self._merges.encode_batch_fast(spelled, add_special_tokens=False)):
            ids[run] = self._packed(encoding.ids)
        for word in ended:
            ids[word] = ids[word[:-1]] + ids[word[-1]]
        for word, parts in made_of.items():
            ids[word] = b"".join([ids[part] for part in parts])

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return array("H", ids).tobytes()


@lru_cache(maxsize=2)
def load_encoder(folder: str | None = None) -> WordEncoder:
    """Encoder of the tokenizer file in a folder, by default the one that TOKENIZER_DIR names."""
    return WordEncoder(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


class RoomTree:
    """Tournament tree over the free room of sequences; each node holds the most room below it."""

    def __init__(self, bins: int, capacity: int):
        self._leaves = 1 << max(0, bins - 1).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, length: int) -> int:
        """Take room in the first sequence that has enough, and return its number."""
        room, node = self._room, 1
        while node < self._leaves:
            node *= 2
            if room[node] < length:
                node += 1
        found = node - self._leaves
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return found


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions of the lengths, by sequence.  No length may exceed the capacity."""
    tree, filled = RoomTree(len(lengths), capacity), {}
    for at in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        filled.setdefault(tree.place(lengths[at]), []).append(at)
    return [filled[k] for k in sorted(filled)]


def fill_loose(sequences: list[list[tuple[int, int, int]]], capacity: int, spare: int) -> list[list[tuple[int, int, int]]]:
    """Cut up sequences with over ``spare`` free ids and chain their pieces without gaps.

    Pieces are (owner, start, length).  What is left at the end is cut at powers of two,
    which need no padding.
    """
    used = [sum(piece[2] for piece in sequence) for sequence in sequences]
    loose = [k for k, n in enumerate(used) if capacity - n > spare and n & (n - 1)]
    left = sum(used[k] for k in loose)
    out = [sequence for k, sequence in enumerate(sequences) if k not in set(loose)]
    room = 0
    for owner, start, length in (piece for k in loose for piece in sequences[k]):
        while length:
            if not room:
                room = min(capacity, 1 << (left.bit_length() - 1)) if left < capacity else capacity
                out.append([])
            taken = min(room, length)
            out[-1].append((owner, start, taken))
            start, length, room, left = start + taken, length - taken, room - taken, left - taken
    return out


def tokenize_pieces(documents: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """Ids of every document and its end mark, in pieces of at most ``capacity`` ids."""
    end = np.asarray([END_OF_DOCUMENT], dtype="<u2").tobytes()

    def pieces(batches):
        encoder = load_encoder(tokenizer_dir)
        for batch in small_batches(batches, limit=2 << 20):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts_of(batch))):
                ids += end
                total = len(ids) // 2
                rows += [(doc_id, at, min(capacity, total - at), total, ids[2 * at:2 * (at + capacity)])
                         for at in range(0, total, capacity)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])],
                ["doc_id", "start", "length", "doc_tokens", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECE)


def pack(documents: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None,
         group_chars: int = GROUP_CHARS) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``doc_tokens``, ``ids`` (little-endian unsigned 16-bit), ``sequence_id``
    and ``offset`` in that sequence.  A null or empty text is its end mark alone.
    Repeated rows are packed each for itself.  Other columns are ignored.
    """
    size = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = size // group_chars + 1

    def pack_group(table: pa.Table) -> pa.Table:
        group = table.column("packing_group")[0].as_py()
        doc_ids, starts, lengths, totals, ids = (table.column(name).to_pylist() for name in
                                                 ("doc_id", "start", "length", "doc_tokens", "ids"))
        whole = [[(at, 0, lengths[at]) for at in sequence] for sequence in first_fit_decreasing(lengths, capacity)]
        rows = []
        for number, sequence in enumerate(fill_loose(whole, capacity, SPARE)):
            offset = 0
            for at, start, length in sequence:
                rows.append((doc_ids[at], starts[at] + start, length, totals[at],
                             ids[at][2 * start:2 * (start + length)], group + groups * number, offset))
                offset += length
        kinds = [pa.int64()] * 4 + [pa.binary()] + [pa.int64()] * 2
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                        ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"])

    pieces = tokenize_pieces(documents, capacity, tokenizer_dir)
    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(groups)))
    return dealt.groupBy("packing_group").applyInArrow(pack_group, f"{PIECE}, sequence_id long, offset long")


def crc_of_ids(packed: DataFrame) -> DataFrame:
    """Packed pieces with the CRC-32 of their ids as 32-bit integers in place of the ids."""
    def digest(batches):
        for batch in batches:
            crcs = [zlib.crc32(np.frombuffer(ids, dtype="<u2").astype("<u4").tobytes())
                    for ids in batch.column("ids").to_pylist()]
            yield batch.drop_columns(["ids"]).append_column("ids_crc32", pa.array(crcs, pa.int64()))

    kept = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids_crc32 long"
    return packed.mapInArrow(digest, kept)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document and digest each piece."""
    digests = crc_of_ids(pack(read_table(spark, folder, "documents")))
    return digests.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
