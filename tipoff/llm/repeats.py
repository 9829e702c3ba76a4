"""Removal of passages that repeat byte for byte, within a document or across documents.

Every passage of the least length holds an anchor: the 64-byte run in it with the smallest
hash.  Equal passages have equal anchors, so only stretches of text around a shared anchor
can repeat.  Most of these are equal as a whole, which their hashes show.  The others meet
in a suffix array: sorted suffixes and their common prefixes form a tree of intervals, which
a stack walks through.  An interval whose suffixes follow on different bytes is a maximal
repeat, and gives the places of all its occurrences at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.fingerprints import mixed, run_hashes
from tipoff.llm.texts import free_name, read_table, small_batches, text_key, texts_of
from tipoff.session import cut_lineage

LEAST = 200
ANCHOR = 64
#: Bytes that a task scans, and bytes of contexts that it sorts, at once.
STRETCH = 1 << 20
SORTED = 4 << 20
#: Contexts of one anchor that are sorted together; beyond it each passage is looked up by itself.
CROWDED = 20_000
PLACE = "key:long,context:long,start:int,size:int,crowded:boolean"


def stretches(ids: list[int], texts: list[str], least: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts as (id, offset, bytes), long ones cut with overlap, in portions of bounded size."""
    portion, held = [], 0
    for key, text in zip(ids, texts):
        data = text.encode()
        for offset in range(0, max(1, len(data) - least + 1), STRETCH):
            piece = data[offset:offset + STRETCH + least - 1]
            if len(piece) >= least:
                portion.append((key, offset, piece))
                held += len(piece)
            if held >= STRETCH:
                yield portion
                portion, held = [], 0
    if portion:
        yield portion


def byte_codes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)


def passage_hashes(codes: np.ndarray, least: int) -> np.ndarray:
    """Hash of the passage of ``least`` bytes from every position."""
    half = 1 << ((least - 1).bit_length() - 1)
    runs = run_hashes(codes, half)
    return mixed(runs[:len(codes) - least + 1] * np.uint64(0xA0761D6478BD642F) + runs[least - half:])


def anchored_contexts(portion: list[tuple[int, int, bytes]], least: int) -> dict[str, np.ndarray]:
    """For every anchor, the stretch of text covered by the passages that it is the anchor of."""
    sizes = np.asarray([len(piece) for _, _, piece in portion])
    begins = np.cumsum(sizes) - sizes
    codes = byte_codes(b"".join(piece for _, _, piece in portion))
    keys = mixed(run_hashes(codes, min(ANCHOR, least)))
    low = np.uint64((1 << 22) - 1)
    smallest, span, places = (keys & ~low) | np.arange(len(keys), dtype=np.uint64), 1, least - min(ANCHOR, least) + 1
    while 2 * span <= places:
        smallest, span = np.minimum(smallest[:-span], smallest[span:]), 2 * span
    if span < places:
        smallest = np.minimum(smallest[:span - places], smallest[places - span:])
    at = (smallest & low).astype(np.int64)
    owner = np.repeat(np.arange(len(portion)), sizes)[:len(at)]
    inside = np.arange(len(at)) + least <= (begins + sizes)[owner]
    new = np.r_[True, (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])] & inside
    first = np.flatnonzero(new)
    last = first + np.add.reduceat(inside, first) - 1 if len(first) else first
    passages = passage_hashes(codes, least)
    middle = (first + last) // 2
    context = mixed(passages[first] + passages[last] * np.uint64(3) + passages[middle] * np.uint64(7)
                    + (at[first] - first).astype(np.uint64) * np.uint64(0xE7037ED1A0B428DB) + (last - first).astype(np.uint64))
    ids, offsets = np.asarray([p[0] for p in portion]), np.asarray([p[1] for p in portion])
    return {"key": keys[at[first]].view(np.int64), "context": context.view(np.int64), "text_id": ids[owner[first]],
            "start": (first - begins[owner[first]] + offsets[owner[first]]), "size": last - first + least}


def collapse(found: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Keep one of the equal contexts of a task, marked ``repeated``; the others become plain repeated spans.

    A span needs no partner any more, so it gets a key of its own; neighbours are merged.
    """
    order = np.lexsort((found["context"], found["key"]))
    same = (np.diff(found["key"][order]) == 0) & (np.diff(found["context"][order]) == 0)
    again, repeated = np.zeros(len(order), bool), np.zeros(len(order), bool)
    again[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    start, end, text = found["start"], found["start"] + found["size"], found["text_id"]
    joined = again & np.r_[False, again[:-1] & (text[1:] == text[:-1]) & (start[1:] <= end[:-1]) & (start[1:] >= start[:-1])]
    heads = np.flatnonzero(~joined)
    ends = end[np.r_[heads[1:], len(end)] - 1] if len(heads) else end
    out = {name: values[heads] for name, values in found.items()} | {"repeated": (again | repeated)[heads]}
    out["size"] = ends - out["start"]
    own = mixed((out["text_id"] ^ (out["start"] << 20)).view(np.uint64)).view(np.int64)
    out["key"] = np.where(again[heads], own, out["key"])
    return out


def sample_contexts(texts: DataFrame, least: int) -> DataFrame:
    def sample(batches):
        for batch in small_batches(batches):
            found = [anchored_contexts(p, least) for p in stretches(batch.column("text_id").to_pylist(), texts_of(batch), least)]
            if found:
                out = collapse({name: np.concatenate([f[name] for f in found]) for name in found[0]})
                kinds = {"start": pa.int32(), "size": pa.int32()}
                yield pa.RecordBatch.from_pydict({name: pa.array(values, kinds.get(name)) for name, values in out.items()})

    return texts.select("text_id", "text").mapInArrow(
        sample, "key long, context long, text_id long, start int, size int, repeated boolean")


def common_prefix(one: bytes, other: bytes) -> int:
    size = min(len(one), len(other))
    if one[:size] == other[:size]:
        return size
    low = 0
    while size - low > 1:
        middle = (low + size) // 2
        low, size = (middle, size) if one[low:middle] == other[low:middle] else (low, middle)
    return low


def maximal_repeats(parts: list[bytes], least: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Maximal repeats of at least ``least`` bytes: their length and all occurrences as (part, offset).

    Only suffixes whose first ``least`` bytes recur after different bytes can start one, so
    only these are sorted.  The start of a part differs from everything before it.
    """
    sizes = np.asarray([len(part) for part in parts])
    begins = np.cumsum(sizes) - sizes
    data = b"".join(parts)
    if len(data) < least:
        return
    hashes = passage_hashes(byte_codes(data), least)
    owner = np.repeat(np.arange(len(parts)), sizes)[:len(hashes)]
    starts = np.flatnonzero(np.arange(len(hashes)) + least <= (begins + sizes)[owner])
    order = starts[np.argsort(hashes[starts], kind="stable")]
    before = np.where(order == begins[owner[order]], -1 - order, np.frombuffer(data, dtype=np.uint8)[order - 1])
    new = np.r_[True, np.diff(hashes[order].view(np.int64)) != 0]
    group = np.cumsum(new) - 1
    diverse = np.bincount(group[1:], weights=(np.diff(before) != 0) & ~new[1:], minlength=group[-1] + 1) > 0 if len(group) else new
    chosen = order[diverse[group]]
    left = before[diverse[group]]
    ends = (begins + sizes)[owner[chosen]]
    suffixes = [data[start:end] for start, end in zip(chosen.tolist(), ends.tolist())]
    array = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    prefixes = [common_prefix(suffixes[a], suffixes[b]) for a, b in zip(array, array[1:])] + [0]
    changes = np.cumsum(np.r_[0, np.diff(left[array]) != 0]) if array else []
    places = list(zip(owner[chosen].tolist(), (chosen - begins[owner[chosen]]).tolist()))
    open_intervals: list[tuple[int, int]] = []  # common prefix and first suffix, rising
    for at, prefix in enumerate(prefixes):
        first = at
        while open_intervals and open_intervals[-1][0] > prefix:
            length, first = open_intervals.pop()
            if changes[at] > changes[first]:
                yield length, [places[array[i]] for i in range(first, at + 1)]
        if prefix >= least and (not open_intervals or open_intervals[-1][0] < prefix):
            open_intervals.append((prefix, first))


def repeats_in_contexts(contexts: DataFrame, least: int) -> DataFrame:
    """Spans of contexts that repeat in another context of the same key: ``key``, ``context``, ``first``, ``last``."""
    def search(batches):
        rows, held, current = [], 0, None
        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in ("key", "context", "part"))):
                if held > SORTED and row[0] != current:
                    yield from spans(rows)
                    rows, held = [], 0
                rows.append(row)
                held, current = held + len(row[2]), row[0]
        yield from spans(rows)

    def spans(rows):
        longest = {}
        for length, places in maximal_repeats([part for _, _, part in rows], least):
            for place in places:
                longest[place] = max(length, longest.get(place, 0))
        if longest:
            out = [(*rows[part][:2], offset, offset + length) for (part, offset), length in longest.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), [pa.int64()] * 2 + [pa.int32()] * 2)],
                                             ["key", "context", "first", "last"])

    return contexts.repartition("key").sortWithinPartitions("key", "context").mapInArrow(
        search, "key long, context long, first int, last int")


def cut_contexts(texts: DataFrame, least: int) -> DataFrame:
    """The bytes of wanted contexts; of crowded anchors, the hash of every passage instead."""
    def cut(batches):
        for batch in small_batches(batches):
            rows = []
            for text, places in zip(texts_of(batch), batch.column("places").to_pylist()):
                data = text.encode()
                for place in places:
                    part = data[place["start"]:place["start"] + place["size"]]
                    own = (place["key"], place["context"])
                    if place["crowded"]:
                        rows += [(*own, None, number, int(value)) for number, value in
                                 enumerate(passage_hashes(byte_codes(part), least).view(np.int64))]
                    else:
                        rows.append((*own, part, None, None))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["key", "context", "part", "first", "passage"])

    return texts.select("text", "places").mapInArrow(cut, "key long, context long, part binary, first int, passage long")


def repeated_spans(documents: DataFrame, least: int = LEAST, crowded: int = CROWDED) -> DataFrame:
    """Byte spans of texts that repeat anywhere: ``text_id``, ``spans`` (array of first and last, which may overlap).

    Every byte of a ``least``-byte passage that also starts elsewhere lies in a span, and no other byte.
    """
    keyed = documents.select(text_key(F.col("text")).alias("text_id"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    sampled = sample_contexts(keyed, least).repartition("key")
    place = F.struct("context", "text_id", "start", "size", "repeated")  # all columns, so that both sides share one shuffle
    shared = sampled.groupBy("key").agg(F.count("*").alias("places"), F.min(place).alias("lowest"), F.max(place).alias("highest"))
    found = sampled.join(shared, "key").filter("repeated or places > 1")
    differing = F.col("lowest.context") != F.col("highest.context")
    found = cut_lineage(found.select("key", "context", "text_id", "start", "size", "repeated", differing.alias("differing")))

    whole = found.filter("repeated or not differing").select("text_id", F.col("start").alias("first"), (F.col("start") + F.col("size")).alias("last"))
    open_places = found.filter("differing")
    contexts = open_places.groupBy("key", "context").agg(
        F.count("*").alias("places"), F.min(F.struct("text_id", "start", "size")).alias("place"))
    many = contexts.groupBy("key").agg((F.count("*") > crowded).alias("crowded"))
    wanted = (contexts.join(many, "key").groupBy(F.col("place.text_id").alias("wanted_id"))
              .agg(F.collect_list(F.struct("key", "context", "place.start", "place.size", "crowded")).alias("places")))
    originals = keyed.groupBy("text_id").agg(F.min("doc_id").alias("original_id"))
    wanted = wanted.join(originals, wanted.wanted_id == originals.text_id).drop("text_id")
    parts = cut_contexts(keyed.join(wanted, (keyed.text_id == wanted.wanted_id) & keyed.doc_id.eqNullSafe(wanted.original_id)), least)
    parts = cut_lineage(parts)
    sorted_out = repeats_in_contexts(parts.filter("part is not null").select("key", "context", "part"), least)
    passages = parts.filter("part is null")
    again = passages.groupBy("passage").agg(F.count("*").alias("times")).filter("times > 1").select("passage")
    looked_up = passages.join(again, "passage").select("key", "context", "first", (F.col("first") + least).alias("last"))
    answers = (sorted_out.unionByName(looked_up).groupBy("key", "context")
               .agg(F.collect_set(F.struct("first", "last")).alias("inner")))
    equal = contexts.filter("places > 1").select("key", "context", F.lit(True).alias("equal"))
    placed = open_places.filter("not repeated").join(answers, ["key", "context"], "left").join(equal, ["key", "context"], "left")
    inner = F.when(F.col("equal"), F.array(F.struct(F.lit(0).alias("first"), F.col("size").alias("last")))).otherwise(F.col("inner"))
    partly = placed.select("text_id", "start", F.explode(inner).alias("span")).select(
        "text_id", (F.col("start") + F.col("span.first")).alias("first"), (F.col("start") + F.col("span.last")).alias("last"))
    return whole.unionByName(partly).groupBy("text_id").agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted((span["first"], span["last"]) for span in spans or []):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(last, out[-1][1])
        else:
            out.append((first, last))
    return out


def without(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(edge for span in spans for edge in span), len(data)]
    return b"".join(data[first:last] for first, last in zip(edges[::2], edges[1::2]))


def with_spans(documents: DataFrame, least: int, name: str) -> DataFrame:
    """The documents with their repeated spans in a column of this name."""
    key = free_name(documents, "text_id")
    found = repeated_spans(documents, least).select(F.col("text_id").alias(key), F.col("spans").alias(name))
    return documents.withColumn(key, text_key(F.col("text"))).join(found, key, "left").drop(key)


def drop_repeats(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """Documents without the passages that repeat; all rows and columns stay, ``text`` holds what is left.

    Characters that a span cuts through go with it.  Null and empty texts stay as they are.
    """
    at, own = documents.columns.index("text"), free_name(documents, "spans")

    def strip(batches):
        for batch in small_batches(batches):
            texts = [without(text.encode(), merged(spans)).decode(errors="ignore") if spans else text
                     for text, spans in zip(batch.column("text").to_pylist(), batch.column(own).to_pylist())]
            yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns([own])

    return with_spans(documents, least, own).mapInArrow(strip, documents.schema)


def remove_repeats(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """What is left of every document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (bytes).

    Removes each byte of a ``least``-byte passage that also starts anywhere else, in the same
    document or another.  Passages never run across documents.  A null text counts as empty,
    repeated rows as copies of each other.
    """
    def strip(batches):
        for batch in small_batches(batches):
            rows = []
            for doc_id, text, spans in zip(batch.column("doc_id").to_pylist(), texts_of(batch), batch.column("spans").to_pylist()):
                data, spans = text.encode(), merged(spans)
                kept = without(data, spans)
                rows.append((doc_id, len(data), len(data) - len(kept), len(spans), kept))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return with_spans(rows, least, "spans").mapInArrow(strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeating passages from every document, and digest what is left."""
    left = remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
