"""Similarity join of documents on their word n-grams by chosen paths.

Every text is the set of its five-word shingles.  In each run a text walks down a tree: at
a node, a hash that belongs to the node alone picks one of the text's shingles, which leads
to the next node.  Texts with much in common tend to pick the same shingles and stay
together.  A node with few texts is a bucket in which all of them are compared exactly;
only crowded nodes are split further.  Runs are repeated with other hashes until a pair at
the threshold is found with the wanted probability.  Groups that no shingle can split are
compared block by block, so no task ever holds a whole large group.
"""

from __future__ import annotations

import math
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.texts import free_name, read_table, small_batches, text_key, texts_of
from tipoff.session import cut_lineage

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
DEPTH = 3
#: Texts in a bucket, and in a block of a larger one, about.
BUCKET = 64
BLOCK = 400
WORD = re.compile(r"\w+")


class Shingler:
    """Hashes of word n-grams; remembers the hashes of words."""

    def __init__(self, words: int = WORDS):
        self._size, self._known = words, {}

    def __call__(self, text: str) -> np.ndarray:
        """Distinct n-gram hashes, sorted; a shorter text is one n-gram, one without words has none."""
        words = WORD.findall(text.lower())
        if len(self._known) > 200_000:
            self._known.clear()
        known = self._known
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        codes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
        size = min(self._size, len(codes))
        grams = np.zeros(len(codes) - size + 1 if size else 0, dtype=np.uint64)
        for at in range(size):
            grams = (grams ^ codes[at:at + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
            grams ^= grams >> np.uint64(29)
        return np.unique(grams)


def chosen_paths(shingles: np.ndarray, runs: int, depth: int) -> np.ndarray:
    """The nodes that a set visits, as an array of runs by depth."""
    nodes = (np.arange(1, runs + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))[:, None]
    path = []
    for _ in range(depth):
        order = (shingles[None, :] ^ nodes) * np.uint64(0xBF58476D1CE4E5B9)
        order ^= order >> np.uint64(32)
        order *= np.uint64(0x94D049BB133111EB)
        picked = shingles[order.argmin(axis=1)][:, None]
        nodes = (nodes ^ picked) * np.uint64(0xE7037ED1A0B428DB)
        nodes ^= nodes >> np.uint64(31)
        path.append(nodes[:, 0])
    return np.stack(path, axis=1).view(np.int64)


def walk(texts: DataFrame, runs: int, depth: int) -> DataFrame:
    """Paths of all texts that have a shingle: ``text_id``, ``run``, ``path``."""
    def paths(batches):
        shingle = Shingler()
        for batch in small_batches(batches):
            ids, found = [], []
            for key, text in zip(batch.column("text_id").to_pylist(), texts_of(batch)):
                if len(shingles := shingle(text)):
                    ids.append(key)
                    found.append(chosen_paths(shingles, runs, depth))
            if ids:
                nodes = np.concatenate(found)
                ends = np.arange(0, nodes.size + 1, depth, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, runs)), pa.array(np.tile(np.arange(runs, dtype=np.int32), len(ids))),
                     pa.ListArray.from_arrays(ends, nodes.ravel())], ["text_id", "run", "path"])

    return texts.mapInArrow(paths, "text_id long, run int, path array<long>")


def fill_buckets(walks: DataFrame, depth: int, most: int) -> DataFrame:
    """Bucket of every text in every run where it has company: the first node on its path that is not crowded."""
    buckets, crowded = None, walks
    for level in range(depth):
        node = F.col("path")[level]
        sizes = crowded.groupBy("run", node.alias("bucket")).agg(F.count("*").alias("size")).filter("size > 1")
        placed = crowded.withColumn("bucket", node).join(sizes, ["run", "bucket"])
        fits = F.lit(True) if level == depth - 1 else F.col("size") <= most
        found = placed.filter(fits).select("text_id", "run", "bucket", "size")
        buckets = found if buckets is None else buckets.unionByName(found)
        crowded = placed.filter(~fits).select("text_id", "run", "path")
    return buckets


def without_repetition(buckets: DataFrame, runs: int) -> DataFrame:
    """Buckets with each text's buckets of earlier runs (``earlier``), less those an earlier run holds whole."""
    by_run = F.map_from_entries(F.collect_list(F.struct("run", "bucket")))
    history = buckets.groupBy("text_id").agg(by_run.alias("all"), F.collect_list(F.struct("run", "bucket", "size")).alias("own"))
    members = history.select("text_id", "all", F.explode("own").alias("own")).select(
        "text_id", "own.*", F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda run: F.when(
            run < F.col("own.run"), F.element_at("all", run))).alias("earlier"))
    together = [(F.count(F.col("earlier")[run]) == F.count("*")) & (F.min(F.col("earlier")[run]) == F.max(F.col("earlier")[run]))
                for run in range(runs)]
    new = members.groupBy("run", "bucket").agg(F.greatest(*[F.coalesce(t, F.lit(False)) for t in together]).alias("known"))
    return members.join(new.filter(~F.col("known")).drop("known"), ["run", "bucket"])


def into_tiles(members: DataFrame, block: int) -> DataFrame:
    """Deal members into tiles: pairs of blocks of a bucket, or the whole bucket if it is one block."""
    blocks = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.xxhash64("text_id"), blocks).cast("int")
    dealt = members.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return dealt.select("text_id", "earlier", "block", F.xxhash64(
        "run", "bucket", F.least("block", "other"), F.greatest("block", "other")).alias("tile"))


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, as a sum of products of 0/1 matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count[column] > 1
    owner, column = owner[common], (np.cumsum(count > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)))
    edges = np.searchsorted(column, np.arange(0, (column[-1] + 1 if len(column) else 0) + 4096, 4096))
    for part, (first, last) in enumerate(pairwise(edges)):
        has = np.zeros((len(sets), min(4096, int(column[last - 1]) + 1 - 4096 * part)), dtype=np.float32)
        has[owner[first:last], column[first:last] - 4096 * part] = 1
        shared += has @ has.T
    return shared


def compare(ids: np.ndarray, blocks: np.ndarray, copies: np.ndarray, earlier: np.ndarray, sets: list[np.ndarray],
            similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Documents that each text of a tile is linked to, and the smallest text it is connected to.

    Leaves out pairs that shared a bucket in an earlier run, and in a tile of two blocks
    the pairs within one block.
    """
    sizes = np.asarray([len(s) for s in sets])
    shared = shared_shingles(sets)
    linked = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-9
    linked &= ids[:, None] != ids[None, :]
    if blocks.min() != blocks.max():
        linked &= blocks[:, None] != blocks[None, :]
    for column in earlier.T:
        linked &= (column[:, None] != column[None, :]) | (column == 0)[:, None]
    roots, before = ids.copy(), None
    while before is None or (roots != before).any():
        before = roots
        roots = np.minimum(roots, np.where(linked, roots[None, :], np.iinfo(np.int64).max).min(axis=1))
    return linked @ copies, roots


def compare_tiles(tiled: DataFrame, similarity: float) -> DataFrame:
    """Compare the texts of every tile: ``text_id``, ``root``, ``links``."""
    def tiles(batches):
        held, current = [], None
        for batch in batches:
            rows, out = batch.to_pylist(), []
            for row in rows:
                if row["tile"] != current:
                    out += finish(held)
                    held, current = [], row["tile"]
                if not held or held[-1]["text_id"] != row["text_id"]:
                    held.append(row)
            if out:
                yield as_batch(out)
        if out := finish(held):
            yield as_batch(out)

    def finish(rows: list[dict]) -> list[tuple]:
        if len(rows) < 2:
            return []
        ids, blocks, copies = (np.asarray([row[name] for row in rows]) for name in ("text_id", "block", "copies"))
        earlier = np.asarray([[bucket or 0 for bucket in row["earlier"]] for row in rows])
        links, roots = compare(ids, blocks, copies, earlier, [np.frombuffer(row["shingles"], dtype="<u4") for row in rows], similarity)
        return [(int(i), int(r), int(n)) for i, r, n in zip(ids, roots, links) if n]

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["text_id", "root", "links"])

    return (tiled.repartition("tile").sortWithinPartitions("tile", "text_id")
            .mapInArrow(tiles, "text_id long, root long, links long"))


def connected(edges: DataFrame) -> DataFrame:
    """Smallest member of each node's connected component: ``node``, ``component``.

    ``edges`` has pairs ``a`` and ``b``.  Every round hangs each node's larger neighbours on
    its smallest one, then its smaller neighbours too, until only stars are left.
    """
    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    stars = cut_lineage(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, state(stars)
    while now != before:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        stars = cut_lineage(small.select("a", F.col("least").alias("b"))
                            .unionByName(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
                            .filter("a <> b").distinct())
        before, now = now, state(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def text_classes(keyed: DataFrame, walked: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
                 bucket: int = BUCKET, block: int = BLOCK) -> DataFrame:
    """Similarity classes of texts: ``text_id``, ``component``, ``class_id``, ``links``.

    ``keyed`` has all documents as ``doc_id``, ``text_id`` and ``text``; only the texts of
    ``walked`` (``text_id``, ``text``) are compared, the others stay by themselves.
    """
    runs = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** DEPTH))
    originals = keyed.groupBy("text_id").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    walks = cut_lineage(walk(walked.select("text_id", "text"), runs, DEPTH).dropDuplicates(["text_id", "run"]))
    buckets = cut_lineage(fill_buckets(walks, DEPTH, bucket))
    tiles = into_tiles(without_repetition(buckets, runs), block)
    wanted = tiles.groupBy("text_id").agg(F.collect_list(F.struct("tile", "block", "earlier")).alias("places"))
    wanted = wanted.join(originals, "text_id").withColumnsRenamed({"text_id": "wanted_id", "doc_id": "original_id"})
    texts = keyed.join(wanted, (keyed.text_id == wanted.wanted_id) & keyed.doc_id.eqNullSafe(wanted.original_id))

    def shingle_sets(batches):
        shingle = Shingler()
        for batch in small_batches(batches, limit=1 << 20):
            # The upper halves of the hashes tell the shingles of two texts apart and take half the room.
            sets = [np.unique(shingle(text) >> np.uint64(32)).astype("<u4").tobytes() for text in texts_of(batch)]
            yield batch.drop_columns(["text"]).append_column("shingles", pa.array(sets, pa.binary()))

    place = "tile:long,block:int,earlier:array<long>"
    sets = texts.select("text_id", "copies", "places", "text").mapInArrow(
        shingle_sets, f"text_id long, copies long, places array<struct<{place}>>, shingles binary")
    tiled = sets.select("text_id", "copies", "shingles", F.explode("places").alias("place")).select(
        "text_id", "copies", "shingles", "place.*")
    found = cut_lineage(compare_tiles(tiled, similarity))
    components = connected(found.select(F.col("text_id").alias("a"), F.col("root").alias("b")))
    partners = found.groupBy("text_id").agg(F.sum("links").alias("partners"))
    by_text = (originals.join(partners, "text_id", "left").join(components.withColumnRenamed("node", "text_id"), "text_id", "left")
               .select("text_id", F.coalesce("component", "text_id").alias("component"), F.col("doc_id").alias("first_id"),
                       (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("links")))
    classes = by_text.groupBy("component").agg(F.min("first_id").alias("class_id"))
    return by_text.join(classes, "component").select("text_id", "component", "class_id", "links")


def similar_documents(documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
                      bucket: int = BUCKET, block: int = BLOCK) -> DataFrame:
    """Similarity classes of documents: ``doc_id``, ``text_id``, ``component``, ``class_id``, ``links``.

    Two documents are linked if the Jaccard similarity of their five-word shingles reaches
    ``similarity``; words are lower-cased and punctuation is ignored.  ``links`` counts a
    document's partners, and ``class_id`` is the smallest ``doc_id`` that it is connected to.
    ``component`` tells classes apart also where document ids are null or repeated.
    Equal texts are always linked, also null or empty ones and those without words, which
    have no other partners.  A pair at the threshold is found with a probability of at least
    ``recall``, closer pairs with a higher one.  Repeated rows count as copies.
    """
    keyed = documents.select(F.col("doc_id").cast("long"), text_key(F.col("text")).alias("text_id"), "text")
    by_text = text_classes(keyed, keyed, similarity, recall, bucket, block)
    return keyed.select("doc_id", "text_id").join(by_text, "text_id").select("doc_id", "text_id", "component", "class_id", "links")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One document of each similarity class, the one with the smallest id, with all its columns."""
    first = similar_documents(documents).groupBy("component").agg(F.min(F.struct("doc_id", "text_id")).alias("first"))
    own, chosen_id, chosen_text = (free_name(documents, name) for name in ("own_text", "chosen_id", "chosen_text"))
    first = first.select(F.col("first.doc_id").alias(chosen_id), F.col("first.text_id").alias(chosen_text))
    kept = documents.withColumn(own, text_key(F.col("text"))).join(
        first, (F.col(own) == F.col(chosen_text)) & F.col("doc_id").eqNullSafe(F.col(chosen_id)))
    return kept.dropDuplicates([own, "doc_id"]).drop(own, chosen_id, chosen_text)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Similarity class and number of partners of every document."""
    return similar_documents(read_table(spark, folder, "documents")).select("doc_id", "class_id", "links")
