"""Exact top-k search by inner product, tile by tile.

Queries and candidates are dealt into blocks.  A tile is one block of queries against
one block of candidates: a single matrix product, of which each query keeps its k
best.  These short lists then meet in a tree that merges a few blocks at each level.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.texts import read_table

K = 20
SCALE = 64
#: Rows of a tile's sides.
QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 16384
#: Lists that one merge takes in.
FAN_IN = 16


def quantize(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``: each component as floor(scale * x).

    Leaves out vectors that are null or hold null or non-finite components.
    """
    wide = F.transform(F.col("embedding"), lambda x: x.cast("double"))
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.filter(F.coalesce(finite, F.lit(False)) & F.col("vec_id").isNotNull())
            .select(F.col("vec_id").cast("long"), F.transform(wide, lambda x: F.floor(x * scale)).alias("vector")))


def once_each(table: pa.Table, name: str) -> pa.Table:
    """One row per id, by ascending id; of differing vectors the least one."""
    ids = table.column(name).to_numpy()
    if len(np.unique(ids)) == len(ids):
        return table.take(np.argsort(ids))
    vectors = table.column(name.replace("_id", "_vector")).to_pylist()
    order = sorted(range(len(ids)), key=lambda row: (ids[row], vectors[row]))
    return table.take([row for at, row in enumerate(order) if not at or ids[row] != ids[order[at - 1]]])


def stacked(table: pa.Table, column: str) -> np.ndarray:
    lists = table.column(column).combine_chunks()
    if len(set(lists.value_lengths().to_pylist())) > 1:
        raise ValueError("vectors of unequal length have no inner product")
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1).astype(np.float64)


def best_of_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The k best candidates of each query, all ties with the last one resolved by the smaller id."""
    # An id is always dealt to one block, so its repetitions meet here.
    queries, candidates = once_each(queries, "query_id"), once_each(candidates, "offered_id")
    own, ids = queries.column("query_id").to_numpy(), candidates.column("offered_id").to_numpy()
    right = stacked(candidates, "offered_vector").T.copy()
    rows = []
    for start in range(0, len(own), 256):
        asking = own[start:start + 256]
        scores = stacked(queries.slice(start, 256), "query_vector") @ right
        scores[asking[:, None] == ids[None, :]] = -np.inf
        keep = min(k, len(ids))
        floor = np.partition(scores, len(ids) - keep, axis=1)[:, len(ids) - keep]
        for row, (query, least) in enumerate(zip(asking, floor)):
            at = np.flatnonzero((scores[row] >= least) & (scores[row] > -np.inf))
            at = at[np.argsort(-scores[row, at], kind="stable")[:keep]]
            rows.append((query, [{"loss": int(-scores[row, i]), "vec_id": int(ids[i])} for i in at]))
    kind = pa.list_(pa.struct([("loss", pa.int64()), ("vec_id", pa.int64())]))
    block = candidates.column("candidate_block")[0].as_py()
    return pa.table({"query_id": pa.array([r[0] for r in rows], pa.int64()),
                     "part": pa.array([block] * len(rows), pa.int64()), "best": pa.array([r[1] for r in rows], kind)})


def search(queries: DataFrame, candidates: DataFrame, k: int = K) -> DataFrame:
    """The k highest inner products of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both sides have ``vec_id`` and an integer array ``vector``; products stay exact while
    they are below 2**53.  A query never meets its own id.  Ties go to the smaller id.
    Fewer than k candidates are all returned; an empty side gives no rows.  Rows that
    repeat an id count once, with the least of their vectors.  Vectors of unequal length are an error.
    """
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1
    candidate_blocks = -(-candidates.count() // CANDIDATE_BLOCK) or 1

    def dealt(rows: DataFrame, side: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return rows.select(F.col("vec_id").alias(f"{side}_id"), F.col("vector").alias(f"{side}_vector"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    left = dealt(queries, "query", "query_block", query_blocks, "candidate_block", candidate_blocks)
    right = dealt(candidates, "offered", "candidate_block", candidate_blocks, "query_block", query_blocks)

    def tile(asking: pa.Table, offered: pa.Table) -> pa.Table:
        return best_of_tile(asking, offered, k) if len(asking) and len(offered) else empty

    empty = pa.table({"query_id": pa.array([], pa.int64()), "part": pa.array([], pa.int64()),
                      "best": pa.array([], pa.list_(pa.struct([("loss", pa.int64()), ("vec_id", pa.int64())])))})
    keys = ("query_block", "candidate_block")
    lists = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        tile, "query_id long, part long, best array<struct<loss:long,vec_id:long>>")
    parts = candidate_blocks
    while parts > 1:
        parts = -(-parts // FAN_IN)
        merged = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k)
        lists = lists.groupBy("query_id", F.floor(F.col("part") / FAN_IN).alias("part")).agg(merged.alias("best"))
    return lists.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.loss")).alias("score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors of every twentieth vector among all vectors."""
    vectors = quantize(read_table(spark, folder, "embeddings"))
    return search(vectors.filter("vec_id % 20 = 0"), vectors)
