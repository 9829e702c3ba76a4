"""Helpers shared by the corpus operators: reading tables and handling Arrow batches of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text that a task handles at once.
CHUNK_BYTES = 8 << 20
#: Most bytes that reach a Python task in one Arrow batch (or one row).
BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder.

    Also bounds the session's Arrow batches by bytes: by default they are cut after a number
    of rows, which may hold any amount of text.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_key(text: Column) -> Column:
    """64-bit key of a whole text (null counts as empty).

    Equal texts share a key, so whatever depends on the text alone is worked out
    once for all of its copies, and null or repeated document ids do no harm.
    """
    return F.xxhash64(F.coalesce(text, F.lit("")))


def free_name(table: DataFrame, name: str) -> str:
    """A column name that the table does not have yet (letter case makes no difference)."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def small_batches(batches: Iterable[pa.RecordBatch], text: str = "text",
                  limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices whose texts hold about ``limit`` bytes, or one row.

    At the end Arrow's free memory goes back to the system, since workers live on after a task.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
        first = held = 0
        for row, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(first, row - first)
                first, held = row, 0
            held += size
        if first < len(sizes):
            yield batch.slice(first)
    pa.default_memory_pool().release_unused()


def texts_of(batch: pa.RecordBatch, text: str = "text") -> list[str]:
    """The texts of a batch, null as empty."""
    return [value or "" for value in batch.column(text).to_pylist()]
