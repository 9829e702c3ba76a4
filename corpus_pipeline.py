"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and all but the last return
the columns of ``documents``:

1. the quality classifier drops documents that it rejects;
2. recurring lines are cut out;
3. one document of each group of similar ones stays;
4. passages that repeat anywhere are cut out;
5. what is left is tokenised and packed into sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tipoff.llm import lines, packing, quality, repeats, similar
from tipoff.llm.texts import read_table
from tipoff.session import checkpoint_location


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_accepted(docs, quality.train(docs, read_table(spark, sf_dir, "labels")))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return lines.drop_recurring_lines(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return similar.keep_one_of_each(docs)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return repeats.drop_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_recurring_lines),
    ("n-gram Jaccard join", keep_one_of_each),
    ("suffix-array dedup", drop_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared checkpoint folder."""
    folder = f"{checkpoint_location(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
