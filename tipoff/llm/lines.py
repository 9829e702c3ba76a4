"""Removal of recurring lines by a tree of line templates.

Lines are parsed into a tree of fixed depth: its levels are the number of words and the
first two words, with numbers masked.  Below a leaf, the rest of a line is cut into a few
slots.  A template fixes all slots but one, which may vary (a name, a title, a date); a
line belongs to every template that it fits.  A template that recurs in many unlike documents
is boilerplate, and its lines are dropped.  Copies of a document, also slightly changed ones,
count once, so that they do not make their own lines recur.  All counting is done on hashes,
so that no leaf, however crowded, has to fit in one place.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.similar import text_classes
from tipoff.llm.texts import free_name, read_table, small_batches, text_key, texts_of
from tipoff.session import cut_lineage

#: Unlike documents that make a template recurring.
DOCUMENTS = 10
#: From this many words on, one slot may vary.
VARIABLE_FROM = 4
SLOTS = 6
NUMBER = re.compile(r"\d+")
#: One or two numbers and nothing else: masked, all such lines would be one.
BARE_NUMBERS = re.compile(r"\s*[^\w\s]*\d[\d.,:/%-]*(\s+[^\w\s]*\d[\d.,:/%-]*)?[^\w\s]*\s*")


def plain_lines(text: str) -> list[str]:
    """Lines as they are compared: in lower case, with numbers masked beside words."""
    return [line if BARE_NUMBERS.fullmatch(line) else NUMBER.sub("0", line) for line in text.lower().split("\n")]


def parse_line(line: str) -> tuple[int, list[int]] | None:
    """Leaf of a line in the tree and the hashes of its slots; None for blank lines."""
    words = line.split()
    if not words:
        return None
    leaf = xxhash.xxh3_64_intdigest(" ".join([str(len(words)), *words[:2]])) - (1 << 63)
    rest = words[2:]
    size = -(-len(rest) // SLOTS) if len(words) >= VARIABLE_FROM else 1
    return leaf, [xxhash.xxh32_intdigest(" ".join(rest[at:at + size])) - (1 << 31) for at in range(0, len(rest), size)]


def parsed_lines(documents: DataFrame) -> DataFrame:
    """Every line that can be boilerplate: ``text_id``, ``line``, ``leaf``, ``slots``; once per document and text."""
    def parse(batches):
        for batch in small_batches(batches):
            rows = []
            for key, text in zip(batch.column("text_id").to_pylist(), texts_of(batch)):
                found = {}
                for number, line in enumerate(plain_lines(text)):
                    if line not in found and (parsed := parse_line(line)):
                        found[line] = (key, number, *parsed)
                rows += found.values()
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["text_id", "line", "leaf", "slots"])

    rows = documents.select(text_key(F.col("text")).alias("text_id"), "text")
    return rows.mapInArrow(parse, "text_id long, line int, leaf long, slots array<int>")


def recurring_lines(documents: DataFrame, least: int = DOCUMENTS) -> DataFrame:
    """Lines of templates that at least ``least`` unlike documents have: ``text_id``, ``lines`` (their first numbers)."""
    lines = cut_lineage(parsed_lines(documents))
    crowded = lines.groupBy("leaf").count().filter(F.col("count") >= least).select("leaf")
    varied = F.transform(F.sequence(F.lit(0), F.size("slots") - 1), lambda free: F.xxhash64(
        "leaf", free, F.filter("slots", lambda slot, at: at != free)))
    templates = F.when(F.size("slots") > 1, varied).otherwise(F.array(F.xxhash64("leaf", F.lit(-1), "slots")))
    fitting = lines.join(crowded, "leaf").select("text_id", "line", F.explode(templates).alias("template"))
    often = cut_lineage(fitting.join(held_by(fitting, "text_id", least), "template").distinct())
    grouped = often.join(copy_groups(documents, often.select("text_id").distinct()), "text_id")
    return (grouped.join(held_by(grouped, "component", least), "template")
            .groupBy("text_id").agg(F.collect_set("line").alias("lines")))


def held_by(fitting: DataFrame, holder: str, least: int) -> DataFrame:
    """Templates with at least ``least`` different values of ``holder``."""
    return (fitting.select("template", holder).distinct().groupBy("template").count()
            .filter(F.col("count") >= least).select("template"))


def copy_groups(documents: DataFrame, texts: DataFrame) -> DataFrame:
    """Group of copies that each of these texts belongs to: ``text_id``, ``component``."""
    keyed = documents.select(F.col("doc_id").cast("long"), text_key(F.col("text")).alias("text_id"), "text")
    return text_classes(keyed, keyed.join(texts, "text_id", "left_semi")).select("text_id", "component")


def drop_recurring_lines(documents: DataFrame, least: int = DOCUMENTS) -> DataFrame:
    """Documents without their recurring lines; all columns stay, ``text`` holds what is left.

    Letter case makes no difference between lines, nor do numbers beside words.  A document of
    nothing but recurring lines is left with an empty text.  Lines that only copies of one
    document share stay, and so do blank lines.  Null and empty texts stay as they are, and so
    does every row.
    """
    names = documents.columns
    key, dropped = free_name(documents, "text_id"), free_name(documents, "lines")
    found = recurring_lines(documents, least).select(F.col("text_id").alias(key), F.col("lines").alias(dropped))
    joined = documents.withColumn(key, text_key(F.col("text"))).join(found, key, "left").drop(key)

    def strip(batches):
        for batch in small_batches(batches):
            texts = [without(text, set(lines)) if lines else text
                     for text, lines in zip(batch.column("text").to_pylist(), batch.column(dropped).to_pylist())]
            at = names.index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.string())).select(names)

    return joined.mapInArrow(strip, documents.schema)


def without(text: str, numbers: set[int]) -> str:
    """The text without the lines of these numbers and their repetitions."""
    lines = text.split("\n")
    plain = plain_lines(text)
    dropped = {plain[number] for number in numbers}
    return "\n".join(line for line, form in zip(lines, plain) if form not in dropped)


def stripped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Drop recurring lines from every document, and digest what is left."""
    documents = read_table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text", F.length("text").cast("long").alias("n_chars"))
    left = drop_recurring_lines(documents)
    return left.select("doc_id", F.coalesce("n_chars", F.lit(0)).alias("n_chars"),
                       F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_kept"),
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
