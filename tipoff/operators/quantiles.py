"""Exact quantiles of tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.session import cut_lineage


def exact_quantiles(values: DataFrame, key: str, value: str, shares: tuple[float, ...]) -> DataFrame:
    """Linearly interpolated quantiles per key: (key, quantiles), the latter in the order of ``shares``.

    Equal values are counted before anything is moved.  The counts are dealt out by ranges of
    values, so that sums over whole partitions say which one holds a wanted rank; no task sees
    all values of a key.  Null values are left out, and so are keys without any other; a null
    key is a key.
    """
    counts = values.where(F.col(value).isNotNull()).select(F.struct(F.col(key)).alias("key"), F.col(value).alias("value")) \
        .groupBy("key", "value").agg(F.count(F.lit(1)).alias("n"))
    ranged = cut_lineage(counts.repartitionByRange("key", "value").withColumn("part", F.spark_partition_id()))
    parts = ranged.groupBy("key", "part").agg(F.sum("n").alias("held"))
    before = F.sum("held").over(Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("held").over(Window.partitionBy("key"))
    wanted = F.explode(F.array(*[F.struct(F.lit(i).alias("place"), F.lit(share).alias("share")) for i, share in enumerate(shares)]))
    asked = (parts.select("key", "part", "held", F.coalesce(before, F.lit(0)).alias("before"), total.alias("total"))
             .withColumn("ask", wanted).withColumn("rank", F.col("ask.share") * (F.col("total") - 1))
             .select("key", "part", "before", F.col("ask.place").alias("place"), "rank", F.explode(
                 F.array_distinct(F.array(F.floor("rank"), F.ceil("rank")))).alias("row"), "held")
             .where((F.col("row") >= F.col("before")) & (F.col("row") < F.col("before") + F.col("held"))))
    # Only partitions with a wanted rank are sorted, each by itself.
    found = asked.select("key", "part").distinct()
    upto = F.sum("n").over(Window.partitionBy("key", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    placed = ranged.join(found, ["key", "part"], "left_semi").withColumn("upto", upto)
    hits = (placed.join(asked, ["key", "part"])
            .where((F.col("row") < F.col("before") + F.col("upto")) & (F.col("row") >= F.col("before") + F.col("upto") - F.col("n"))))
    low, high = F.min_by("value", "row"), F.max_by("value", "row")
    each = hits.groupBy("key", "place").agg((low + (high - low) * (F.first("rank") - F.min("row"))).alias("quantile"))
    return (each.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("place", "quantile"))).alias("sorted"))
            .select(F.col(f"key.{key}").alias(key), F.col("sorted.quantile").alias("quantiles")))
