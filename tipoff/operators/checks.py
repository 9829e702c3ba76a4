"""Data checks: input contracts, freshness, feed arrival and prediction-table audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.operators.quantiles import exact_quantiles

# Stored column lists of the datasets a run requires.
REQUIRED_COLUMNS = {
    "teams": ["TeamID", "League", "TeamName", "FirstD1Season", "LastD1Season"],
    "team_spellings": ["TeamNameSpelling", "TeamID"],
    "regular_results": [
        "League", "Season", "DayNum", "WTeamID", "WScore", "LTeamID", "LScore", "WLoc", "NumOT",
        "WFGM", "LFGM", "WFGA", "LFGA", "WFGM3", "LFGM3", "WFGA3", "LFGA3", "WFTM", "LFTM",
        "WFTA", "LFTA", "WOR", "LOR", "WDR", "LDR", "WAst", "LAst", "WTO", "LTO", "WStl", "LStl",
        "WBlk", "LBlk", "WPF", "LPF",
    ],
    "tourney_results": ["League", "Season", "DayNum", "WTeamID", "WScore", "LTeamID", "LScore", "WLoc", "NumOT"],
    "rankings": ["Season", "RankingDayNum", "SystemName", "TeamID", "OrdinalRank"],
    "requested_pairs": ["ID", "Pred"],
}

SCHEMA_REPORT = "dataset string, exists boolean, missing_columns array<string>, rows bigint, passed boolean"


class ContractViolation(RuntimeError):
    """Raised after the validation report is written when an input fails its contract."""


def schema_report(spark: SparkSession, frames: dict[str, DataFrame | None],
                  required: dict[str, list[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per required dataset: exists, missing columns, rows, passed.

    Only per-dataset counts reach the driver; the report is a tiny table.
    """
    rows = []
    for name, columns in required.items():
        df = frames.get(name)
        if df is None:
            rows.append((name, False, sorted(columns), 0, False))
            continue
        missing = sorted(c for c in columns if c not in df.columns)
        n = df.count()
        rows.append((name, True, missing, n, not missing and n > 0))
    return spark.createDataFrame(rows, SCHEMA_REPORT)


def enforce(report: DataFrame, report_path: str) -> DataFrame:
    """Write the report, then fail if any dataset failed."""
    report.coalesce(1).write.mode("overwrite").json(report_path)
    failed = [r["dataset"] for r in report.where(~F.col("passed")).select("dataset").collect()]
    if failed:
        raise ContractViolation(f"input contracts failed for: {', '.join(failed)}")
    return report


def freshness_check(requested: DataFrame, target_season: int = 2026) -> DataFrame:
    """Newest season among the requested ids against the target season."""
    season = F.substring_index(F.col("ID"), "_", 1).try_cast("bigint")
    agg = requested.agg(F.max(season).alias("newest_season"))
    return agg.select("newest_season", F.lit(target_season).cast("bigint").alias("target_season"),
                      F.coalesce(F.col("newest_season") >= target_season, F.lit(False)).alias("passed"))


def daily_feed_check(slice_rows: DataFrame) -> DataFrame:
    """Advisory per-dataset arrival check of a daily slice; severity is always ``warn``."""
    spark = slice_rows.sparkSession
    expected = spark.createDataFrame([("games",), ("lines",)], "dataset string")
    counts = slice_rows.groupBy("dataset").agg(F.count(F.lit(1)).alias("rows"))
    out = expected.join(counts, "dataset", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return out.select("dataset", rows.alias("rows"), (rows > 0).alias("passed"),
                      F.lit("warn").alias("severity"))


WELL_FORMED_ID = r"^[0-9]+_[0-9]+_[0-9]+$"


def prediction_contract(preds: DataFrame) -> DataFrame:
    """Malformed, reversed and duplicate ids; null, NaN and out-of-range probabilities.

    Per-id partial sums are taken first (one shuffle on ID with map-side
    combine), then a global aggregate folds them into one row.
    """
    p = F.col("Pred")
    ok_id = F.col("ID").rlike(WELL_FORMED_ID)
    parts = F.split(F.col("ID"), "_")
    reversed_ = ok_id & (F.get(parts, 1).try_cast("decimal(38,0)") >= F.get(parts, 2).try_cast("decimal(38,0)"))
    valid = p.isNotNull() & ~F.isnan(p)
    per_id = preds.groupBy("ID").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~ok_id | F.col("ID").isNull()).alias("malformed"),
        F.count_if(F.coalesce(reversed_, F.lit(False))).alias("reversed"),
        F.count_if(p.isNull()).alias("null_pred"),
        F.count_if(p.isNotNull() & F.isnan(p)).alias("nan_pred"),
        F.count_if(valid & ((p < 0) | (p > 1))).alias("out_of_range"),
        F.min(F.when(valid, p)).alias("lo"), F.max(F.when(valid, p)).alias("hi"),
        F.sum(F.when(valid, p)).alias("total"), F.count(F.when(valid, p)).alias("valid"),
    )
    agg = per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("malformed"), F.lit(0)).cast("bigint").alias("malformed"),
        F.coalesce(F.sum("reversed"), F.lit(0)).cast("bigint").alias("reversed"),
        F.count_if(F.col("n") > 1).alias("duplicate_ids"),
        F.coalesce(F.sum("null_pred"), F.lit(0)).cast("bigint").alias("null_pred"),
        F.coalesce(F.sum("nan_pred"), F.lit(0)).cast("bigint").alias("nan_pred"),
        F.coalesce(F.sum("out_of_range"), F.lit(0)).cast("bigint").alias("out_of_range"),
        F.min("lo").alias("min_pred"), F.max("hi").alias("max_pred"),
        F.try_divide(F.sum("total"), F.sum("valid")).alias("mean_pred"),
    )
    return agg


def prediction_id_diff(requested: DataFrame, preds: DataFrame) -> DataFrame:
    """Ids only in the predictions (``extra``) or only in the request (``missing``)."""
    r = requested.select("ID").distinct().withColumn("_r", F.lit(True))
    p = preds.select("ID").distinct().withColumn("_p", F.lit(True))
    both = r.join(p, "ID", "full")
    return both.where(F.col("_r").isNull() | F.col("_p").isNull()).select(
        "ID", F.when(F.col("_r").isNull(), "extra").otherwise("missing").alias("side"))


def table_profile(parsed: DataFrame) -> DataFrame:
    """Rows, season range and the distribution of Pred per league and overall."""
    p = F.col("Pred")
    scoped = parsed.withColumn("in_scope", F.explode(F.array(
        F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("league")),
        F.struct(F.lit("league").alias("scope"), F.col("league")))))
    agg = scoped.groupBy("in_scope").agg(
        F.count(F.lit(1)).alias("rows"), F.min("season").alias("min_season"),
        F.max("season").alias("max_season"), F.count(p).alias("non_null"),
        F.count_if(p.isNull()).alias("nulls"), F.avg(p).alias("mean"),
        F.stddev_samp(p).alias("stddev"), F.min(p).alias("min"), F.max(p).alias("max"),
    )
    quartiles = exact_quantiles(scoped, "in_scope", "Pred", (0.25, 0.5, 0.75))
    # An empty table still has its total row.
    total = parsed.sparkSession.range(1).select(F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("league")).alias("in_scope"))
    every = agg.select("in_scope").unionByName(total).distinct()
    return every.join(agg, "in_scope", "left").join(quartiles, "in_scope", "left").select(
        "in_scope.scope", "in_scope.league", F.coalesce("rows", F.lit(0)).alias("rows"), "min_season", "max_season",
        F.coalesce("non_null", F.lit(0)).alias("non_null"), F.coalesce("nulls", F.lit(0)).alias("nulls"), "mean",
        F.when(F.col("non_null") >= 2, F.col("stddev")).alias("stddev"), "min",
        F.col("quantiles")[0].alias("q25"), F.col("quantiles")[1].alias("median"), F.col("quantiles")[2].alias("q75"), "max")


def confidence_tails(preds: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest and ``n`` lowest predictions, ties by ID (top-k, no full sort)."""
    valid = preds.where(F.col("Pred").isNotNull())
    high = valid.orderBy(F.col("Pred").desc(), F.col("ID")).limit(n)
    low = valid.orderBy(F.col("Pred").asc(), F.col("ID")).limit(n)

    def ranked(df, tail):
        from pyspark.sql import Window
        order = F.col("Pred").desc() if tail == "high" else F.col("Pred").asc()
        w = Window.partitionBy(F.lit(tail)).orderBy(order, F.col("ID"))
        return df.select(F.lit(tail).alias("tail"), F.row_number().over(w).cast("bigint").alias("rank"),
                         "ID", "Pred")

    return ranked(high, "high").unionByName(ranked(low, "low"))


# Audit of a prediction table, as DuckDB SQL over `requested_pairs`.
PREDICTION_CONTRACT_SQL = """
WITH p AS (SELECT ID, Pred, regexp_full_match(ID, '[0-9]+_[0-9]+_[0-9]+') AS ok FROM requested_pairs),
ids AS (SELECT ID, count(*) AS n FROM p GROUP BY ID)
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE ID IS NULL OR NOT ok) AS BIGINT) AS malformed,
       CAST(count(*) FILTER (WHERE ok AND CAST(split_part(ID, '_', 2) AS DECIMAL(38,0))
                                       >= CAST(split_part(ID, '_', 3) AS DECIMAL(38,0))) AS BIGINT) AS reversed,
       (SELECT CAST(count(*) AS BIGINT) FROM ids WHERE n > 1) AS duplicate_ids,
       CAST(count(*) FILTER (WHERE Pred IS NULL) AS BIGINT) AS null_pred,
       CAST(count(*) FILTER (WHERE isnan(Pred)) AS BIGINT) AS nan_pred,
       CAST(count(*) FILTER (WHERE NOT isnan(Pred) AND (Pred < 0 OR Pred > 1)) AS BIGINT) AS out_of_range,
       min(Pred) FILTER (WHERE NOT isnan(Pred)) AS min_pred,
       max(Pred) FILTER (WHERE NOT isnan(Pred)) AS max_pred,
       avg(Pred) FILTER (WHERE NOT isnan(Pred)) AS mean_pred
FROM p
"""

# Newest requested season against 2026.
FRESHNESS_CHECK_SQL = """
SELECT max(TRY_CAST(split_part(ID, '_', 1) AS BIGINT)) AS newest_season, CAST(2026 AS BIGINT) AS target_season,
       coalesce(max(TRY_CAST(split_part(ID, '_', 1) AS BIGINT)) >= 2026, false) AS passed
FROM requested_pairs
"""

# Ten highest and ten lowest predictions.
CONFIDENCE_TAILS_SQL = """
SELECT * FROM (
  SELECT 'high' AS tail, CAST(row_number() OVER (ORDER BY Pred DESC, ID) AS BIGINT) AS rank, ID, Pred
  FROM requested_pairs WHERE Pred IS NOT NULL)
WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'low' AS tail, CAST(row_number() OVER (ORDER BY Pred ASC, ID) AS BIGINT) AS rank, ID, Pred
  FROM requested_pairs WHERE Pred IS NOT NULL)
WHERE rank <= 10
"""
