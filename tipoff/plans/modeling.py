"""Feature and model jobs: gold tables, pair inputs, per-league models and their evaluation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.operators import conform, features, lines, models, ratings, resolve, season, trials
from tipoff.plans.layers import FEED_TABLES, silver_table
from tipoff.session import cut_lineage
from tipoff.sources import feed
from tipoff.sources.tables import RAW_TABLES, TableSet, table_path

# Fitted models and checkpointed stage tables of this process, keyed by the
# session, the inputs' fingerprint and the settings: every model-backed report
# over the same tables reuses one set of fits, as a run does.
_FITTED: dict = {}


def input_fingerprint(spark: SparkSession, folder: str, names=RAW_TABLES) -> tuple:
    """Size, file count and modification time of each raw table, from the file system."""
    sc = spark.sparkContext
    conf = sc._jsc.hadoopConfiguration()
    out = []
    for name in names:
        path = sc._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            continue
        summary = fs.getContentSummary(path)
        out.append((name, summary.getLength(), summary.getFileCount(), fs.getFileStatus(path).getModificationTime()))
    return tuple(out)


class Stages:
    """Silver, rating and gold frames of one set of raw tables, each built once.

    The Elo fold and the wide team table are reused by many outputs, so they
    are materialised with a reliable checkpoint (not recomputed per use and
    safe against executor loss).  With ``run_dir``, game facts and quotes come
    from that run's silver layer instead of being conformed again.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, target_season: int = 2026,
                 tables: TableSet | None = None, holdout_season: int = 2025,
                 params: models.BlendParams = models.BlendParams(), run_dir: str | None = None):
        self.spark = spark
        self.run_dir = run_dir
        self.tables = tables or TableSet(spark, folder)
        self.target = target_season
        self.holdout = holdout_season
        self.params = params
        self._key = None
        if tables is None and folder is not None:
            self._key = (spark.sparkContext.applicationId, folder, input_fingerprint(spark, folder),
                         target_season, holdout_season, params)

    def reuse(self, name: str, build):
        """``build()`` once per inputs and settings in this session."""
        if self._key is None:
            return build()
        key = (self._key, name)
        if key not in _FITTED:
            _FITTED[key] = build()
        return _FITTED[key]

    @cached_property
    def facts(self) -> DataFrame:
        if self.run_dir:
            return silver_table(self.spark, self.run_dir, "game_fact")
        return conform.team_games(self.tables["regular_results"])

    @cached_property
    def elo(self) -> DataFrame:
        return self.reuse("elo", lambda: cut_lineage(ratings.elo_ratings(self.facts, with_seq=True)))

    @cached_property
    def heat(self) -> DataFrame:
        return ratings.rolling_heat(self.elo)

    @cached_property
    def season_end(self) -> DataFrame:
        return ratings.season_end_rating(self.elo)

    @cached_property
    def seed_nums(self) -> DataFrame:
        seeds = self.tables.optional("tourney_seeds")
        if seeds is None:
            return self.spark.createDataFrame([], "league string, season bigint, team_id bigint, seed_num bigint")
        return conform.seed_map(seeds)

    @cached_property
    def team(self) -> DataFrame:
        record = season.season_record(self.facts)
        eff = season.season_efficiency(self.facts)
        sos = ratings.schedule_strength(self.facts, self.season_end)
        snap = ratings.heat_snapshot(self.heat)
        ranks = season.ranking_consensus(self.tables["rankings"], self.tables["teams"]) \
            .select("season", "team_id", "ext_mean_rank", "ext_median_rank", "ext_best_rank", "ext_n_systems")
        quality = ratings.adjusted_quality(self.facts)
        return self.reuse("team", lambda: cut_lineage(features.team_season_features(
            record, eff, self.season_end, sos, snap, ranks.withColumn("league", F.lit(None)), quality)))

    @cached_property
    def parsed(self) -> DataFrame:
        return conform.parse_pair_ids(self.tables["requested_pairs"], self.tables["teams"])

    def lines_of(self, pairs: DataFrame) -> DataFrame | None:
        if any(self.tables.optional(name) is None for name in FEED_TABLES):
            return None
        if self.run_dir:
            id_map, consensus = (silver_table(self.spark, self.run_dir, n) for n in ("team_id_map", "line_consensus"))
        else:
            names = resolve.feed_team_names(*[self.tables[name] for name in FEED_TABLES])
            id_map = resolve.team_id_map(names, resolve.name_candidates(self.tables["teams"], self.tables["team_spellings"]))
            consensus = lines.line_consensus(feed.feed_lines(self.tables["feed_lines"]))
        return lines.latest_pair_line(pairs, lines.oriented_consensus(consensus, resolve.feed_id_map(id_map)))

    @cached_property
    def pair_features(self) -> DataFrame:
        return self.features_of(self.parsed.select("ID", "league", "season", "team_low", "team_high"))

    def features_of(self, pairs: DataFrame) -> DataFrame:
        return features.pair_features(pairs, self.team, self.seed_nums, self.lines_of(pairs))

    @cached_property
    def training(self) -> DataFrame:
        labels = conform.temporal_split(conform.pair_labels(self.tables["tourney_results"], self.target),
                                        self.holdout, self.target)
        return self.reuse("training", lambda: cut_lineage(
            features.pair_features(labels, self.team, self.seed_nums, None)))

    @cached_property
    def models(self) -> DataFrame:
        return self.reuse("models", lambda: cut_lineage(models.fit_models(self.training, self.params)))

    @cached_property
    def holdout_models(self) -> DataFrame:
        """Models of the leagues with holdout rows, fitted on the train split only."""
        held = self.training.where(F.col("split") == "holdout").select("league").distinct()
        known = self.training.where(F.col("split") == "train").join(held, "league", "left_semi")
        return self.reuse("holdout_models", lambda: cut_lineage(models.fit_models(known, self.params)))

    def prefit(self, holdout: bool = False) -> "Stages":
        """Fits the final, walk-forward and (optionally) holdout models side by side.

        Each is one job with a task per fit, so together they fill the cluster better.
        """
        self.training
        tasks = [lambda: self.models, lambda: self.walk_forward]
        if holdout:
            tasks.append(lambda: self.holdout_models)
        with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
            list(pool.map(lambda f: f(), tasks))
        return self

    @cached_property
    def walk_forward(self) -> DataFrame:
        return self.reuse("walk_forward", lambda: cut_lineage(trials.walk_forward(self.training, self.params)))

    @cached_property
    def knots(self) -> DataFrame:
        return self.reuse("knots", lambda: cut_lineage(models.isotonic_knots(self.walk_forward)))

    @cached_property
    def scored(self) -> DataFrame:
        return models.score_pairs(self.pair_features, self.models, self.knots, self.params)

    @cached_property
    def predictions(self) -> DataFrame:
        from tipoff.operators.evaluation import complete_predictions
        return complete_predictions(self.tables["requested_pairs"], self.scored)


def gold_features(spark: SparkSession, folder: str) -> DataFrame:
    return Stages(spark, folder).team


def pair_features(spark: SparkSession, folder: str) -> DataFrame:
    return Stages(spark, folder).pair_features


def training_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return Stages(spark, folder).training


def feature_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return features.feature_completeness(Stages(spark, folder).pair_features)


def boosted_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return models.model_fit_summary(Stages(spark, folder).models, "trees")


def logistic_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return models.model_fit_summary(Stages(spark, folder).models, "logistic")


def ensemble_blend(spark: SparkSession, folder: str) -> DataFrame:
    st = Stages(spark, folder)
    scored = models.blend_scores(st.pair_features, st.models, st.params, out="blended")
    return scored.select("league", "season", "team_low", "team_high", "blended")


def walk_forward_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return Stages(spark, folder).walk_forward


def tournament_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Past brackets as forecast by models of earlier seasons, set against what happened."""
    from tipoff.operators import brackets
    st = Stages(spark, folder)
    seeds = st.tables["tourney_seeds"]
    low = brackets.seed_nodes(seeds).where(F.col("season").isin(*models.FOLD_SEASONS)).select(
        "league", "season", F.col("team_id").alias("team_low")).distinct()
    # A bracket has at most 68 teams, so its pairs are few whatever the size of the tables.
    pairs = low.join(low.withColumnRenamed("team_low", "team_high"), ["league", "season"]).where("team_low < team_high")
    asked = features.pair_features(pairs, st.team, st.seed_nums, None)
    chances = trials.walk_forward(st.training, st.params, asked=asked).select(
        "league", F.col("fold_season").alias("season"), "team_low", "team_high", F.col("raw_pred").alias("Pred"))
    return brackets.tournament_replay(seeds, st.tables["tourney_slots"], st.tables["tourney_results"], chances)


def isotonic_calibration(spark: SparkSession, folder: str) -> DataFrame:
    return Stages(spark, folder).knots


def score_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return Stages(spark, folder).prefit().scored


def complete_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return Stages(spark, folder).prefit().predictions


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    return models.feature_importance(Stages(spark, folder).models)


def cv_brier_of(walk: DataFrame) -> DataFrame:
    """Per league and fold: n and Brier of raw predictions; plus the unweighted mean per league."""
    y = F.col("target_low_wins")
    folds = walk.groupBy("league", "fold_season").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.pow(F.col("raw_pred") - y, 2)).alias("brier"))
    mean = folds.groupBy("league").agg(F.lit(None).cast("bigint").alias("fold_season"),
                                       F.sum("n").cast("bigint").alias("n"), F.avg("brier").alias("brier"))
    return folds.unionByName(mean)


def cv_brier(spark: SparkSession, folder: str) -> DataFrame:
    st = Stages(spark, folder)
    out = cv_brier_of(st.walk_forward)
    leagues = st.training.select("league").distinct()
    missing = leagues.join(out.select("league").distinct(), "league", "left_anti").select(
        "league", F.lit(None).cast("bigint").alias("fold_season"), F.lit(0).cast("bigint").alias("n"),
        F.lit(1.0).alias("brier"))
    return out.unionByName(missing)


def feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Walk-forward Brier of the blended model without each input, against all inputs."""
    st = Stages(spark, folder)
    return cut_lineage(trials.feature_ablation(st.training, st.params))


def grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Walk-forward Brier of every tree setting of the grid, the best one of each league marked."""
    return cut_lineage(trials.grid_search(Stages(spark, folder).training))


def model_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per league: row counts, model type, calibration flag, CV and holdout Brier."""
    return model_summary_of(Stages(spark, folder).prefit(holdout=True))


def model_summary_of(st: Stages) -> DataFrame:
    tr, complete = st.training, F.lit(True)
    for n in models.FEATURE_NAMES:
        complete = complete & F.col(n).isNotNull()
    counts = tr.groupBy("league").agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "holdout").alias("n_holdout"),
        F.count_if((F.col("split") == "train") & complete).alias("n_train_complete"))
    scored_n = st.parsed.groupBy("league").agg(F.count(F.lit(1)).alias("n_scored"))
    cv = cv_brier_of(st.walk_forward).where(F.col("fold_season").isNull()).select("league", F.col("brier").alias("cv_brier"))
    calibrated = st.knots.select("league").distinct().withColumn("calibrated", F.lit(True))
    types = st.models.select("league", F.when(F.col("trees").isNotNull(), "blend").otherwise("none").alias("model_type"))
    hold = holdout_forecasts(st).groupBy("league").agg(F.avg(F.pow(F.col("p") - F.col("target_low_wins"), 2)).alias("holdout_brier"))
    return (counts.join(scored_n, "league", "left").join(types, "league", "left").join(calibrated, "league", "left")
            .join(cv, "league", "left").join(hold, "league", "left")
            .select("league", "n_train", "n_holdout", F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
                    "n_train_complete", F.coalesce("model_type", F.lit("none")).alias("model_type"),
                    F.coalesce("calibrated", F.lit(False)).alias("calibrated"), "cv_brier", "holdout_brier"))


def holdout_forecasts(st: Stages) -> DataFrame:
    """Holdout pairs with ``p``, calibrated and clipped, from models and folds before the holdout season."""
    hold = st.training.where(F.col("split") == "holdout")
    knots = models.isotonic_knots(st.walk_forward.where(F.col("fold_season") < st.holdout))
    scored = models.calibrate(models.blend_scores(hold, st.holdout_models, st.params), knots)
    return scored.withColumn("p", models.seed_clip(F.col("calibrated"), F.col("seed_low"), F.col("seed_high")))


def prediction_id_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the scored predictions against the request (empty for a sound run)."""
    from tipoff.operators.checks import prediction_id_diff as diff
    st = Stages(spark, folder)
    return diff(st.tables["requested_pairs"], st.predictions)


def run_health(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    from tipoff.operators import checks
    from tipoff.operators.matchups import run_health as dashboard
    from tipoff.plans.feed import mapping_summary
    from tipoff.plans.layout import new_run_id
    st = Stages(spark, folder)
    return dashboard(run_id or new_run_id("health"), mapping_summary(spark, folder),
                     features.feature_completeness(st.pair_features), checks.prediction_contract(st.predictions))


def head_to_head(spark: SparkSession, folder: str, asked: DataFrame) -> DataFrame:
    """Side-by-side comparison of asked (league, season, team_a, team_b) rows, with both win chances.

    A season that the final model has learned from is forecast by a model of earlier seasons
    only, so a chance never repeats a known result; it is 0.5 where too few seasons came before.
    """
    from tipoff.operators.brackets import directed_probability
    from tipoff.operators.matchups import head_to_head as compare
    st = Stages(spark, folder)
    low, high = F.least("team_a", "team_b"), F.greatest("team_a", "team_b")
    pairs = asked.where(F.col("team_a") != F.col("team_b")).select(
        F.concat_ws("_", "season", low, high).alias("ID"), "league", "season", low.alias("team_low"), high.alias("team_high")).distinct()
    learned = sorted(r[0] for r in st.training.select("season").distinct().collect())
    inputs, known = st.features_of(pairs), F.col("season").isin(learned)
    past = trials.walk_forward(st.training, st.params, tuple(learned), asked=inputs.where(known)).select(
        F.concat_ws("_", "fold_season", "team_low", "team_high").alias("ID"), F.col("raw_pred").alias("Pred"))
    chances = past.unionByName(models.score_pairs(inputs.where(~known), st.models, st.knots, st.params))
    scored = pairs.select("ID").join(chances, "ID", "left").fillna(0.5, subset=["Pred"])
    probs = directed_probability(conform.parse_pair_ids(scored, st.tables["teams"]),
                                 asked.select("season", "team_a", "team_b").distinct())
    return compare(asked, st.team, st.seed_nums, probs)


def pair_trace(spark: SparkSession, folder: str, ids: DataFrame) -> DataFrame:
    from tipoff.operators.matchups import pair_trace as trace
    st = Stages(spark, folder).prefit()
    inputs = st.pair_features
    # Both the trace and the predictions read the inputs.
    st.pair_features = st.reuse("pair_features", lambda: cut_lineage(inputs))
    raw = st.tables.optional("feed_lines")
    if raw is not None:
        names = resolve.feed_team_names(st.tables["feed_games"], st.tables["feed_team_games"], raw)
        cands = resolve.name_candidates(st.tables["teams"], st.tables["team_spellings"])
        quotes = resolve.conform_feed_lines(feed.feed_lines(raw), resolve.feed_id_map(resolve.team_id_map(names, cands)))
    else:
        quotes = spark.createDataFrame([], "game_id bigint, provider string, season bigint, game_date date, "
                                           "team_low bigint, team_high bigint, spread double, over_under double")
    return trace(ids, st.parsed, st.tables["teams"], st.team, st.pair_features, quotes, st.predictions)
