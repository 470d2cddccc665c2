"""Model jobs: preprocessing, training, scoring, evaluation, importance and segments.

The model folder (default: ``models/<table folder>`` under the shared folder) holds
both classifiers with their statistics and threshold, the held-out scores, the
importance ranking and the decile and lift results that dashboards read back.  Every
training run has folders of its own and then becomes the current one, so results
handed out earlier stay readable.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import nan_to_null
from churnscope.ml import models as M
from churnscope.ml import preprocess as PP
from churnscope.ml import segments as SG
from churnscope.ml.artifacts import stored_evaluations
from churnscope.operators import profiles as P
from churnscope.operators.evaluation import auc_by_group, retention_lift
from churnscope.operators.exports import cumulative_lift
from churnscope.plans.maintenance import load_customer_segments_into
from churnscope.plans.profiles import feature_state, profiles_table
from churnscope.plans.warehouse import feature_table
from churnscope.session import job_dir, location_key
from churnscope.sources.sinks import write_json_record, write_report
from churnscope.sources.versioned import VersionedTable
from churnscope.sources.warehouse import read_table

DEFAULT_SEED = 42


def default_model_dir(spark: SparkSession, location: str) -> str:
    """Model folder of the tables under ``location``, inside the shared folder."""
    return f"{job_dir(spark, 'models')}/{location_key(location)}"


def default_score_log(spark: SparkSession, location: str, model_dir: str | None = None, name: str = "score_log") -> str:
    """Score log of a model folder; customers of the warehouse have one of their own."""
    return f"{model_dir or default_model_dir(spark, location)}/{name}"


def _engineered(spark: SparkSession, location: str) -> tuple[DataFrame, float | None]:
    clean = profiles_table(spark, location)
    threshold = P.high_spender_threshold(clean)
    return P.engineer_features(clean, threshold), threshold


def fit_preprocessor(spark: SparkSession, location: str, model_dir: str | None = None) -> DataFrame:
    """Preprocessing statistics fitted on every customer of the engineered table.

    They are saved with the high-spender threshold under the model folder, where
    ``preprocess_features`` finds them.
    """
    base = model_dir or default_model_dir(spark, location)
    # the threshold, the medians and the moments each read the cleaned rows
    clean = profiles_table(spark, location).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        threshold = P.high_spender_threshold(clean)
        stats = spark.createDataFrame(
            PP.fit_preprocessor(P.engineer_features(clean, threshold)).collect(), PP.STATS_SCHEMA
        )
        state = spark.createDataFrame([(threshold,)], "high_spender_threshold double").coalesce(1)
        feature_state(spark, base).commit(state)
        return VersionedTable(spark, f"{base}/preprocessor").commit(stats.coalesce(1))
    finally:
        clean.unpersist()


def _saved_preprocessor(spark: SparkSession, location: str, model_dir: str | None) -> tuple[list, float | None]:
    """The saved statistics and high-spender threshold; they are fitted first if there are none."""
    base = model_dir or default_model_dir(spark, location)
    saved = VersionedTable(spark, f"{base}/preprocessor").read()
    if saved is None:
        saved = fit_preprocessor(spark, location, model_dir)
    return saved.collect(), feature_state(spark, base).read().first()["high_spender_threshold"]


def preprocess_features(spark: SparkSession, location: str, model_dir: str | None = None) -> DataFrame:
    """All customers of the wide extract encoded as the 27 model inputs with the saved statistics."""
    saved, threshold = _saved_preprocessor(spark, location, model_dir)
    return PP.preprocess(P.engineer_features(profiles_table(spark, location), threshold), saved)


def _warehouse_customers(spark: SparkSession, location: str, threshold: float | None) -> DataFrame:
    """The churn feature table with the derived features that the wide extract gets, NaN as NULL."""
    features = feature_table(spark, location)
    doubles = [name for name, kind in features.dtypes if kind == "double"]
    return P.engineer_features(features.withColumns({c: nan_to_null(F.col(c)) for c in doubles}), threshold)


def encode_warehouse_customers(spark: SparkSession, location: str, model_dir: str | None = None) -> DataFrame:
    """The warehouse's customers as model inputs, so that a model trained on the wide extract can score them.

    Statistics and threshold are those saved from the extract; nothing is
    fitted on the warehouse, so a customer's row does not depend on the others.
    """
    saved, threshold = _saved_preprocessor(spark, location, model_dir)
    return PP.preprocess(_warehouse_customers(spark, location, threshold), saved)


def holdout_split(spark: SparkSession, location: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train or test side of every customer, 80% / 20%, from a seeded hash of the id."""
    return M.holdout_split(profiles_table(spark, location), seed)


def _train_side(spark: SparkSession, location: str, seed: int):
    """Split, then fit the threshold and the statistics on the training side only."""
    clean = profiles_table(spark, location)
    split = M.holdout_split(clean, seed)
    # the threshold, the statistics and the fit all read these rows
    clean = clean.join(split, "customer_id").persist(StorageLevel.MEMORY_AND_DISK)
    train_clean = clean.filter(F.col("split") == "train").drop("split")
    threshold = P.high_spender_threshold(train_clean)
    engineered = P.engineer_features(clean, threshold)
    train = engineered.filter(F.col("split") == "train").drop("split")
    test = engineered.filter(F.col("split") == "test").drop("split")
    stats = PP.fit_preprocessor(train).collect()
    return train, test, stats, threshold, clean


def _train(spark: SparkSession, location: str, kinds: list[str], seed: int, model_dir: str | None) -> dict[str, DataFrame]:
    """Fit each classifier in ``kinds`` on one prepared training side; held-out scores per kind.

    The split, the high-spender threshold and the preprocessing statistics
    are fitted once on the training rows and shared by every classifier.
    """
    train, test, stats, threshold, cached = _train_side(spark, location, seed)
    base = model_dir or default_model_dir(spark, location)
    out = {}
    try:
        encoded = PP.preprocess(train, stats)
        for kind in kinds:
            model = M.fit_model(encoded, stats, threshold, kind, seed)
            path = f"{base}/{kind}/models/{uuid.uuid4().hex}"
            model.save(path)
            scored = model.score(test).select("customer_id", F.col("churned").cast("int"), "churn_probability")
            out[kind] = _runs(spark, base, kind).commit(scored, {"model": path})
    finally:
        cached.unpersist()
    return out


def train_boosted_trees(
    spark: SparkSession, location: str, seed: int = DEFAULT_SEED, model_dir: str | None = None
) -> DataFrame:
    """Fit the boosted-tree classifier on training customers; held-out probabilities."""
    return _train(spark, location, [M.BOOSTED_TREES], seed, model_dir)[M.BOOSTED_TREES]


def train_logistic(spark: SparkSession, location: str, seed: int = DEFAULT_SEED, model_dir: str | None = None) -> DataFrame:
    """Fit the logistic baseline on training customers; held-out probabilities."""
    return _train(spark, location, [M.LOGISTIC], seed, model_dir)[M.LOGISTIC]


def _runs(spark: SparkSession, base: str, kind: str) -> VersionedTable:
    """Held-out scores of the training runs; each commit names the folder of its model."""
    return VersionedTable(spark, f"{base}/{kind}/runs")


def _model_path(spark: SparkSession, location: str, kind: str, model_dir: str | None, seed: int) -> str:
    """Folder of the current ``kind`` model for ``location``; trains one first when there is none."""
    base = model_dir or default_model_dir(spark, location)
    if not _runs(spark, base, kind).current_info():
        _train(spark, location, [kind], seed, base)
    return _runs(spark, base, kind).current_info()["model"]


def log_scores(scored: DataFrame, log: str, model_version: str) -> None:
    """Put customer_id and churn_probability into the score log at ``log``, in place of an earlier run of this version."""
    run = scored.select(
        "customer_id", "churn_probability", F.lit(model_version).alias("model_version"), F.localtimestamp().alias("scored_at")
    )
    VersionedTable(scored.sparkSession, log).commit(run, {"model_version": model_version})


def _store_scores(spark: SparkSession, model: M.TrainedModel, engineered: DataFrame, path: str, log: str) -> DataFrame:
    """Score engineered customers, write the result below ``path`` and add it to the log."""
    out = f"{path}/scores/{uuid.uuid4().hex}"
    M.scores_with_tiers(model.score(engineered)).write.parquet(out)
    stored = spark.read.parquet(out)
    log_scores(stored, log, model.version)
    return stored


def score_customers(
    spark: SparkSession,
    location: str,
    model_dir: str | None = None,
    score_log: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score every customer with the current boosted-tree model and tier them.

    The model is trained first when its folder is empty.  Scores are joined
    by customer_id; the run is added to a score log (customer_id,
    churn_probability, model_version, scored_at) under the model's own version.
    """
    path = _model_path(spark, location, M.BOOSTED_TREES, model_dir, seed)
    model = M.load_model(spark, path)
    engineered = P.engineer_features(profiles_table(spark, location), model.high_spender_threshold)
    return _store_scores(spark, model, engineered, path, score_log or default_score_log(spark, location, model_dir))


def score_warehouse_customers(
    spark: SparkSession,
    location: str,
    model_dir: str | None = None,
    score_log: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Scheduled scoring of the warehouse's customers with the saved boosted-tree model.

    The run goes to the score log, from which the lift and campaign reports read it
    (their argument ``score_log``); repeating it with the same model replaces its rows.
    """
    path = _model_path(spark, location, M.BOOSTED_TREES, model_dir, seed)
    model = M.load_model(spark, path)
    customers = _warehouse_customers(spark, location, model.high_spender_threshold)
    stored = _store_scores(spark, model, customers, path, score_log or default_score_log(spark, location, model_dir, "warehouse_score_log"))
    return stored.withColumn("model_version", F.lit(model.version))


def auc_roc(spark: SparkSession, location: str, seed: int = DEFAULT_SEED, model_dir: str | None = None) -> DataFrame:
    """Held-out ROC area of the boosted trees, the logistic baseline and the rule score."""
    base = model_dir or default_model_dir(spark, location)
    held_out = _train(spark, location, [M.BOOSTED_TREES, M.LOGISTIC], seed, base)
    trees, logistic = held_out[M.BOOSTED_TREES], held_out[M.LOGISTIC]
    rule = P.rule_risk_score(profiles_table(spark, location)).select("customer_id", F.col("rule_score").alias("churn_probability"))
    rule_test = trees.select("customer_id", "churned").join(rule, "customer_id")
    scored = (
        trees.withColumn("model", F.lit("boosted_trees"))
        .unionByName(logistic.withColumn("model", F.lit("logistic")))
        .unionByName(rule_test.withColumn("model", F.lit("rule")))
    )
    return auc_by_group(scored, group_cols=["model"]).select(
        "model", F.col("n_scored").alias("n_test"), "n_churners", "auc"
    ).orderBy("model")


def feature_importance(
    spark: SparkSession, location: str, model_dir: str | None = None, out: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """The boosted-tree model's inputs ranked by importance; written as CSV."""
    path = _model_path(spark, location, M.BOOSTED_TREES, model_dir, seed)
    ranking = M.feature_importance(M.load_model(spark, path))
    write_report(ranking, out or f"{path}/feature_importance/{uuid.uuid4().hex}")
    return ranking


def top_features(spark: SparkSession, location: str, k: int = 15, model_dir: str | None = None) -> DataFrame:
    """The ``k`` most important model inputs."""
    ranking = feature_importance(spark, location, model_dir)
    return ranking.filter(F.col("rank") <= k).orderBy("rank").select("feature", "importance")


def decile_table(scored: DataFrame) -> DataFrame:
    """Churn rate and cumulative lift per score decile of a scored set."""
    return cumulative_lift(scored)


def train_churn_models(
    spark: SparkSession, location: str, seed: int = DEFAULT_SEED, model_dir: str | None = None,
    value_per_churner: float = 1000.0,
) -> DataFrame:
    """The training module as one job: every model artefact saved for export.

    Splits, fits both classifiers on the training side, evaluates them on the
    held-out side, ranks the boosted-tree inputs, and stores the held-out
    decile table and targeting-lift record.  Returns the evaluation table.
    """
    base = model_dir or default_model_dir(spark, location)
    out = f"{base}/results/{uuid.uuid4().hex}"
    evaluation = auc_roc(spark, location, seed, base)
    feature_importance(spark, location, base, f"{out}/feature_importance", seed)
    held_out = _runs(spark, base, M.BOOSTED_TREES).read()
    write_report(decile_table(held_out), f"{out}/decile_lift_table")
    write_json_record(retention_lift(held_out, 0.2, value_per_churner), f"{out}/retention_lift")
    return stored_evaluations(spark, base).commit(evaluation.coalesce(1), {"results": out})


def segment_customers(
    spark: SparkSession, location: str, n_clusters: int = 5, seed: int = DEFAULT_SEED, model_dir: str | None = None,
    segment_table: str | None = None,
) -> DataFrame:
    """Cluster customers into named behavioural segments; save centres and load the assignments."""
    # the medians, the moments, the clustering and the assignment all read these rows
    clean = profiles_table(spark, location).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        engineered = P.engineer_features(clean, P.high_spender_threshold(clean))
        assignments, centres = SG.segment_customers(engineered, n_clusters, seed)
        base = model_dir or default_model_dir(spark, location)
        VersionedTable(spark, f"{base}/segment_centres").commit(centres.coalesce(1))
        out = f"{base}/segment_assignments/{uuid.uuid4().hex}"
        assignments.write.parquet(out)
    finally:
        clean.unpersist()
    stored = spark.read.parquet(out)
    load_time = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    load_customer_segments_into(spark, segment_table or f"{base}/customer_segments", stored, load_time)
    return stored


def label_segments(spark: SparkSession, location: str) -> DataFrame:
    """Business names and tactics for the stored segment ids."""
    engineered, _ = _engineered(spark, location)
    return SG.label_segments(read_table(spark, location, "customer_segments"), engineered)
