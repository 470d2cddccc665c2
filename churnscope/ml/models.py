"""Churn classifiers on MLlib: boosted trees, the logistic baseline, scoring and importance.

A trained model is a folder holding the MLlib pipeline, the preprocessing
statistics and the high-spender threshold of the feature step, so scoring
later (in batch or in a stream) encodes customers exactly as in training.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import risk_tier
from churnscope.ml.preprocess import STATS_SCHEMA, model_inputs, preprocess

BOOSTED_TREES = "boosted_trees"
LOGISTIC = "logistic"


def holdout_split(df: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """customer_id and 'train' or 'test', decided by a seeded hash of the id alone.

    The side of an id does not depend on partitioning, row order or the
    other rows, so every job that splits the same customers agrees.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("customer_id")), F.lit(1_000_000))
    return df.select(
        "customer_id", F.when(bucket < int(test_share * 1_000_000), "test").otherwise("train").alias("split")
    )


@dataclass(frozen=True)
class TrainedModel:
    """A fitted pipeline with the state needed to score new customers."""

    pipeline: PipelineModel
    stats: list
    high_spender_threshold: float | None
    inputs: list[str]

    @property
    def version(self) -> str:
        """Name of this training run's model; it stays the same when the model is saved and loaded."""
        return self.pipeline.stages[-1].uid

    def score(self, engineered: DataFrame) -> DataFrame:
        """customer_id, churned (when present) and churn_probability of the positive class."""
        encoded = steady(preprocess(engineered, self.stats), self.inputs)
        out = self.pipeline.transform(encoded)
        keep = [c for c in ("customer_id", "churned") if c in encoded.columns]
        return out.select(*keep, vector_to_array("probability")[1].alias("churn_probability"))

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        spark = SparkSession.getActiveSession()
        self.pipeline.write().save(f"{path}/pipeline")
        spark.createDataFrame(self.stats, STATS_SCHEMA).coalesce(1).write.parquet(f"{path}/stats")
        state = spark.createDataFrame([(self.high_spender_threshold,)], "high_spender_threshold double")
        state.coalesce(1).write.parquet(f"{path}/feature_state")


def load_model(spark: SparkSession, path: str) -> TrainedModel:
    stats = spark.read.parquet(f"{path}/stats").collect()
    threshold = spark.read.parquet(f"{path}/feature_state").first()["high_spender_threshold"]
    return TrainedModel(PipelineModel.load(f"{path}/pipeline"), stats, threshold, model_inputs(stats))


FIT_ROWS = 50_000  # in a partition


def steady(encoded: DataFrame, inputs: list[str]) -> DataFrame:
    """Inputs rounded to six places: means added up in another order must not count as other values."""
    return encoded.withColumns({name: F.round(name, 6) for name in inputs})


def _estimator(kind: str, seed: int):
    if kind == BOOSTED_TREES:
        return GBTClassifier(
            labelCol="label", featuresCol="features", maxIter=50, maxDepth=3, stepSize=0.1, subsamplingRate=0.8,
            minInstancesPerNode=5, seed=seed,
        )
    if kind == LOGISTIC:
        return LogisticRegression(labelCol="label", featuresCol="features", maxIter=200, regParam=1e-4, tol=1e-9)
    raise ValueError(kind)


def fit_model(train_encoded: DataFrame, stats: list, threshold: float | None, kind: str, seed: int = 42) -> TrainedModel:
    """Fit a classifier on preprocessed training rows (label ``churned``)."""
    inputs = model_inputs(stats)
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    # the iterative solvers scan the training rows many times: keep the
    # assembled vectors instead of re-running the feature plan per pass
    # row sampling depends on partition and order: a layout that follows from the rows
    # alone makes the same seed and rows give the same model on any cluster
    partitions = train_encoded.count() // FIT_ROWS + 1
    placed = steady(train_encoded, inputs).repartition(partitions, "customer_id").sortWithinPartitions("customer_id")
    data = assembler.transform(placed.withColumn("label", F.col("churned").cast("double"))).select("label", "features")
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = _estimator(kind, seed).fit(data)
    finally:
        data.unpersist()
    return TrainedModel(PipelineModel(stages=[assembler, fitted]), stats, threshold, inputs)


def feature_importance(model: TrainedModel) -> DataFrame:
    """Each model input with its importance (summing to 1) and its rank."""
    spark = SparkSession.getActiveSession()
    gbt = model.pipeline.stages[-1]
    weights = gbt.featureImportances.toArray().tolist()
    total = sum(weights) or 1.0
    rows = [(name, float(w) / total) for name, w in zip(model.inputs, weights)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    # one row per model input: a fixed, small table, so a global window is fine
    order = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature")))
    return df.withColumn("rank", order.cast("int")).orderBy("rank")


def scores_with_tiers(scored: DataFrame) -> DataFrame:
    return scored.select("customer_id", "churn_probability", risk_tier(F.col("churn_probability")).alias("churn_risk_tier"))
