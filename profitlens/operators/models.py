"""Regression models: least squares and a random forest, as Spark ML pipelines.

A fitted model keeps its feature order and label, so scoring, importance and
evaluation never disagree with what was trained. Feature columns are aliased
to positional names inside the pipeline, so names with spaces or dots work.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
import json
import math

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.operators.features import assembler, with_safe_features
from profitlens.operators.roles import check_roles

PREDICTION = "prediction"
#: A task holds every tree's draws of its rows, about a kilobyte per row for 200 trees.
ROWS_PER_FOREST_PARTITION = 200_000


@dataclass(frozen=True)
class FittedModel:
    kind: str
    pipeline: PipelineModel
    features: tuple[str, ...]
    label: str
    params: dict = field(default_factory=dict)

    def save(self, spark, path: str) -> None:
        """Write the pipeline and, beside it, the kind, feature order, label and settings."""
        self.pipeline.write().save(f"{path}/pipeline")
        meta = [(self.kind, list(self.features), self.label, json.dumps(self.params, sort_keys=True))]
        table = spark.createDataFrame(meta, "kind string, features array<string>, label string, params string")
        table.coalesce(1).write.json(f"{path}/model")

    @staticmethod
    def load(spark, path: str) -> "FittedModel":
        row = spark.read.json(f"{path}/model").first()
        pipeline = PipelineModel.load(f"{path}/pipeline")
        return FittedModel(row["kind"], pipeline, tuple(row["features"]), row["label"], json.loads(row["params"]))

    def predict(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep`` columns plus ``prediction`` for every row of ``df``."""
        safe = with_safe_features(df, self.features, keep=keep)
        return self.pipeline.transform(safe).select(*[F.col(f"`{c}`") for c in keep], PREDICTION)


def _fit_persisted(pipeline: Pipeline, data: DataFrame) -> PipelineModel:
    """Fit with the prepared input persisted, then release it.

    Fitting reads its input several times (statistics, split candidates,
    iterations); without this each pass would recompute the upstream
    de-duplication and its shuffle.
    """
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(data)
    finally:
        data.unpersist()


def fit_linear(train: DataFrame, features: Sequence[str], label: str) -> FittedModel:
    """Assemble, standardize (training mean and sample stddev) and fit OLS.

    Intercept, no penalty, exact normal-equation solver: the reusable model of
    the batch script. Standardizing changes coefficients, not predictions.
    """
    check_roles(train, features, label)
    lr = LinearRegression(
        featuresCol="scaled", labelCol="_label", predictionCol=PREDICTION,
        regParam=0.0, elasticNetParam=0.0, fitIntercept=True, solver="normal",
    )
    pipeline = Pipeline(
        stages=[
            assembler(features, "raw"),
            StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True),
            lr,
        ]
    )
    data = with_safe_features(train, features, keep=[label]).withColumn("_label", F.col(f"`{label}`").cast("double"))
    return FittedModel("linear", _fit_persisted(pipeline, data), tuple(features), label)


def linear_terms(model: FittedModel, scale: str = "original") -> list[tuple[str, float]]:
    """(term, coefficient) rows; ``scale`` is 'original' units or 'standardized'."""
    scaler, lr = model.pipeline.stages[1], model.pipeline.stages[2]
    coef = lr.coefficients.toArray()
    if scale == "standardized":
        return [("intercept", float(lr.intercept))] + [(f, float(c)) for f, c in zip(model.features, coef)]
    mean, std = scaler.mean.toArray(), scaler.std.toArray()
    orig = [c / s if s > 0 else 0.0 for c, s in zip(coef, std)]
    intercept = float(lr.intercept - sum(o * m for o, m in zip(orig, mean)))
    return [("intercept", intercept)] + [(f, float(c)) for f, c in zip(model.features, orig)]


def tree_memory_mb(spark) -> int:
    """Per-task memory for split statistics, sized from the executor heap.

    Spark's tree learner groups as many nodes per pass as fit in
    ``maxMemoryInMB``; every concurrent task holds that much, so the budget is
    a quarter of the heap share of one core, between 16 MB and Spark's 256 MB.
    """
    conf = spark.sparkContext.getConf()
    if spark.sparkContext.master.startswith("local"):
        heap_mb = spark.sparkContext._jvm.java.lang.Runtime.getRuntime().maxMemory() / 2**20
        cores = spark.sparkContext.defaultParallelism
    else:
        text = conf.get("spark.executor.memory", "1g").lower().rstrip("b")
        units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
        heap_mb = float(text[:-1]) * units[text[-1]] if text[-1] in units else float(text)
        cores = int(conf.get("spark.executor.cores", "1"))
    return int(max(16, min(256, heap_mb / max(1, cores) / 4)))


def forest_partitions(rows: int) -> int:
    """Partitions for a forest's training rows: at least 8, and none with many more than ``ROWS_PER_FOREST_PARTITION`` rows."""
    return max(8, math.ceil(rows / ROWS_PER_FOREST_PARTITION))


def fit_forest(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    key: str = "row_id",
    num_trees: int = 200,
    max_depth: int = 8,
    max_bins: int = 32,
    seed: int = 42,
    partitions: int | None = None,
) -> FittedModel:
    """Bagged regression trees trying every feature at each split.

    Spark draws each tree's bootstrap per partition, so the training rows are
    hash-partitioned by key and sorted within partitions. The partition count
    depends only on the number of training rows (at least 8, and at most
    ``ROWS_PER_FOREST_PARTITION`` rows each), not on session settings: the same data and seed then give
    the same forest on any cluster.
    """
    check_roles(train, features, label)
    spark = train.sparkSession
    parts = partitions or forest_partitions(train.count())
    rf = RandomForestRegressor(
        featuresCol="features", labelCol="_label", predictionCol=PREDICTION,
        numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, seed=seed,
        featureSubsetStrategy="all", subsamplingRate=1.0, bootstrap=True,
        maxMemoryInMB=tree_memory_mb(spark), checkpointInterval=10,
        # Shallow trees are walked faster than a number per row and tree is kept.
        cacheNodeIds=max_depth > 5,
    )
    pipeline = Pipeline(stages=[assembler(features, "features"), rf])
    data = (
        with_safe_features(train, features, keep=[key, label])
        .withColumn("_label", F.col(f"`{label}`").cast("double"))
        .repartition(parts, key)
        .sortWithinPartitions(key)
    )
    params = {"num_trees": num_trees, "max_depth": max_depth, "max_bins": max_bins, "seed": seed}
    return FittedModel("forest", _fit_persisted(pipeline, data), tuple(features), label, params)


def feature_importance(model: FittedModel) -> list[tuple[str, float]]:
    """Mean impurity decrease per feature, normalized to sum to 1."""
    forest = model.pipeline.stages[-1]
    values = forest.featureImportances.toArray()
    return [(f, float(v)) for f, v in zip(model.features, values)]


def regression_metrics(pred: DataFrame, label: str = "actual", prediction: str = PREDICTION) -> DataFrame:
    """MSE, RMSE and R2 (against the held-out rows' own mean) from one aggregate."""
    err = F.col(label) - F.col(prediction)
    stats = pred.agg(F.avg(err * err).alias("mse"), F.var_pop(label).alias("var"))
    r2 = F.when(F.col("var") > 0, F.lit(1.0) - F.try_divide(F.col("mse"), F.col("var")))
    rows = F.array(
        F.struct(F.lit("MSE").alias("Metric"), F.col("mse").alias("Value")),
        F.struct(F.lit("RMSE").alias("Metric"), F.sqrt("mse").alias("Value")),
        F.struct(F.lit("R2").alias("Metric"), r2.alias("Value")),
    )
    return stats.select(F.inline(rows))


def identity_lines(pred: DataFrame, actual: str = "actual", prediction: str = PREDICTION) -> DataFrame:
    """End points of y = x: over the actual values, and over actual and predicted."""
    stats = pred.agg(
        F.min(actual).alias("amin"), F.max(actual).alias("amax"),
        F.min(prediction).alias("pmin"), F.max(prediction).alias("pmax"),
    )
    rows = F.array(
        F.struct(F.lit("actual").alias("span"), F.col("amin").alias("lo"), F.col("amax").alias("hi")),
        F.struct(
            F.lit("both").alias("span"),
            F.least("amin", "pmin").alias("lo"),
            F.greatest("amax", "pmax").alias("hi"),
        ),
    )
    return stats.select(F.inline(rows))
