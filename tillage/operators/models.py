"""Training, scoring and evaluation with MLlib tree ensembles.

Scoring a fitted forest is a projection inside the JVM (no exchange, no Python
worker). Training input is hash-partitioned on its key and sorted inside each
partition first, so a seeded fit sees the same partitions on every run and
repeats exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# With cached node ids, a level of the trees starts where the last one left each row, not at the roots.
FOREST_DEFAULTS = {"numTrees": 50, "maxDepth": 8, "seed": 42, "cacheNodeIds": True}
BOOSTED_DEFAULTS = {"maxIter": 40, "maxDepth": 5, "stepSize": 0.1, "seed": 42}

LEAST_PARTITIONS = 8
ROWS_PER_PARTITION = 200_000
SMALL_TRAINING = 2_000_000


def node_ids_fit(rows: int) -> bool:
    """Whether to keep the node that each row has reached in every tree of a forest.

    That saves walking down the trees again for each level, but takes as much memory as the rows
    themselves. On many rows it would push them out to disk, to be read again for each level.
    """
    return rows <= SMALL_TRAINING


def stable_order(
    df: DataFrame, key: str, partitions: int | None = None, alike: str | None = None
) -> DataFrame:
    """Hash-partition on ``key`` and sort within partitions: a repeatable training layout.

    By default the number of rows gives the number of partitions. Training runs a job for each
    level of a tree, and with few rows in each task most of its time would go into starting tasks.

    Many rows are sorted by the column ``alike`` first, if there is one: rows that take the same
    ways through the trees then follow each other, which makes walking down faster.
    """
    order = [key]
    if partitions is None:
        rows = df.count()
        partitions = max(LEAST_PARTITIONS, -(-rows // ROWS_PER_PARTITION))
        if alike and not node_ids_fit(rows):
            order = [alike, key]
    return df.repartition(partitions, key).sortWithinPartitions(*order)


def forest_pipeline(features: Sequence[str], label: str, **params) -> Pipeline:
    merged = {**FOREST_DEFAULTS, **params}
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    forest = RandomForestClassifier(featuresCol="_features", labelCol=label, **merged)
    return Pipeline(stages=[assembler, forest])


def boosted_pipeline(features: Sequence[str], label: str, **params) -> Pipeline:
    merged = {**BOOSTED_DEFAULTS, **params}
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    boosted = GBTClassifier(featuresCol="_features", labelCol=label, **merged)
    return Pipeline(stages=[assembler, boosted])


def train_forest(df: DataFrame, features: Sequence[str], label: str, **params) -> PipelineModel:
    """Fit a random forest classifier on ``features`` (numeric columns) and ``label``."""
    return forest_pipeline(features, label, **params).fit(df.withColumn(label, F.col(label).cast("double")))


def train_boosted(df: DataFrame, features: Sequence[str], label: str, **params) -> PipelineModel:
    """Fit gradient-boosted trees on ``features`` and ``label``."""
    return boosted_pipeline(features, label, **params).fit(df.withColumn(label, F.col(label).cast("double")))


def cross_validate(
    estimators: Sequence[Pipeline], df: DataFrame, fold: str, folds: int, evaluator: Evaluator
) -> list[float]:
    """Mean score of each estimator over the folds, each scored by a fit on all other folds.

    A fit is a long row of short jobs, so all of them run side by side. On many rows only a few
    do, as each fit keeps the rows in a form of its own.
    """
    rows = df.persist()
    at_once = len(estimators) * (folds if rows.count() <= SMALL_TRAINING else 1)

    def score(job: tuple[Pipeline, int]) -> float:
        estimator, unseen = job
        model = estimator.fit(rows.where(F.col(fold) != unseen))
        return evaluator.evaluate(model.transform(rows.where(F.col(fold) == unseen)))

    with ThreadPool(at_once) as pool:
        jobs = [(estimator, unseen) for unseen in range(folds) for estimator in estimators]
        scores = pool.map(inheritable_thread_target(df.sparkSession)(score), jobs, chunksize=1)
    rows.unpersist()
    return [sum(scores[i :: len(estimators)]) / folds for i in range(len(estimators))]


def predict(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``p_reject``/``p_approve`` (class 0/1 probabilities) and ``prediction``.

    ``prediction`` is 1 only when class 1 is strictly more likely, so a 0.5 tie
    gives 0.
    """
    scored = model.transform(df)
    probs = vector_to_array(F.col("probability"))
    out = scored.withColumns(
        {"p_reject": probs.getItem(0), "p_approve": probs.getItem(1)}
    ).withColumn("prediction", F.when(F.col("p_approve") > F.col("p_reject"), 1).otherwise(0))
    return out.drop("_features", "rawPrediction", "probability")


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted model to a new folder (an existing folder is never replaced)."""
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def feature_importances(
    spark: SparkSession, model: PipelineModel, names: Sequence[str]
) -> DataFrame:
    """(feature_idx, feature, importance) of the model's last stage; empty without importances."""
    last = model.stages[-1]
    values = getattr(last, "featureImportances", None)
    rows = []
    if values is not None:
        rows = [(i, names[i], float(values[i])) for i in range(len(names))]
    return spark.createDataFrame(rows, "feature_idx INT, feature STRING, importance DOUBLE")


def evaluate(
    df: DataFrame, label: str, prediction: str = "prediction", probability: str = "p_approve"
) -> DataFrame:
    """One row: n, accuracy, F1 of class 1, label-weighted F1 and R² of the probability.

    One conditional aggregate pass; the ratios are guarded so an empty class
    gives 0 (F1) or null (R²) instead of a division error.
    """
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    counts = df.agg(
        F.count("*").alias("n"),
        F.sum(F.when((y == 1) & (p == 1), 1).otherwise(0)).alias("tp"),
        F.sum(F.when((y == 0) & (p == 1), 1).otherwise(0)).alias("fp"),
        F.sum(F.when((y == 1) & (p == 0), 1).otherwise(0)).alias("fn"),
        F.sum(F.when((y == 0) & (p == 0), 1).otherwise(0)).alias("tn"),
        F.sum(y).alias("sum_y"),
        F.sum((y - F.col(probability)) * (y - F.col(probability))).alias("ss_res"),
    )
    n = F.col("n").cast("double")
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))

    def f1(hit, miss_a, miss_b):
        denom = 2 * hit + miss_a + miss_b
        return F.when(hit > 0, 2 * hit / F.when(denom > 0, denom)).otherwise(F.lit(0.0))

    f1_pos = f1(tp, fp, fn)
    f1_neg = f1(tn, fn, fp)
    n_pos = tp + fn
    n_neg = tn + fp
    ss_tot = F.col("sum_y") - F.col("sum_y") * F.col("sum_y") / F.when(n > 0, n)
    return counts.select(
        F.col("n").cast("bigint").alias("n"),
        ((tp + tn) / F.when(n > 0, n)).alias("accuracy"),
        f1_pos.alias("f1"),
        ((n_pos * f1_pos + n_neg * f1_neg) / F.when(n > 0, n)).alias("f1_weighted"),
        (F.lit(1.0) - F.col("ss_res") / F.when(ss_tot > 0, ss_tot)).alias("r2"),
    )
