"""Experiment runs as a plain appendable table: log once per run id, pick the best."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillage import schemas


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The runs table at ``path``; an empty table when nothing was logged yet."""
    try:
        return spark.read.schema(schemas.MODEL_RUNS).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schemas.MODEL_RUNS)


def log_runs(spark: SparkSession, runs: DataFrame, path: str) -> None:
    """Append the runs whose run_id is not in the table yet.

    Logging the same batch again appends nothing. The anti-join against the
    stored ids is a shuffle on run_id, small next to model training.
    """
    stored = read_runs(spark, path).select("run_id")
    fresh = (
        runs.select(*[F.col(f.name).cast(f.dataType) for f in schemas.MODEL_RUNS.fields])
        .dropDuplicates(["run_id"])
        .join(stored, "run_id", "left_anti")
        .select(*schemas.MODEL_RUNS.fieldNames())
    )
    fresh.write.mode("append").parquet(path)


def run_record(
    spark: SparkSession,
    experiment: str,
    algorithm: str,
    params: dict,
    metrics: dict,
    model_path: str | None,
    run_id: str | None = None,
) -> DataFrame:
    """A one-row runs batch for a fitted model."""
    row = (
        run_id or uuid.uuid4().hex,
        experiment,
        algorithm,
        {str(k): str(v) for k, v in params.items()},
        metrics.get("accuracy"),
        metrics.get("f1"),
        metrics.get("f1_weighted"),
        metrics.get("r2"),
        model_path,
    )
    started = F.current_timestamp()
    frame = spark.createDataFrame(
        [row],
        "run_id STRING, experiment STRING, algorithm STRING, params MAP<STRING,STRING>, "
        "accuracy DOUBLE, f1 DOUBLE, f1_weighted DOUBLE, r2 DOUBLE, model_path STRING",
    )
    return frame.withColumn("started_at", started)


def best_run(runs: DataFrame, metric: str = "f1") -> DataFrame:
    """Per experiment, the run with the highest ``metric``; ties to earliest start, then run_id."""
    window = Window.partitionBy("experiment").orderBy(
        F.col(metric).desc(), F.col("started_at").asc(), F.col("run_id").asc()
    )
    return (
        runs.where(F.col(metric).isNotNull())
        .withColumn("_rank", F.row_number().over(window))
        .where(F.col("_rank") == 1)
        .select("experiment", "run_id", "algorithm", F.col(metric).alias(metric), "model_path")
    )


def logged_model(runs: DataFrame, job: str, version: str | None = None, params: dict | None = None) -> dict | None:
    """The newest run of a training job that saved a model.

    With ``version`` and ``params``, only runs on that version of the input and with those
    parameters count.
    """
    known = runs.where((F.col("params")["job"] == job) & F.col("model_path").isNotNull())
    if version is not None:
        known = known.where(F.col("params")["input"] == version)
    for name, value in (params or {}).items():
        known = known.where(F.col("params")[name] == str(value))
    row = known.orderBy(F.desc("started_at"), "run_id").first()
    return row and row.asDict()
