"""Replay the past: how well would a default model have predicted the loans of each quarter?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage import settings
from tillage.operators import cleaning, models, scoring
from tillage.operators.runs import log_runs, run_record
from tillage.plans import farms, store
from tillage.plans.applications import runs_path
from tillage.plans.farm_models import FEATURES, FOREST_PARAMS

BACKTEST_EXPERIMENT = "loan_default_backtest"


def replayed_loans(spark: SparkSession, root: str) -> DataFrame:
    """Finished loans with something known about the farm, and the quarter they were paid out in."""
    utc = F.to_utc_timestamp("disbursed_at", F.current_timezone())
    known = F.coalesce(*[F.col(metric) for metric in settings.FARM_METRICS]).isNotNull()
    return farms.loan_training_snapshot(spark, root).where(known).withColumn("quarter", F.trunc(utc, "quarter"))


def tested_quarters(loans: DataFrame) -> list[dt.date]:
    """Quarters with loans before which loans of both labels were paid out; one row each reaches the driver."""
    rows = loans.groupBy("quarter").agg(F.min("defaulted").alias("least"), F.max("defaulted").alias("most"))
    seen: set[int] = set()
    tested = []
    for row in sorted(rows.collect(), key=lambda row: row["quarter"]):
        if len(seen) == 2:
            tested.append(row["quarter"])
        seen |= {row["least"], row["most"]}
    return tested


def predict_quarter(loans: DataFrame, quarter: dt.date) -> DataFrame:
    """Default probabilities of a quarter's loans by a forest that knows earlier loans alone.

    The calibration of its features is fitted on those loans, too. A metric that none of them
    has counts as 0 for all. Fill values are rounded, as the last digits of a mean depend on
    how rows are spread over files.
    """
    earlier = loans.where(F.col("quarter") < F.lit(quarter))
    fill = {metric: round(mean or 0.0, 6) for metric, mean in cleaning.fill_values(earlier).items()}
    gold, calibration = scoring.fit_gold(cleaning.fill_missing(earlier, fill), fill)
    partitions = int(loans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    train = models.stable_order(gold, "loan_id", partitions).persist()
    try:
        calibration = scoring.with_thresholds(calibration, train)
        model = models.train_forest(train, FEATURES, "defaulted", **FOREST_PARAMS)
        trained_on = train.count()
    finally:
        train.unpersist()
    present = scoring.score_new_farms(loans.where(F.col("quarter") == F.lit(quarter)), calibration)
    return models.predict(present, model).select(
        "loan_id", "quarter", F.lit(trained_on).cast("bigint").alias("training_loans"), "defaulted",
        F.col("p_approve").alias("p_default"), "prediction",
    )


def backtest_default_model(spark: SparkSession, root: str) -> DataFrame:
    """Write each quarter's loans with the default risk foreseen then, and log how good it was."""

    def build() -> str:
        path = store.new_path_for(spark, root, "tables", "default_backtest")
        loans = replayed_loans(spark, root)
        quarters = tested_quarters(loans)
        loans.limit(0).select(
            "loan_id", "quarter", F.lit(0).cast("bigint").alias("training_loans"), "defaulted",
            F.lit(0.0).alias("p_default"), F.lit(0).alias("prediction"),
        ).write.parquet(path)
        for quarter in quarters:
            predict_quarter(loans, quarter).write.mode("append").parquet(path)
        for quarter in quarters:
            predicted = spark.read.parquet(path).where(F.col("quarter") == F.lit(quarter))
            metrics = models.evaluate(predicted, "defaulted", probability="p_default").first().asDict()
            params = {**FOREST_PARAMS, "quarter": quarter, "test_loans": metrics["n"]}
            record = run_record(spark, BACKTEST_EXPERIMENT, "random_forest", params, metrics, None)
            log_runs(spark, record, runs_path(spark, root))
        return path

    return spark.read.parquet(store.stored_value(spark, root, "default backtest", build)).drop("prediction")
