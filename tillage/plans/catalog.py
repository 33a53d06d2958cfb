"""Jobs over the model catalog tables: logged runs and stored feature importances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillage.operators import advice, runs
from tillage.session import read_table


def best_run(spark: SparkSession, root: str) -> DataFrame:
    """Each experiment's best logged run by F1 (earliest, then smallest run_id, on ties)."""
    return runs.best_run(read_table(spark, root, "model_runs"), "f1")


def top_features(spark: SparkSession, root: str) -> DataFrame:
    """Each model's five most important features, largest first."""
    return advice.top_features(read_table(spark, root, "model_importances"), 5)


def format_top_features(spark: SparkSession, root: str) -> DataFrame:
    """Each model's top five features as numbered prompt lines."""
    importances = read_table(spark, root, "model_importances")
    return advice.format_top_features(advice.top_features(importances, 5), importances)
