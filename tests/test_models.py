"""Trained models: quality against the majority class, repeatability, save and reload."""

import threading

from pyspark.sql import functions as F

from tillage.operators import models
from tillage.plans import applications as apps


def _majority_share(rows, label):
    ones = sum(r[label] for r in rows)
    return max(ones, len(rows) - ones) / len(rows)


def test_approval_model_beats_majority(spark, data_root):
    root = f"{data_root}/sf0.01"
    held = apps.train_approval_model(spark, root).collect()
    accuracy = sum(r["prediction"] == r["approved"] for r in held) / len(held)
    assert accuracy > _majority_share(held, "approved")
    assert all((r["prediction"] == 1) == (r["p_approve"] > 0.5) for r in held)


def test_probabilities_and_importances_sum_to_one(spark, data_root):
    root = f"{data_root}/sf0.01"
    preds = apps.predict_applications(spark, root)
    assert preds.where(F.abs(F.col("p_reject") + F.col("p_approve") - 1) > 1e-9).count() == 0
    imp = apps.feature_importances(spark, root).collect()
    assert [r["feature_idx"] for r in imp] == list(range(11))
    assert abs(sum(r["importance"] for r in imp) - 1) < 1e-9


def test_reloaded_model_predicts_the_same(spark, data_root):
    both = apps.save_and_reload_model(spark, f"{data_root}/sf0.001")
    assert both.where(
        (F.col("prediction_saved") != F.col("prediction_loaded"))
        | (F.col("p_approve_saved") != F.col("p_approve_loaded"))
    ).count() == 0


def test_refit_is_repeatable(spark, data_root):
    root = f"{data_root}/sf0.001"
    rows = apps.approval_training_rows(spark, root)
    train = models.stable_order(rows.where(F.col("application_id") % 7 != 0), "application_id", 8)
    held = rows.where(F.col("application_id") % 7 == 0)
    a = models.train_forest(train, apps.apps.MODEL_INPUTS, "approved", numTrees=10, seed=3)
    b = models.train_forest(train, apps.apps.MODEL_INPUTS, "approved", numTrees=10, seed=3)
    pa = [r["p_approve"] for r in models.predict(held, a).orderBy("application_id").collect()]
    pb = [r["p_approve"] for r in models.predict(held, b).orderBy("application_id").collect()]
    assert pa == pb


def test_evaluate_matches_brute_force(spark):
    rows = [(1, 1, 0.9), (1, 0, 0.4), (0, 0, 0.2), (0, 1, 0.7), (1, 1, 0.6), (0, 0, 0.1)]
    df = spark.createDataFrame(rows, "y INT, prediction INT, p_approve DOUBLE")
    got = models.evaluate(df, "y").first()
    tp, fp, fn, tn = 2, 1, 1, 2
    f1p, f1n = 2 * tp / (2 * tp + fp + fn), 2 * tn / (2 * tn + fn + fp)
    ybar = 0.5
    r2 = 1 - sum((y - p) ** 2 for y, _, p in rows) / sum((y - ybar) ** 2 for y, _, _ in rows)
    assert got["n"] == 6 and abs(got["accuracy"] - 4 / 6) < 1e-12
    assert abs(got["f1"] - f1p) < 1e-12 and abs(got["f1_weighted"] - (3 * f1p + 3 * f1n) / 6) < 1e-12
    assert abs(got["r2"] - r2) < 1e-12


def test_fits_of_a_cross_validation_run_side_by_side(spark):
    together = threading.Barrier(6)

    class Waiting:
        """Stands in for an estimator: its fit ends once all six fits have begun."""

        def __init__(self, score):
            self.score = score

        def fit(self, rows):
            together.wait(timeout=60)
            self.seen = sorted({row["fold"] for row in rows.collect()})
            assert len(self.seen) == 2
            return self

        def transform(self, rows):
            return rows.select("fold", F.lit(self.score).alias("score"))

    class Scores:
        def evaluate(self, rows):
            row = rows.distinct().first()
            return row["fold"] + row["score"]

    df = spark.range(9).select((F.col("id") % 3).cast("int").alias("fold"))
    assert models.cross_validate([Waiting(10.0), Waiting(20.0)], df, "fold", 3, Scores()) == [11.0, 21.0]

def test_training_layout_follows_the_rows_not_the_shuffle_setting(spark, monkeypatch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert models.stable_order(spark.range(100), "id").rdd.getNumPartitions() == models.LEAST_PARTITIONS
        monkeypatch.setattr(models, "ROWS_PER_PARTITION", 10)
        assert models.stable_order(spark.range(101), "id").rdd.getNumPartitions() == 11
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)

def test_cached_node_ids_give_the_same_forest(spark):
    df = spark.range(400).select("id", (F.col("id") * 7 % 31).cast("double").alias("x"), (F.col("id") % 3 % 2).alias("y"))
    df = models.stable_order(df, "id")
    assert models.forest_pipeline(["x"], "y").getStages()[-1].getCacheNodeIds()
    cached, plain = (models.train_forest(df, ["x"], "y", numTrees=5, cacheNodeIds=on) for on in (True, False))
    assert cached.stages[-1].toDebugString.split("\n")[1:] == plain.stages[-1].toDebugString.split("\n")[1:]


def test_many_training_rows_are_sorted_by_a_feature_and_keep_no_node_ids(spark, monkeypatch):
    df = spark.range(100).withColumn("x", F.col("id") * 7 % 31)
    assert models.node_ids_fit(100)
    parts = models.stable_order(df, "id", alike="x").rdd.glom().collect()
    assert all(part == sorted(part, key=lambda row: row["id"]) for part in parts)
    monkeypatch.setattr(models, "SMALL_TRAINING", 99)
    assert not models.node_ids_fit(100)
    parts = models.stable_order(df, "id", alike="x").rdd.glom().collect()
    assert all(part == sorted(part, key=lambda row: (row["x"], row["id"])) for part in parts)
    assert sorted(row["id"] for part in parts for row in part) == list(range(100))


def test_approval_forest_of_many_rows_keeps_no_node_ids(spark, data_root, monkeypatch, tmp_path):
    # A link gives the folder a name that no model was trained for yet.
    root = tmp_path / "many"
    root.symlink_to(f"{data_root}/sf0.001")
    monkeypatch.setattr(models, "SMALL_TRAINING", 10)
    path, rows = apps.approval_model(spark, str(root))
    assert rows > 10
    assert not models.load_model(path).stages[-1].getCacheNodeIds()
