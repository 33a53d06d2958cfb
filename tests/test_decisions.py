"""Offers, contributions and drift of the approval model, against plain versions."""

import tracemalloc
from bisect import bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillage import settings
from tillage.operators import applications as apps
from tillage.operators import models
from tillage.plans import applications


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_offers_equal_trying_every_amount(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    found = {row["application_id"]: row for row in applications.smaller_loan_offers(spark, root).collect()}
    given = applications.predict_applications(spark, root).collect()
    assert {key: row["prediction"] for key, row in found.items()} == {row["application_id"]: row["prediction"] for row in given}
    rejected = sorted(key for key, row in found.items() if row["prediction"] == 0)
    some = [key for key in rejected if found[key]["offer"]][:40] + [key for key in rejected if not found[key]["offer"]][:40]
    rows = applications.valid_current(spark, root).where(F.col("application_id").isin(some))
    every = F.sequence(F.lit(settings.LOAN_STEP), F.greatest(F.col("loan_amount") - 1, F.lit(settings.LOAN_STEP)), F.lit(settings.LOAN_STEP))
    tried = rows.withColumn("asked", F.col("loan_amount")).withColumn("loan_amount", F.explode(every)).where("loan_amount < asked")
    scored = models.predict(apps.model_inputs(tried), models.load_model(applications.stored_approval_model(spark, root)))
    best = {
        row["application_id"]: (row["best"]["loan_amount"], row["best"]["p_approve"])
        for row in scored.where("prediction = 1").groupBy("application_id")
        .agg(F.max(F.struct("loan_amount", "p_approve")).alias("best")).collect()
    }
    assert best
    for key in some:
        assert (found[key]["offer"], found[key]["p_approve_offer"]) == best.get(key, (None, None))
    assert all(row["offer"] is None for row in found.values() if row["prediction"] == 1)


def test_offers_are_found_without_sorting_the_tried_amounts(spark, data_root):
    offers = applications.smaller_loan_offers(spark, f"{data_root}/sf0.001")
    plan = offers._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_contributions_add_up_and_equal_a_plain_walk(spark, data_root):
    root = f"{data_root}/sf0.001"
    found = applications.decision_contributions(spark, root).collect()
    assert len({row["average"] for row in found}) == 1
    for row in found:
        assert abs(row["average"] + sum(row["contributions"]) - row["p_approve"]) < 1e-9
    path = applications.stored_approval_model(spark, root)
    trees = {}
    for node in applications.forest.forest_nodes(spark, path).collect():
        trees.setdefault(node["tree"], {})[node["node"]] = node
    inputs = {row["application_id"]: row["x"] for row in apps.model_inputs(applications.valid_current(spark, root))
              .select("application_id", F.array(*apps.MODEL_INPUTS).alias("x")).collect()}
    for row in found[:100]:
        total = [0.0] * 11
        for tree in trees.values():
            node = tree[0]
            while node["left"] >= 0:
                then = tree[node["left"] if inputs[row["application_id"]][node["feature"]] <= node["threshold"] else node["right"]]
                total[node["feature"]] += (then["share"] - node["share"]) / len(trees)
                node = then
        assert np.allclose(total, row["contributions"], atol=1e-12)


def test_contributions_of_many_rows_take_little_memory(spark):
    nodes = []
    for tree in range(100):
        nodes += [(tree, 0, 0.5, 0, float(tree), 1, 2), (tree, 1, 0.25, -1, None, -1, -1), (tree, 2, 1.0, -1, None, -1, -1)]
    df = spark.createDataFrame(nodes, "tree INT, node INT, share DOUBLE, feature INT, threshold DOUBLE, left INT, right INT")
    found = applications.forest.Contributions(df, 2)
    values = np.column_stack([np.arange(10_000) % 100, np.zeros(10_000)]).astype(float)
    tracemalloc.start()
    credits = found.of(values)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    above = values[:, 0] / 100  # the share of trees whose threshold is lower
    assert np.allclose(credits[:, 0], 0.5 * above - 0.25 * (1 - above)) and not credits[:, 1].any()
    assert most < 100 * 10_000 * 8  # one number for each row and tree


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_equals_a_plain_comparison(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    rows = apps.model_inputs(applications.valid_current(spark, root)).select(
        "application_id", "submitted_at", "approved", *apps.MODEL_INPUTS
    ).toPandas()
    is_base = rows["approved"].notna() & (rows["application_id"] % 7 != 0)
    months = rows["submitted_at"].dt.strftime("%Y-%m-01")
    found = {(str(row["month"]), row["feature"]): row for row in applications.feature_drift_report(spark, root).collect()}
    assert len(found) == 11 * months.nunique()
    for name in settings.APPLICATION_FEATURES:
        values = rows[f"f_{name}"]
        base, points = sorted(values[is_base]), sorted(set(values))
        for month in months.unique():
            own = sorted(values[months == month])
            largest = max(abs(bisect_right(own, v) / len(own) - bisect_right(base, v) / len(base)) for v in points)
            row = found[month, name]
            assert row["applications"] == len(own) and abs(row["drift"] - largest) < 1e-12
