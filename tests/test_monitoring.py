"""Corrected risks, daily percentiles of scores, and assessments kept up to date by a stream."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillage.operators import farm, risk, scoring
from tillage.operators.merge import MergeTable
from tillage.plans import applications, farms
from tillage.streaming import jobs

FARM_TABLES = ("farm_details_raw", "farm_environment_raw", "loan_history")


def test_correction_finds_the_rates_and_keeps_the_order(spark):
    """Made-up farmers who default at the square of the probability that the model gives."""
    rows = spark.range(40_000).select(
        (F.rand(1) * 0.999).alias("p")).withColumn("defaulted", (F.rand(2) < F.col("p") * F.col("p")).cast("int"))
    risks = risk.fit_correction(rows, "p", "defaulted")
    assert len(risks) == risk.CELLS + 1 and risks == sorted(risks) and 0 <= risks[0] <= risks[-1] <= 1
    steps = np.arange(risk.CELLS + 1) / risk.CELLS
    assert np.abs(np.array(risks) - steps**2).mean() < 0.03
    edges = spark.createDataFrame([(0.0,), (1.0,), (None,)], "p DOUBLE").select(risk.corrected("p", risks)).collect()
    assert [row[0] for row in edges] == [risks[0], risks[-1], None]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_percentiles_grow_day_by_day(spark, data_root, folder):
    """A later run adds days and changes none before the last one it had."""
    given = {name: spark.read.parquet(f"{data_root}/{folder}/{name}.parquet") for name in FARM_TABLES}
    root = tempfile.mkdtemp(prefix="uploads-")
    for name in FARM_TABLES[1:]:
        given[name].write.parquet(f"{root}/{name}.parquet")
    details = given["farm_details_raw"]
    middle = details.agg(F.percentile_approx(F.unix_seconds("submitted_at"), 0.5)).first()[0]
    is_early = F.unix_seconds("submitted_at") < middle
    details.where(is_early).write.parquet(f"{root}/farm_details_raw.parquet")
    early = {row["day"]: row for row in farms.score_percentiles_by_day(spark, root).collect()}
    fitted = farms.calibration(spark, root)
    details.where(~is_early).write.mode("append").parquet(f"{root}/farm_details_raw.parquet")
    found = {row["day"]: row for row in farms.score_percentiles_by_day(spark, root).collect()}
    assert all(found[day] == row for day, row in early.items() if day != max(early))

    readings = farm.latest_environment_readings(given["farm_environment_raw"])
    uploads = farm.cast_farm_metrics(details.distinct()).where("farmer_id is not null")
    scored = scoring.score_new_farms(uploads.join(readings, "farmer_id", "left"), fitted).select(
        F.to_date("submitted_at").alias("day"), "synthetic_agri_cibil").toPandas()
    assert found.keys() == set(scored["day"])
    for day in sorted(found)[::7]:
        span = scored[(scored["day"] <= day) & (scored["day"] > day - dt.timedelta(days=30))]["synthetic_agri_cibil"]
        assert found[day]["uploads"] == len(span)
        expected = np.quantile(span, [0.1, 0.5, 0.9], method="inverted_cdf").tolist()
        assert [found[day][name] for name in ("p10", "p50", "p90")] == expected


def test_live_assessments_equal_the_batch(spark, data_root):
    """Rows arrive newest first, with a restart after each delivery and a repeated one at the end."""
    root = f"{data_root}/odd"
    rows = spark.read.parquet(f"{root}/loan_applications.parquet")
    model = applications.stored_approval_model(spark, root)
    base = tempfile.mkdtemp(prefix="live-")
    middle = rows.agg(F.percentile_approx(F.unix_seconds("ingested_at"), 0.5)).first()[0]
    is_late = F.unix_seconds("ingested_at") >= middle
    for delivered in (rows.where(is_late), rows.where(~is_late), rows.where(is_late)):
        delivered.write.mode("append").parquet(f"{base}/in")
        present = MergeTable(spark, f"{base}/present", ["application_id"], "ingested_at")
        jobs.live_assessments_stream(spark, f"{base}/in", model, present, f"{base}/checkpoint").awaitTermination()
    found = present.current()
    newest = rows.groupBy("application_id").agg(F.max("ingested_at").alias("ingested_at"))
    expected = applications.assess_applications_batch(spark, root).join(newest, "application_id").select(found.columns)
    assert found.count() == newest.count()
    assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0
