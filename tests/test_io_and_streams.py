"""Merges, file sources, layers, runs and streams on small rows built here (all made up)."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillage import schemas
from tillage.operators.merge import MergeTable
from tillage.operators.runs import best_run, log_runs, read_runs
from tillage.sources import files
from tillage.streaming import jobs


def _ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_merge_keeps_newest_and_ignores_reruns(spark):
    path = tempfile.mkdtemp(prefix="merge-") + "/t"
    table = MergeTable(spark, path, ["k"], "ts")
    schema = "k INT, v STRING, ts TIMESTAMP"
    first = spark.createDataFrame([(1, "a", _ts(2)), (2, "b", _ts(2)), (2, "b", _ts(2))], schema)
    late_old = spark.createDataFrame([(1, "old", _ts(1)), (3, "c", _ts(1))], schema)
    newer = spark.createDataFrame([(1, "new", _ts(3)), (2, "tie", _ts(2))], schema)
    for batch in (first, late_old, newer, first):
        table.merge(batch)
    got = sorted((r["k"], r["v"]) for r in table.current().collect())
    assert got == [(1, "new"), (2, "b"), (3, "c")]
    reopened = MergeTable(spark, path, ["k"], "ts")
    reopened.merge(late_old)
    assert sorted((r["k"], r["v"]) for r in reopened.current().collect()) == got


def test_json_ingest_quarantines_malformed_lines(spark):
    base = tempfile.mkdtemp(prefix="ingest-")
    os.makedirs(f"{base}/in")
    with open(f"{base}/in/day1.json", "w") as f:
        f.write('{"application_id": 1, "channel": "web", "cibil_score": 700, '
                '"ingested_at": "2024-01-01T00:00:00.123456Z"}\n')
        f.write('{"application_id": 1, "channel": "web", "cibil_score": 700, '
                '"ingested_at": "2024-01-01T00:00:00.123456Z"}\n')
        f.write('{"application_id": 2, "cibil_score": "high"}\n')
        f.write('{"application_id": 3, \n')
    files.ingest_applications(spark, f"{base}/in", f"{base}/bronze", f"{base}/quarantine")
    bronze = spark.read.parquet(f"{base}/bronze").collect()
    assert [r["application_id"] for r in bronze] == [1, 1]
    assert bronze[0]["ingested_at"] == dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    bad = spark.read.parquet(f"{base}/quarantine").collect()
    assert sorted(r["file_name"] for r in bad) == ["day1.json", "day1.json"]
    assert any('"high"' in r["raw_text"] for r in bad)


def test_csv_bronze_keeps_text_and_names(spark):
    base = tempfile.mkdtemp(prefix="csv-")
    os.makedirs(f"{base}/in")
    with open(f"{base}/in/upload_a.csv", "w") as f:
        f.write("Farmer ID,Crop Yield,Farm Size\n 007 , 3580.8  ,\n?,\"3,506\",\"\"\n")
    files.ingest_farm_bronze(spark, f"{base}/in", f"{base}/bronze")
    rows = spark.read.parquet(f"{base}/bronze").orderBy("crop_yield").collect()
    assert rows[0].asDict() == {"farmer_id": " 007 ", "crop_yield": " 3580.8  ", "farm_size": None,
                                "source_file": "upload_a.csv"}
    assert rows[1]["crop_yield"] == "3,506" and rows[1]["farm_size"] == ""


def test_layer_rewrite_replaces(spark):
    root = tempfile.mkdtemp(prefix="layers-")
    df = spark.createDataFrame([(1, 2.0, None)], "farmer_id BIGINT, x DOUBLE, d INT")
    files.write_layer(df, root, "silver")
    files.write_layer(df, root, "silver")
    back = files.read_layer(spark, root, "silver")
    assert back.schema == df.schema and back.collect() == df.collect()


def test_runs_logged_once_and_best_run(spark):
    path = tempfile.mkdtemp(prefix="runs-") + "/runs"
    rows = [
        ("r1", "e", "rf", {"a": "1"}, 0.9, 0.8, 0.8, None, "m1", _ts(2)),
        ("r2", "e", "gbt", {}, 0.9, 0.8, 0.8, None, "m2", _ts(1)),
        ("r0", "e", "gbt", {}, 0.9, 0.8, 0.8, None, "m0", _ts(1)),
        ("r3", "e", "rf", {}, 0.9, None, 0.8, None, "m3", _ts(1)),
    ]
    runs = spark.createDataFrame(rows, schemas.MODEL_RUNS)
    log_runs(spark, runs, path)
    log_runs(spark, runs, path)
    stored = read_runs(spark, path)
    assert stored.count() == 4
    best = best_run(stored).collect()
    assert [(r["experiment"], r["run_id"]) for r in best] == [("e", "r0")]


def test_stream_restart_neither_loses_nor_repeats(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, table, cp = f"{base}/in", f"{base}/bronze", f"{base}/cp"
    schema = schemas.FARM_ENVIRONMENT_RAW
    batch1 = spark.createDataFrame(
        [(" 1 ", "soil_lab", "n/a", "50", _ts(1), _ts(1, 1)), (" 1 ", "soil_lab", "n/a", "50", _ts(1), _ts(1, 1))],
        schema)
    batch2 = spark.createDataFrame([("2", "satellite", None, " 0.5 ", _ts(2), _ts(3))], schema)
    batch1.write.mode("append").parquet(landing)
    jobs.ingest_environment_stream(spark, landing, table, cp).awaitTermination()
    jobs.ingest_environment_stream(spark, landing, table, cp).awaitTermination()
    batch2.write.mode("append").parquet(landing)
    jobs.ingest_environment_stream(spark, landing, table, cp).awaitTermination()
    out = spark.read.schema(schema).parquet(table)
    expected = batch1.unionByName(batch2)
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


@pytest.mark.parametrize("fails", [set(), {1}])
def test_generate_text_falls_back_per_row(spark, fails):
    from tillage.operators.advice import generate_text

    df = spark.createDataFrame([(0, "p0", "rule0"), (1, "p1", "rule1")], "id INT, prompt STRING, rule STRING")

    def factory():
        def client(prompt):
            # A stand-in text generator that fails on chosen rows.
            if int(prompt[1:]) in fails:
                raise RuntimeError("unavailable")
            return f"advice for {prompt}"
        return client

    out = {r["id"]: (r["advice"], r["advice_source"])
           for r in generate_text(df, "prompt", "rule", factory).collect()}
    assert out[0] == ("advice for p0", "llm")
    assert out[1] == (("rule1", "rules") if 1 in fails else ("advice for p1", "llm"))
    plain = generate_text(df, "prompt", "rule").collect()
    assert [r["advice_source"] for r in plain] == ["rules", "rules"]


def test_farm_actions_order_and_ties(spark):
    from tillage.operators.advice import farm_actions

    schema = "yield_score DOUBLE, soil_score DOUBLE, fertilizer_score DOUBLE"
    df = spark.createDataFrame([(0.0, 0.0, 0.0), (1.0, 1.0, 1.0), (0.5, 0.0, 0.5)], schema)
    got = [list(r[0]) for r in df.select(farm_actions()).collect()]
    assert got[0] == ["crop_yield", "soil_quality", "fertilizer_usage"]
    assert got[1] == []
    assert got[2] == ["soil_quality", "crop_yield", "fertilizer_usage"]
    equal = {"crop_yield": 0.2, "soil_quality": 0.2, "fertilizer_usage": 0.2}
    tie = spark.createDataFrame([(0.5, 0.5, 0.5), (0.5, 1.0, 0.5)], schema).select(farm_actions(equal, k=2))
    assert [list(r[0]) for r in tie.collect()] == [["crop_yield", "fertilizer_usage"],
                                                   ["crop_yield", "fertilizer_usage"]]
