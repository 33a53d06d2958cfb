"""Stored results follow their input, and file sources keep every value."""

import datetime as dt

from tillage.functions.formatting import decimals
from tillage.functions.parsing import is_valid_key, parse_key, parse_number
from tillage.operators.advice import generate_text
from tillage.plans import applications, farms, store
from tillage.sources import files

TABLES = ("loan_applications", "farm_details_raw", "farm_environment_raw", "loan_history")


def test_changed_parameters_lead_to_a_new_fit(spark, data_root, monkeypatch):
    root = f"{data_root}/sf0.001"
    path, _ = applications.approval_model(spark, root)
    monkeypatch.setattr(applications, "APPROVAL_PARAMS", {**applications.APPROVAL_PARAMS, "numTrees": 3})
    assert applications.approval_model(spark, root)[0] != path


def test_later_applications_find_stored_items(spark, data_root, monkeypatch):
    root = f"{data_root}/sf0.001"
    built = farms.gold_layer(spark, root), farms.silver_fill(spark, root)
    monkeypatch.setattr(store, "_known", {})  # as in a new application
    monkeypatch.setattr(farms, "_gold_build", None)
    assert (farms.gold_layer(spark, root), farms.silver_fill(spark, root)) == built


def test_csv_columns_match_by_name_and_quotes_survive(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Farmer ID,Crop\n1,"the ""red"", wheat"\n')
    (tmp_path / "b.csv").write_text("Crop,Farmer ID\nrice,2\n")
    rows = files.read_raw_csv(spark, str(tmp_path)).collect()
    assert {(r["farmer_id"], r["crop"], r["source_file"]) for r in rows} == {
        ("1", 'the "red", wheat', "a.csv"),
        ("2", "rice", "b.csv"),
    }


def test_timestamps_with_any_fraction_are_well_formed(spark, tmp_path):
    times = ["2024-01-01T00:00:00Z", "2024-01-01T00:00:00.123Z", "2024-01-01T00:00:00.123456Z"]
    (tmp_path / "a.json").write_text("".join(f'{{"application_id": 1, "ingested_at": "{t}"}}\n' for t in times))
    rows = files.parse_application_lines(spark, str(tmp_path)).select("malformed", "row.ingested_at").collect()
    assert not any(r["malformed"] for r in rows)
    assert sorted(r["ingested_at"] for r in rows) == [dt.datetime(2024, 1, 1, 0, 0, 0, us) for us in (0, 123000, 123456)]


def test_every_key_is_read_or_set_aside(spark):
    keys = ["12", " 007 ", "12\n", "99999999999999999999", "", None, "x1"]
    df = spark.createDataFrame([(k,) for k in keys], "k STRING")
    rows = df.select("k", is_valid_key("k").alias("ok"), parse_key("k").alias("v"), parse_number("k").alias("n")).collect()
    assert [r["v"] for r in rows] == [12, 7, None, None, None, None, None]
    assert all(r["ok"] == (r["v"] is not None) for r in rows)
    assert rows[2]["n"] is None


def test_rewriting_a_layer_with_no_rows_leaves_it_empty(spark, tmp_path):
    df = spark.range(3)
    files.write_layer(df, str(tmp_path), "numbers")
    files.write_layer(df.where("id < 0"), str(tmp_path), "numbers")
    assert files.read_layer(spark, str(tmp_path), "numbers").count() == 0


def test_generated_text_leaves_large_ids_alone(spark):
    df = spark.createDataFrame([(2**53 + 1, "p", "r"), (None, "q", "s")], "id LONG, prompt STRING, rule STRING")

    def connect():
        return lambda prompt: "made up for the test" if prompt == "p" else None

    rows = generate_text(df, "prompt", "rule", connect).collect()
    assert [(r["id"], r["advice"], r["advice_source"]) for r in rows] == [
        (2**53 + 1, "made up for the test", "llm"),
        (None, "s", "rules"),
    ]


def test_small_importances_round_up(spark):
    df = spark.createDataFrame([(0.0004,), (0.0005,), (0.0009,), (0.72,), (0.0,)], "v DOUBLE")
    assert [r[0] for r in df.select(decimals("v", 3)).collect()] == ["0.000", "0.001", "0.001", "0.720", "0.000"]
