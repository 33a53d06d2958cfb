"""Parsing, formatting and validation column functions against plain Python."""

import random

import pytest
from pyspark.sql import functions as F

from tillage.functions import formatting as fmt
from tillage.functions.parsing import parse_key, parse_number
from tillage.operators.cleaning import normalize_name, normalized_names

# Raw text as uploads deliver it (made up for the test, including junk).
RAW_NUMBERS = [
    ("3022.2", 3022.2), (" 3580.8  ", 3580.8), ("-1.5e2", -150.0), ("+7", 7.0), ("5.", 5.0),
    ("3,506", None), ("3588.1 units", None), ("n/a", None), ("NA", None), ("NaN", None),
    ("inf", None), ("-", None), ("unknown", None), ("null", None), ("", None), (" ", None),
    ("1e999", None), (None, None), ("0x1A", None), ("１２", None),
]
RAW_KEYS = [
    ("2994", 2994), (" 78 ", 78), ("007", 7), ("?", None), ("NA", None), ("F-unknown", None),
    ("", None), (None, None), ("12a", None), ("99999999999999999999999", None), ("-5", None),
]


def test_parse_number(spark):
    df = spark.createDataFrame([(t,) for t, _ in RAW_NUMBERS], "t STRING")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [v for _, v in RAW_NUMBERS]


def test_parse_key(spark):
    df = spark.createDataFrame([(t,) for t, _ in RAW_KEYS], "t STRING")
    got = [r[0] for r in df.select(parse_key("t")).collect()]
    assert got == [v for _, v in RAW_KEYS]


def test_formats_match_python(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(3000):
        loan = rng.randrange(1, 1000) * 100_000
        income = rng.randrange(1, 1000) * 100_000 + rng.choice([0, 1, 50_000])
        conf = rng.randrange(0, 201) / 200
        money = rng.randrange(-10**9, 10**10)
        rows.append((loan / income, conf, money))
    rows += [(0.125, 0.5, 0), (2.0, 0.95, 10_000_000), (1000.0, 1.0, -1), (999.0, 0.905, 100)]
    df = spark.createDataFrame(rows, "r DOUBLE, c DOUBLE, m BIGINT")
    out = df.select(fmt.ratio("r").alias("r"), fmt.percent("c").alias("c"), fmt.money("m").alias("m")).collect()
    for (r, c, m), got in zip(rows, out):
        assert got["r"] == f"{r:.2f}x"
        assert got["c"] == f"{c:.1%}"
        assert got["m"] == f"₹{m:,}"


def test_title_label(spark):
    df = spark.createDataFrame([("cibil_score",), ("residential_assets_value",), ("_x_",)], "n STRING")
    assert [r[0] for r in df.select(fmt.title_label("n")).collect()] == [
        "Cibil Score", "Residential Assets Value", "X"]


def test_normalize_names():
    assert normalize_name(" Farm-Size (acres) ") == "farm_size_acres"
    assert normalize_name("_cibil_score") == "cibil_score"
    assert normalize_name("Fertilizer  Usage") == "fertilizer_usage"
    assert normalize_name(normalize_name("Crop Yield")) == "crop_yield"
    with pytest.raises(ValueError):
        normalized_names(["Crop Yield", "crop_yield"])
    with pytest.raises(ValueError):
        normalized_names(["()"])


def test_validation_flags_each_bound(spark):
    from tillage.operators.applications import validate_applications

    base = dict(education=" GRADUATE", employment="Self-Employed", no_of_dependents=0, income_annum=100_000,
                loan_amount=100_000_000, loan_term=360, cibil_score=900, residential_assets_value=0,
                commercial_assets_value=100_000_000, luxury_assets_value=50_000_000, bank_asset_value=0)
    bad = [("no_of_dependents", -1), ("no_of_dependents", 11), ("income_annum", 99_999),
           ("loan_amount", 100_000_001), ("loan_term", 18), ("cibil_score", 299), ("cibil_score", 901),
           ("education", "Post Graduate"), ("employment", "Retired"), ("bank_asset_value", None)]
    rows = [base] + [{**base, k: v} for k, v in bad]
    schema = ("education STRING, employment STRING, no_of_dependents INT, income_annum BIGINT, "
              "loan_amount BIGINT, loan_term INT, cibil_score INT, residential_assets_value BIGINT, "
              "commercial_assets_value BIGINT, luxury_assets_value BIGINT, bank_asset_value BIGINT")
    df = spark.createDataFrame([tuple(r.values()) for r in rows], schema)
    out = validate_applications(df).collect()
    assert out[0]["is_valid"] and list(out[0]["violations"]) == []
    for (field, _), r in zip(bad, out[1:]):
        assert list(r["violations"]) == [field] and not r["is_valid"]
