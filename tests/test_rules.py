"""Decision rules on hand-made boundary rows (the values are made up for the test)."""

import pytest

from tillage.plans.applications import assessment

COLUMNS = (
    "application_id INT, is_valid BOOLEAN, prediction INT, p_reject DOUBLE, p_approve DOUBLE, "
    "cibil_score INT, income_annum BIGINT, loan_amount BIGINT, residential_assets_value BIGINT, "
    "commercial_assets_value BIGINT, luxury_assets_value BIGINT, bank_asset_value BIGINT"
)

# (status, confidence, score, income, loan) -> expected (tier, band, ratio_text, reasons)
CASES = [
    ("Approved", 0.95, 700, 5_000_000, 10_000_000, "STRONG", "good", "2.00x", None),
    ("Approved", 0.90, 700, 5_000_000, 10_000_000, "CONDITIONAL", None, "2.00x", None),
    ("Approved", 0.95, 750, 5_000_000, 10_000_000, "STRONG", "good", "2.00x", None),
    ("Approved", 0.95, 751, 5_000_000, 10_000_000, "STRONG", "excellent", "2.00x", None),
    ("Approved", 0.95, 300, 100_000, 100_000_000, "STRONG", "good", "1000.00x", None),
    ("Approved", 0.80, 700, 800_000, 100_000, "CONDITIONAL", None, "0.12x", None),
    ("Rejected", 0.80, 650, 2_000_000, 6_000_000, "REJECTION_LIKELY", None, "3.00x", ["MULTIPLE_FACTORS"]),
    ("Rejected", 0.80, 649, 5_000_000, 10_000_000, "REJECTION_LIKELY", None, "2.00x", ["LOW_CREDIT_SCORE"]),
    ("Rejected", 0.80, 700, 2_000_000, 6_000_001, "REJECTION_LIKELY", None, "3.00x", ["HIGH_LOAN_TO_INCOME"]),
    ("Rejected", 0.80, 700, 1_999_999, 1_000_000, "REJECTION_LIKELY", None, "0.50x", ["LOW_INCOME"]),
    ("Rejected", 0.80, 500, 1_000_000, 10_000_000, "REJECTION_LIKELY", None, "10.00x",
     ["LOW_CREDIT_SCORE", "HIGH_LOAN_TO_INCOME", "LOW_INCOME"]),
    ("Rejected", 0.80, 700, 0, 1_000_000, "REJECTION_LIKELY", None, "999.00x", ["HIGH_LOAN_TO_INCOME", "LOW_INCOME"]),
    ("Error", 0.00, 700, 5_000_000, 10_000_000, None, None, "2.00x", None),
]


@pytest.fixture(scope="module")
def assessed(spark):
    rows = []
    for i, (status, conf, score, income, loan, *_) in enumerate(CASES):
        pred = 1 if status == "Approved" else 0
        p_approve = conf if pred == 1 else 1 - conf
        rows.append((i, status != "Error", pred, 1 - p_approve, p_approve, score, income, loan, 0, 0, 0, 0))
    out = assessment(spark.createDataFrame(rows, COLUMNS)).orderBy("application_id").collect()
    return out


@pytest.mark.parametrize("i", range(len(CASES)))
def test_boundary_case(assessed, i):
    status, conf, score, income, loan, tier, band, ratio_text, reasons = CASES[i]
    r = assessed[i]
    assert r["status"] == status
    assert r["tier"] == tier
    assert r["band"] == band
    assert r["ratio_text"] == ratio_text
    assert (list(r["reasons"]) if r["reasons"] is not None else None) == reasons
    if status == "Error":
        assert r["confidence"] == 0.0 and r["explanation"] is None
    else:
        assert r["explanation"].startswith(f"{tier} at {conf * 100:.1f}% confidence\n")


def test_recommendations_follow_reasons(assessed):
    generic = ["1. Improve financial profile", "2. Get co-signer", "3. Apply for smaller amount"]
    assert list(assessed[6]["actions"]) == generic
    assert list(assessed[9]["actions"]) == ["1. Apply for smaller amount"]
    assert list(assessed[10]["actions"]) == [
        "1. Improve credit score above 650",
        "2. Reduce loan amount or increase income",
        "3. Apply for smaller amount",
    ]
    assert assessed[10]["actions_text"] == "\n".join(assessed[10]["actions"])
    assert assessed[0]["actions"] is None


def test_rejection_text_states_score_and_ratio(assessed):
    text = assessed[10]["explanation"]
    assert "500" in text and "10.00x" in text
    lines = text.split("\n")
    assert lines[-3:] == list(assessed[10]["actions"])


def test_texts_are_picked_not_interpreted(spark):
    """Functions that take a lambda run uncompiled for every row, which large tables feel."""
    rows = spark.createDataFrame([(1, True, 0, 0.8, 0.2, 500, 1_000_000, 10_000_000, 0, 0, 0, 0)], COLUMNS)
    plan = assessment(rows).select("reasons", "actions", "explanation")._jdf.queryExecution().toString()
    assert "lambda" not in plan
