"""Reports against plain versions in pandas."""

import numpy as np
import pytest

from tillage.plans import applications, farms


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_latency_counts_first_arrivals(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    apps = spark.read.parquet(f"{root}/loan_applications.parquet")
    rows = apps.select("application_id", "ingested_at", "submitted_at", "channel").dropna(subset=["application_id"]).toPandas()
    first = rows.sort_values(["ingested_at", "submitted_at", "channel"]).drop_duplicates("application_id")
    first["hours"] = (first["ingested_at"] - first["submitted_at"]).dt.total_seconds() / 3600
    report = applications.channel_latency_report(spark, root).collect()
    assert sum(r["applications"] for r in report) == len(first)
    for r in report:
        own = first[first["channel"] == r["channel"]] if r["channel"] else first[first["channel"].isna()]
        assert r["applications"] == len(own)
        assert r["late_share"] == pytest.approx((own["hours"] > 24).mean())
        for q, value in ((0.5, r["p50_hours"]), (0.9, r["p90_hours"]), (0.99, r["p99_hours"])):
            hours = own["hours"].dropna().to_numpy()
            assert np.mean(hours <= value + 1e-9) >= q - 0.001 and np.mean(hours >= value - 1e-9) >= 1 - q - 0.001


def test_exposure_adds_up_to_the_loan_book(spark, data_root):
    root = f"{data_root}/sf0.001"
    loans = spark.read.parquet(f"{root}/loan_history.parquet").toPandas().drop_duplicates().dropna(subset=["farmer_id"])
    status = loans["status"].str.strip().str.lower()
    found = farms.farmer_loan_exposure(spark, root).toPandas()
    assert sorted(found["farmer_id"]) == sorted(loans["farmer_id"].unique())
    assert found["open_principal"].sum() == loans["principal"][status == "active"].sum()
    assert found["defaulted_principal"].sum() == loans["principal"][status == "defaulted"].sum()
    scored = found.dropna(subset=["synthetic_agri_cibil"])
    assert len(scored) and (scored["band_start"] == scored["synthetic_agri_cibil"] // 50 * 50).all()
