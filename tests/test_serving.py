"""Advice with amounts, the tuned model in service and the second look at thin files."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillage.operators import scoring
from tillage.plans import farms


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_amounts_are_the_smallest_that_reach_a_higher_band(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    calibration = farms.calibration(spark, root)
    amounts = farms.farm_advice_amounts(spark, root)
    rows = farms.combined(spark, root).join(amounts, "farmer_id")
    filled = {m: F.coalesce(m, F.lit(v)) for m, v in calibration.fill.items() if v is not None}

    def score_after(change) -> pd.DataFrame:
        changed = rows.withColumns(filled).withColumns(
            {m: F.when(F.col("metric") == m, F.col(m) + change).otherwise(F.col(m)) for m in filled}
        )
        scored = scoring.score_new_farms(changed, calibration, "after")
        return scored.toPandas().sort_values(["farmer_id", "metric"]).reset_index(drop=True)

    at = score_after(F.coalesce("change", F.lit(10**12)))
    below = score_after(F.coalesce(F.col("change") - 1, F.lit(10**12)))
    assert len(at) == 3 * farms.combined(spark, root).count()
    band, possible = at["synthetic_agri_cibil"] // 50, at["change"].notna()
    assert possible.any() and (at["change"][possible] >= 1).all()
    assert (at["after"][possible] // 50 > band[possible]).all()
    assert (at["after"][possible] == at["new_score"][possible]).all()
    assert (below["after"] // 50 == band).all()
    assert at["new_score"][~possible].isna().all()
