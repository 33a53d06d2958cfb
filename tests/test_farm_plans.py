"""Cheapest improvement plans, against trying every combination."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillage import settings
from tillage.operators import scoring
from tillage.plans import farms


def score_of(calibration, values):
    """Scores of farms given as arrays of their five metrics."""
    total = 0.0
    for metric, weight in settings.SCORE_WEIGHTS:
        lo, hi = calibration.ranges[metric]
        total = total + weight * np.clip((values[metric] - lo) / (hi - lo), 0.0, 1.0)
    composite = np.floor(total * settings.COMPOSITE_SCALE + 0.5)
    scores = np.array([score for score, _ in calibration.thresholds])
    smallest = np.array([least for _, least in calibration.thresholds])
    return scores[np.maximum(np.searchsorted(smallest, composite, side="right") - 1, 0)]


def cheapest_by_trying(calibration, farm):
    """Lowest cost over all soil and fertilizer raises, each with the least yield raise by bisection."""
    values = {m: calibration.fill[m] if farm[m] is None else farm[m] for m in settings.FARM_METRICS}
    most = {m: int(np.ceil(max(calibration.ranges[m][1] - values[m], 0))) for m in settings.CHANGEABLE_METRICS}
    soil, fertilizer = np.meshgrid(np.arange(most["soil_quality"] + 1), np.arange(most["fertilizer_usage"] + 1))
    band = score_of(calibration, values) // settings.SCORE_BAND

    def higher(raised):
        raised = {**values, "crop_yield": values["crop_yield"] + raised,
                  "soil_quality": values["soil_quality"] + soil, "fertilizer_usage": values["fertilizer_usage"] + fertilizer}
        return score_of(calibration, raised) // settings.SCORE_BAND > band

    low, high = np.full(soil.shape, -1), np.full(soil.shape, most["crop_yield"])
    possible = higher(high)
    while (high - low > 1).any():
        middle = (low + high) // 2
        enough = higher(middle)
        low, high = np.where(enough, low, middle), np.where(enough, middle, high)
    cost = high**2 + 2500 * soil**2 + 60 * fertilizer**2
    return int(cost[possible].min()) if possible.any() else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_no_combination_is_cheaper(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    calibration = farms.calibration(spark, root)
    found = {row["farmer_id"]: row for row in farms.cheapest_farm_plan(spark, root).collect()}
    given = {row["farmer_id"]: row for row in farms.combined(spark, root).collect()}
    assert found.keys() == given.keys()
    for farmer in sorted(found)[:150]:
        row = found[farmer]
        assert row["cost"] == cheapest_by_trying(calibration, given[farmer])
    for row in found.values():
        if row["cost"] is None:
            assert row["raise_yield"] is None and row["new_score"] is None
        else:
            assert row["cost"] == row["raise_yield"] ** 2 + 2500 * row["raise_soil"] ** 2 + 60 * row["raise_fertilizer"] ** 2
            assert row["new_score"] // 50 > row["synthetic_agri_cibil"] // 50


def test_plans_are_never_dearer_than_a_single_raise(spark, data_root):
    root = f"{data_root}/sf0.01"
    costs = F.create_map(*[F.lit(x) for pair in settings.RAISE_COSTS.items() for x in pair])
    single = farms.farm_advice_amounts(spark, root).where("change is not null").withColumn(
        "single", costs[F.col("metric")] * F.col("change") * F.col("change"))
    both = single.join(farms.cheapest_farm_plan(spark, root), "farmer_id")
    assert both.count() > 0 and both.where("cost is null or cost > single").count() == 0


def test_metrics_outside_the_fitted_range(spark):
    """Made-up farms below and above the range that the calibration was fitted on."""
    calibration = scoring.Calibration(
        fill={m: 5.0 for m in settings.FARM_METRICS},
        ranges={m: (4.0, 24.0) for m in settings.FARM_METRICS},
        thresholds=[(500, 0.0), (560, 300_000.0), (610, 600_000.0), (660, 990_000.0)],
    )
    rows = [(1, 0.0, 9.5, 9.0, 1.0, 30.0), (2, 2.0, 4.0, 4.0, 3.0, 0.5), (3, None, 20.0, 24.0, 23.5, 22.0), (4, 24.0, 24.0, 24.0, 24.0, 24.0)]
    given = spark.createDataFrame(rows, "farmer_id BIGINT, " + ", ".join(f"{m} DOUBLE" for m in settings.FARM_METRICS))
    found = {row["farmer_id"]: row for row in scoring.cheapest_raises(given, calibration).collect()}
    for farm in given.collect():
        assert found[farm["farmer_id"]]["cost"] == cheapest_by_trying(calibration, farm)
    assert found[4]["cost"] is None and found[2]["cost"] is not None
