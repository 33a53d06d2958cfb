"""Gold scoring laws: cut points, percentiles, calibration round trip."""

import bisect
import statistics
from statistics import NormalDist

from pyspark.sql import functions as F

from tillage.operators import scoring
from tillage.plans import farms


def test_cut_points_give_the_design_table():
    cuts = scoring.skew_normal_cut_points()
    assert all(a < b for a, b in zip(cuts, cuts[1:]))
    expected = {0.01: 512, 0.10: 622, 0.25: 680, 0.50: 737, 0.75: 780, 0.90: 811, 0.99: 853}
    for p, score in expected.items():
        assert 300 + bisect.bisect_right(cuts, p) == score
    n = 15000
    scores = [300 + bisect.bisect_right(cuts, (i + 0.5) / n) for i in range(n)]
    assert abs(statistics.mean(scores) - 725) < 0.01
    assert abs(statistics.stdev(scores) - 75) < 0.05


def test_shape_zero_is_the_normal_distribution():
    loc, scale = scoring.skew_normal_parameters(725, 75, 0.0)
    for x in (500.0, 650.0, 725.0, 810.0):
        assert abs(scoring.skew_normal_cdf(x, loc, scale, 0.0) - NormalDist(725, 75).cdf(x)) < 1e-12


def test_score_from_percentile_merges_equal_cuts(spark):
    cuts = [0.1, 0.1, 0.5, 0.9]
    df = spark.createDataFrame([(0.05,), (0.1,), (0.3,), (0.5,), (0.95,)], "percentile DOUBLE")
    got = [r[0] for r in scoring.score_from_percentile(df, cuts).select("synthetic_agri_cibil").collect()]
    assert got == [300, 302, 302, 303, 304]


def test_gold_laws_and_calibration_round_trip(spark, data_root):
    root = f"{data_root}/sf0.01"
    gold = farms.build_farm_gold(spark, root)
    rows = gold.select("farmer_id", "composite", "percentile", "synthetic_agri_cibil").collect()
    assert abs(statistics.mean(r["percentile"] for r in rows) - 0.5) < 1e-9
    assert all(0 < r["percentile"] < 1 for r in rows)
    ordered = sorted(rows, key=lambda r: r["composite"])
    assert all(a["synthetic_agri_cibil"] <= b["synthetic_agri_cibil"] for a, b in zip(ordered, ordered[1:]))
    served = {r["farmer_id"]: (r["composite"], r["synthetic_agri_cibil"])
              for r in farms.score_new_farms(spark, root).collect()}
    assert all(served[r["farmer_id"]] == (r["composite"], r["synthetic_agri_cibil"]) for r in rows)
    calibration = farms.farm_calibration(spark, root)
    thresholds = sorted((int(r["name"]), r["value"]) for r in calibration.where(F.col("kind") == "score").collect())
    assert all(a[1] < b[1] for a, b in zip(thresholds, thresholds[1:]))


def test_approx_percentile_within_one_hundredth(spark, data_root):
    root = f"{data_root}/sf0.01"
    exact = {r["farmer_id"]: r["percentile"] for r in farms.population_percentile(spark, root).collect()}
    approx = farms.approx_population_percentile(spark, root).collect()
    assert len(approx) == len(exact)
    assert max(abs(r["percentile"] - exact[r["farmer_id"]]) for r in approx) <= 0.01
    by_comp = sorted((r["composite"], r["percentile"]) for r in approx)
    assert all(a[1] <= b[1] for a, b in zip(by_comp, by_comp[1:]))


def test_median_fill_is_a_value_near_the_middle(spark, data_root):
    root = f"{data_root}/odd"
    raw = farms.combine_sources(spark, root)
    filled = farms.fill_missing_median(spark, root)
    for metric in ("crop_yield", "rainfall", "soil_quality"):
        values = [r[0] for r in raw.select(metric).collect() if r[0] is not None]
        missing = [r["farmer_id"] for r in raw.where(F.col(metric).isNull()).collect()]
        fills = {r[metric] for r in filled.where(F.col("farmer_id").isin(missing)).collect()}
        assert len(fills) == 1
        m = fills.pop()
        assert m in values
        n = len(values)
        assert sum(v <= m for v in values) >= 0.49 * n and sum(v >= m for v in values) >= 0.49 * n


def test_score_distribution_near_design(spark, data_root):
    summary = farms.gold_score_summary(spark, f"{data_root}/sf0.1").first()
    assert abs(summary["mean_score"] - 725) < 1.0 and abs(summary["sd_score"] - 75) < 1.0
    assert 300 <= summary["min_score"] and summary["max_score"] <= 900
