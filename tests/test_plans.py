"""Physical plans: scoring adds no shuffle or Python worker; percentiles window over the histogram."""

from tillage.operators import models
from tillage.plans import applications as apps
from tillage.plans import farms


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_assessment_is_one_shuffle_and_no_python(spark, data_root):
    root = f"{data_root}/sf0.001"
    path = apps.stored_approval_model(spark, root)
    plan = _plan(apps.assess_applications(apps.validated(spark, root), models.load_model(path)))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_served_scores_need_no_shuffle(spark, data_root):
    from tillage.operators import scoring

    root = f"{data_root}/sf0.001"
    plan = _plan(scoring.score_new_farms(farms.combined(spark, root), farms.calibration(spark, root)))
    assert "Exchange" not in plan and "Python" not in plan


def test_percentile_window_reads_the_histogram(spark, data_root):
    root = f"{data_root}/sf0.001"
    plan = _plan(farms.population_percentile(spark, root))
    below_window = plan.split("Window", 1)[1]
    assert "HashAggregate" in below_window


def test_current_versions_limit_before_the_shuffle(spark, data_root):
    plan = _plan(apps.current(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_layers_read_back_only_the_newest_version(spark, tmp_path):
    from tillage.sources import files

    first = spark.createDataFrame([(1, 1.0)], "farmer_id BIGINT, x DOUBLE")
    second = spark.createDataFrame([(2, 2.0), (3, None)], "farmer_id BIGINT, x DOUBLE")
    files.write_layer(first, str(tmp_path), "silver")
    files.write_layer(second, str(tmp_path), "silver")
    back = files.read_layer(spark, str(tmp_path), "silver")
    assert back.schema == second.schema
    assert sorted(back.collect()) == sorted(second.collect())
