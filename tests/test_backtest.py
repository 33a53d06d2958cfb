"""Replayed quarters see earlier loans alone."""

import datetime as dt

from pyspark.sql import functions as F

from tillage.operators.runs import read_runs
from tillage.plans import backtest
from tillage.plans.applications import runs_path


def test_every_quarter_is_foreseen_from_the_loans_before_it(spark, data_root):
    root = f"{data_root}/sf0.01"
    found = backtest.backtest_default_model(spark, root).toPandas()
    loans = backtest.replayed_loans(spark, root).select("loan_id", "quarter", "disbursed_at", "defaulted").toPandas()
    tested = 0
    for quarter in sorted(set(loans["quarter"])):
        start = dt.datetime.combine(quarter, dt.time())
        earlier, own = loans[loans["disbursed_at"] < start], loans[loans["quarter"] == quarter]
        rows = found[found["quarter"] == quarter]
        if earlier["defaulted"].nunique() < 2:
            assert rows.empty
            continue
        tested += 1
        assert sorted(rows["loan_id"]) == sorted(own["loan_id"]) and set(rows["training_loans"]) == {len(earlier)}
    assert tested and found["p_default"].between(0, 1).all()
    right = ((found["p_default"] > 0.5) == (found["defaulted"] == 1)).mean()
    assert right > max(found["defaulted"].mean(), 1 - found["defaulted"].mean())
    runs = read_runs(spark, runs_path(spark, root)).where(F.col("experiment") == backtest.BACKTEST_EXPERIMENT)
    assert runs.count() == tested


def test_later_loans_change_nothing(spark, data_root):
    loans = backtest.replayed_loans(spark, f"{data_root}/sf0.01")
    quarter = backtest.tested_quarters(loans)[3]
    whole = backtest.predict_quarter(loans, quarter)
    until_then = backtest.predict_quarter(loans.where(F.col("quarter") <= F.lit(quarter)).repartition(5), quarter)
    assert whole.count() > 0 and sorted(whole.collect()) == sorted(until_then.collect())
