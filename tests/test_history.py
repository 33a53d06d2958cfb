"""Jobs that look back in time, against plain loops over each farmer's rows."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tillage.operators import farm, scoring
from tillage.operators.timeline import known_at, unchanged_periods
from tillage.plans import farms


def arrivals(spark, root):
    """Details and readings of each farmer as tuples that sort like their versions."""
    def ordered(values):  # nulls are the smallest
        return tuple((value is not None, value or 0) for value in values)

    details, readings = defaultdict(list), defaultdict(list)
    for row in farm.cast_farm_metrics(farms.details_raw(spark, root)).collect():
        values = (row["crop_yield"], row["farm_size"], row["fertilizer_usage"])
        details[row["farmer_id"]].append((row["submitted_at"], ordered(values), values))
    for row in farm.cast_environment(farms.environment_raw(spark, root)).collect():
        values = (row["rainfall"], row["soil_quality"])
        version = (row["observed_at"], row["received_at"], ordered(values))
        readings[row["farmer_id"]].append((row["received_at"], version, values))
    return details, readings


def known(details, readings, farmer, at):
    own = max((row for row in details[farmer] if row[0] <= at), default=None, key=lambda row: row[:2])
    read = max((row for row in readings[farmer] if row[0] <= at), default=None, key=lambda row: row[1])
    return own and own[2], (read or (0, 0, (None, None)))[2]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loans_see_only_what_was_known(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    details, readings = arrivals(spark, root)
    expected = {}
    for loan in farms.loan_book(spark, root).collect():
        if loan["farmer_id"] is not None and loan["defaulted"] is not None:
            own, read = known(details, readings, loan["farmer_id"], loan["disbursed_at"])
            expected[loan["loan_id"]] = (
                loan["farmer_id"], loan["disbursed_at"], *(own or (None,) * 3), *read, loan["defaulted"]
            )
    found = farms.loan_training_snapshot(spark, root).collect()
    assert found[0].__fields__[-1] == "defaulted"
    assert len(found) == len(expected)
    assert {row["loan_id"]: tuple(row)[1:] for row in found} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_score_history_equals_scoring_at_every_arrival(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    details, readings = arrivals(spark, root)
    times = []
    for farmer in details:
        if farmer is not None:
            first = min(row[0] for row in details[farmer])
            for at in {row[0] for row in details[farmer] + readings[farmer] if row[0] >= first}:
                own, read = known(details, readings, farmer, at)
                times.append((farmer, at, own[0], own[1], read[0], read[1], own[2]))
    schema = "farmer_id LONG, at TIMESTAMP, crop_yield DOUBLE, farm_size DOUBLE, rainfall DOUBLE, soil_quality DOUBLE, fertilizer_usage DOUBLE"
    scored = scoring.score_new_farms(spark.createDataFrame(times, schema), farms.calibration(spark, root))
    expected = defaultdict(list)
    for row in sorted(scored.collect(), key=lambda row: (row["farmer_id"], row["at"])):
        own = expected[row["farmer_id"]]
        if not own or own[-1][1] != row["synthetic_agri_cibil"]:
            own.append((row["at"], row["synthetic_agri_cibil"]))
    found = defaultdict(list)
    for row in sorted(farms.farm_score_history(spark, root).collect(), key=lambda row: (row["farmer_id"], row["valid_from"])):
        own = found[row["farmer_id"]]
        assert not own or own[-1][2] == row["valid_from"]
        own.append((row["valid_from"], row["synthetic_agri_cibil"], row["valid_to"]))
    assert all(own[-1][2] is None for own in found.values())
    assert {farmer: [row[:2] for row in own] for farmer, own in found.items()} == expected
    now = {row["farmer_id"]: row["synthetic_agri_cibil"] for row in farms.score_new_farms(spark, root).collect()}
    assert {farmer: own[-1][1] for farmer, own in found.items()} == now


def test_timelines_over_many_days(spark):
    chance = random.Random(4)
    start = dt.datetime(2024, 3, 1)
    rows = [
        (key, start + dt.timedelta(hours=chance.randint(0, 400)), chance.choice([None, 1, 2, 3, 4]))
        for key in (1, 1, 1, 2, None) for _ in range(80)
    ]
    events = spark.createDataFrame(rows, "k LONG, at TIMESTAMP, v INT").withColumn("v", F.when(F.col("v").isNotNull(), F.struct("v")))
    best = {(k, at): max((w for j, t, w in rows if j == k and t <= at and w is not None), default=None) for k, at, _ in rows}
    found = known_at(events, "k", "at", ["v"]).collect()
    assert len(found) == len(rows)
    assert all((row["v"] and row["v"]["v"]) == best[row["k"], row["at"]] for row in found if row["k"] is not None)

    states = sorted({(k, at): v for k, at, v in rows if k}.items())
    periods = []
    for (k, at), v in states:
        if not periods or periods[-1][0] != k or periods[-1][2] != v:
            periods.append((k, at, v))
    frame = spark.createDataFrame([(k, at, v) for (k, at), v in states], "k LONG, at TIMESTAMP, v INT")
    found = sorted(unchanged_periods(frame, "k", "at", "v").collect(), key=lambda row: (row["k"], row["valid_from"]))
    assert [(row["k"], row["valid_from"], row["v"]) for row in found] == periods
    ends = [then[1] if then[0] == now[0] else None for now, then in zip(periods, [*periods[1:], (None,)])]
    assert [row["valid_to"] for row in found] == ends
