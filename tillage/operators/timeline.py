"""What was known at a time, and how long a value held.

Both look back along a key's events. A window over the whole key would put all events of
a very busy one into one task, so timelines are cut into days: each day is worked on by
itself and starts from a row that carries over what the days before it have shown. Only
one row for each key and day is ever put in order over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def known_at(events: DataFrame, key: str, at: str, facts: Sequence[str]) -> DataFrame:
    """``events`` with each fact replaced by the largest one that ``key`` had by the time ``at``.

    Facts are structs that begin with what makes one newer than another; events without a
    fact have null there. Facts of the same time count, so the order of equal times doesn't
    matter.
    """
    events = events.withColumn("_day", F.date_trunc("day", F.col(at)))
    days = events.groupBy(key, "_day").agg(*[F.max(fact).alias(fact) for fact in facts])
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(key, "_day", *[F.max(fact).over(earlier).alias(fact) for fact in facts])
    rows = events.withColumn("_event", F.lit(True)).unionByName(carried, allowMissingColumns=True)
    # Carried rows have no time and so come first.
    so_far = Window.partitionBy(key, "_day").orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumns({fact: F.max(fact).over(so_far) for fact in facts}).where("_event").drop("_day", "_event")


def unchanged_periods(states: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """Longest periods in which ``value`` stayed the same: (key, valid_from, valid_to, value).

    Every row of ``states`` tells the value from its time on; rows of the same time must agree.
    A period ends where the next one begins; the last one has no end.
    """
    by_day = Window.partitionBy(key).orderBy("_day")
    in_day = Window.partitionBy(key, "_day").orderBy(F.col("valid_from").asc_nulls_first())
    states = states.select(key, F.date_trunc("day", F.col(at)).alias("_day"), F.col(at).alias("valid_from"), F.struct(value).alias("_value"))
    last = states.groupBy(key, "_day").agg(F.max_by("_value", "valid_from").alias("_value"))
    opening = last.select(key, "_day", F.lag("_value").over(by_day).alias("_value")).where("_value is not null")
    before = F.lag("_value").over(in_day)
    changes = (
        states.unionByName(opening, allowMissingColumns=True)
        .withColumn("_before", before)
        .where(F.col("valid_from").isNotNull() & ~F.col("_value").eqNullSafe(F.col("_before")))
        .drop("_before")
    )
    first = changes.groupBy(key, "_day").agg(F.min("valid_from").alias("valid_from"))
    closing = first.select(key, "_day", F.lead("valid_from").over(by_day).alias("valid_from")).where("valid_from is not null")
    return (
        changes.unionByName(closing, allowMissingColumns=True)
        .withColumn("valid_to", F.lead("valid_from").over(in_day))
        .where("_value is not null")
        .select(key, "valid_from", "valid_to", F.col(f"_value.{value}").alias(value))
    )
