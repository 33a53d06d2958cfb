"""Percentiles over moving spans of days, from a stored summary of each day.

A summary counts a day's rows for each value. It suits values with a small range, such as
scores: its size then has a bound whatever the number of rows, it can be added to others,
and percentiles taken from it are exact.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAILY_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def summarise_days(rows: DataFrame, day: str, value: str) -> DataFrame:
    """One row for each day: (day, counts), with the number of rows of each value."""
    counted = rows.groupBy(F.col(day).alias("day"), F.col(value).alias("value")).agg(F.count("*").alias("n"))
    return counted.groupBy("day").agg(F.collect_list(F.struct("value", "n")).alias("counts"))


def moving_percentiles(
    summaries: DataFrame, days: int, percentiles: Mapping[str, float] = DAILY_PERCENTILES
) -> DataFrame:
    """For each day, the rows of the ``days`` days that end with it and percentiles of their values.

    A percentile q of n rows is the smallest value that at least q * n of them don't exceed.
    """
    counts = summaries.select("day", F.inline("counts"))
    until = F.sequence("day", F.date_add("day", days - 1))
    spans = (
        counts.withColumn("day", F.explode(until))
        .join(summaries.select("day"), "day", "left_semi")
        .groupBy("day", "value")
        .agg(F.sum("n").alias("n"))
    )
    of_day = Window.partitionBy("day")
    so_far = of_day.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = spans.withColumns({"so_far": F.sum("n").over(so_far), "total": F.sum("n").over(of_day)})
    return ranked.groupBy("day").agg(
        F.max("total").alias("n"),
        *[F.min(F.when(F.col("so_far") >= q * F.col("total"), F.col("value"))).alias(name) for name, q in percentiles.items()],
    )
