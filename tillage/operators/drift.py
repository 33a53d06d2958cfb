"""How far the distribution of a value has moved from a baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 100


def value_counts(values: DataFrame, group: str) -> DataFrame:
    """How often each group and the baseline have each value.

    ``values`` has (feature, value, ``group``, is_baseline); the result (feature, ``group``,
    value, n, base) is read several times by ``largest_distances``, so store it.
    """
    return values.groupBy("feature", group, "value").agg(
        F.count("*").alias("n"), F.count_if("is_baseline").alias("base")
    )


def largest_distances(counts: DataFrame, group: str) -> DataFrame:
    """Largest difference between each group's and the baseline's share of values up to v, over all v.

    Takes stored ``value_counts``; returns (``group``, feature, n, drift), where drift is null
    without a baseline.

    The values of a feature are cut into slices by its approximate quantiles; counts add up
    inside each slice, on top of the sum of the slices before it. So no task has to sort a
    whole feature. A group's share only changes at its own values, and the baseline's only
    rises, so the largest difference is found at a value of the group or just before one.
    """
    cuts = [i / SLICES for i in range(1, SLICES)]
    bounds = counts.groupBy("feature").agg(F.percentile_approx("value", cuts, 1000).alias("bounds"))
    slice_ = F.size(F.filter("bounds", lambda bound: bound < F.col("value")))
    counts = counts.join(F.broadcast(bounds), "feature").withColumn("slice", slice_).drop("bounds")

    # One row for each feature, slice and group: what the slices before it add up to.
    sums = counts.groupBy("feature", "slice", group).agg(F.sum("n").alias("n"), F.sum("base").alias("base"))
    slices = sums.groupBy("feature", "slice").agg(F.sum("base").alias("base"))
    before = Window.partitionBy("feature").orderBy("slice")
    slices = slices.select(
        "feature", "slice", (F.sum("base").over(before) - F.col("base")).alias("base_before"),
        F.sum("base").over(Window.partitionBy("feature")).alias("base_total"),
    )
    own = Window.partitionBy("feature", group)
    sums = sums.select(
        "feature", "slice", group, (F.sum("n").over(own.orderBy("slice")) - F.col("n")).alias("n_before"),
        F.sum("n").over(own).alias("n_total"),
    )
    rows = counts.join(slices, ["feature", "slice"]).join(sums, ["feature", "slice", group])

    in_slice = Window.partitionBy("feature", "slice").orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    at_value = Window.partitionBy("feature", "slice", "value")
    in_group = Window.partitionBy("feature", "slice", group).orderBy("value")
    base_to = F.col("base_before") + F.sum("base").over(in_slice)
    rows = rows.select(
        "feature", group, "n", "n_total", "base_total",
        base_to.alias("base_to"), (base_to - F.sum("base").over(at_value)).alias("base_under"),
        (F.col("n_before") + F.sum("n").over(in_group)).alias("n_to"),
    )

    def difference(own_count, base_count):
        return F.abs(own_count / F.col("n_total") - base_count / F.nullif("base_total", F.lit(0)))

    at, under = difference(F.col("n_to"), F.col("base_to")), difference(F.col("n_to") - F.col("n"), F.col("base_under"))
    return rows.groupBy(group, "feature").agg(
        F.max("n_total").alias("n"), F.max(F.greatest(at, under)).alias("drift")
    )
