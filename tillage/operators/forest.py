"""Looking into a saved forest: its nodes, what it tests and what moved each decision.

A saved model keeps its trees as a small table of nodes, at most a few ten thousand rows
for a forest of moderate depth, whatever the size of the data it was trained on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def forest_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """Nodes of a saved forest: tree, node, share of class 1, and for splits feature, threshold and children.

    Rows with ``feature`` <= ``threshold`` go to ``left``; leaves have -1 there.
    """
    node = F.col("nodeData")
    stats = node["impurityStats"]
    return spark.read.parquet(f"{model_path}/stages/*/data").select(
        F.col("treeID").alias("tree"),
        node["id"].alias("node"),
        (stats[1] / (stats[0] + stats[1])).alias("share"),
        node["split"]["featureIndex"].alias("feature"),
        F.get(node["split"]["leftCategoriesOrThreshold"], F.lit(0)).alias("threshold"),
        node["leftChild"].alias("left"),
        node["rightChild"].alias("right"),
    )


def thresholds(nodes: DataFrame, feature: int) -> list[float]:
    """Values at which any tree parts rows by ``feature``; between two of them no decision changes."""
    rows = nodes.where((F.col("feature") == feature) & (F.col("left") >= 0)).select("threshold").distinct()
    return sorted(row["threshold"] for row in rows.collect())


class Contributions:
    """Credits each feature with the changes of the class 1 share along a row's paths.

    All rows that end in a leaf came there on the same path, so the credits of each leaf are
    added up once and a row only has to be led to its leaves.
    """

    def __init__(self, nodes: DataFrame, features: int):
        rows = nodes.orderBy("tree", "node").toPandas()
        sizes = rows.groupby("tree").size()
        first = sizes.cumsum().shift(fill_value=0)
        start = rows["tree"].map(first).to_numpy()
        own = np.arange(len(rows))
        inner = (rows["left"] >= 0).to_numpy()
        share = rows["share"].to_numpy()
        self.features = features
        self.roots = first.to_numpy()
        self.average = float(share[self.roots].mean())
        self.feature = np.where(inner, rows["feature"], 0)
        self.threshold = np.where(inner, rows["threshold"], 0.0)
        # A leaf leads to itself, where nothing changes any more.
        right, left = (np.where(inner, rows[side] + start, own) for side in ("right", "left"))
        self.children = np.column_stack([right, left]).ravel()
        self.credits = np.zeros((len(rows), features))
        steps = np.zeros(len(rows), dtype=np.int64)
        # Parents come before their children, so their own credits are known by then.
        for at in np.flatnonzero(inner):
            for child in (left[at], right[at]):
                self.credits[child] = self.credits[at]
                self.credits[child, self.feature[at]] += (share[child] - share[at]) / len(self.roots)
                steps[child] = steps[at] + 1
        self.depth = int(steps.max(initial=0))

    def of(self, values: np.ndarray) -> np.ndarray:
        """(rows, features) credits for (rows, features) inputs, averaged over the trees.

        One tree at a time, so that what is worked on stays small enough for the processor's cache.
        """
        flat = np.ascontiguousarray(values).ravel()
        offset = np.arange(len(values)) * self.features
        total = np.zeros((len(values), self.features))
        for root in self.roots:
            at = np.full(len(values), root)
            for _ in range(self.depth):
                goes_left = flat.take(offset + self.feature.take(at)) <= self.threshold.take(at)
                at = self.children.take(2 * at + goes_left)
            total += self.credits.take(at, axis=0)
        return total

    def column(self, inputs: Column) -> Column:
        """The credits as an array, for a column with the array of all inputs."""

        def credited(batch: pa.Array) -> pa.Array:
            values = batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), self.features)
            ends = np.arange(0, len(batch) * self.features + 1, self.features, dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(self.of(values).ravel()))

        return F.arrow_udf(credited, "array<double>")(inputs)
