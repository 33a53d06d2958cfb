"""Keyed upserts into a stored table, newest version per key winning.

Each merge appends its batch as a new numbered slice (``seq=N``) instead of
rewriting the table, so a merge costs the size of its batch, not of the table.
Reading resolves every key once: the row with the greatest order value, and on
equal values the earliest slice, so a row only replaces a stored one when it is
strictly newer and merging a batch again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.operators.versions import latest_per_key

SEQ = "seq"


class MergeTable:
    """An upsert table at ``path`` keyed on ``keys``, ordered by ``order_by``."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order_by: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order_by = order_by
        self._next = self._last_seq() + 1

    def _slices(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _last_seq(self) -> int:
        slices = self._slices()
        if slices is None:
            return -1
        row = slices.agg(F.max(SEQ).alias("m")).first()
        return -1 if row["m"] is None else int(row["m"])

    def merge(self, batch: DataFrame) -> None:
        """Upsert ``batch``: a row replaces its key's stored row only if strictly newer."""
        batch.write.mode("append").parquet(f"{self.path}/{SEQ}={self._next}")
        self._next += 1

    def current(self) -> DataFrame | None:
        """One row per key: newest ``order_by``, earliest slice on ties."""
        slices = self._slices()
        if slices is None:
            return None
        latest = latest_per_key(
            slices, self.keys, [F.col(self.order_by).desc(), F.col(SEQ).asc()]
        )
        return latest.drop(SEQ)
