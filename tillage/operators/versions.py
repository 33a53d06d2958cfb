"""Keep the newest version of each key.

``row_number() = 1`` over a key window lets Spark insert a map-side group limit
before the shuffle, so only one candidate row per key and map task is moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    newest_first: Sequence[Column],
) -> DataFrame:
    """One row per key: the first row when ordered by ``newest_first``."""
    window = Window.partitionBy(*keys).orderBy(*newest_first)
    return (
        df.withColumn("_version_rank", F.row_number().over(window))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )
