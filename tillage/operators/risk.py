"""Turn a model's probabilities into risks that match how often the event happens.

The correction is a table of risks for ``CELLS`` + 1 equal steps of probability. It never
falls, so it keeps the order of the model. Only one row for each step is ever fitted on.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS = 1000


def unseen_probabilities(rows: DataFrame, fold: Column, folds: int, score: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """``rows`` scored by models that didn't see them.

    ``score`` takes the rows to train on and the rows to score; ``fold`` is 0 to ``folds`` - 1.
    """
    scored = [score(rows.where(fold != number), rows.where(fold == number)) for number in range(folds)]
    return reduce(DataFrame.unionByName, scored)


def _cell(probability: str) -> Column:
    return F.floor(F.col(probability) * CELLS).cast("int")


def fit_correction(scored: DataFrame, probability: str, label: str) -> list[float]:
    """The risk at each step of probability, from labelled rows that the model hadn't seen."""
    cells = (
        scored.where(F.col(label).isNotNull())
        .groupBy(_cell(probability).cast("double").alias("cell"))
        .agg(F.avg(label).alias("share"), F.count("*").cast("double").alias("n"))
    )
    fitted = IsotonicRegression(featuresCol="cell", labelCol="share", weightCol="n", predictionCol="risk").fit(cells)
    steps = scored.sparkSession.range(CELLS + 1).select(F.col("id").cast("double").alias("cell"))
    risks = [row["risk"] for row in fitted.transform(steps).orderBy("cell").collect()]
    return [min(max(risk, 0.0), 1.0) for risk in accumulate(risks, max)]


def corrected(probability: str, risks: Sequence[float]) -> Column:
    """The corrected risk of a probability; null for null."""
    return F.when(F.col(probability).isNotNull(), F.element_at(F.array(*map(F.lit, risks)), _cell(probability) + 1))
