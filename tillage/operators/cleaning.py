"""Silver cleaning: column names, missing values and incomplete rows.

Fill values come from one aggregate pass over the table (a single row), which
is then applied as literals, so filling adds no join and no second shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage import settings

_NON_ALNUM = re.compile(r"[^A-Za-z0-9]+")


def normalize_name(name: str) -> str:
    """Lower-case, each run of non-alphanumerics to one ``_``, outer ``_`` removed."""
    return _NON_ALNUM.sub("_", name.lower()).strip("_")


def normalized_names(names: Sequence[str]) -> list[str]:
    """Normalized names of ``names``; raises ValueError on an empty name or a collision."""
    out = [normalize_name(n) for n in names]
    for original, new in zip(names, out):
        if not new:
            raise ValueError(f"column {original!r} has no usable characters")
    seen: dict[str, str] = {}
    for original, new in zip(names, out):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both become {new!r}")
        seen[new] = original
    return out


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to clean snake_case; data values are untouched."""
    return df.toDF(*normalized_names(df.columns))


def column_name_map(df: DataFrame) -> DataFrame:
    """(position, original_name, normalized_name) for each column of ``df``."""
    names = df.columns
    normalized = normalized_names(names)
    rows = [(i, o, n) for i, (o, n) in enumerate(zip(names, normalized))]
    return df.sparkSession.createDataFrame(
        rows, "position INT, original_name STRING, normalized_name STRING"
    )


def fill_values(
    df: DataFrame,
    columns: Sequence[str] = settings.FARM_METRICS,
    strategy: str = "mean",
    accuracy: int = 10_000,
) -> dict[str, float | None]:
    """One fill value per column: its mean or approximate median over non-null values.

    The median is ``percentile_approx``, always one of the column's values, with a
    rank error of at most ``1 / accuracy`` of the non-null count.
    """
    if strategy == "mean":
        aggs = [F.avg(c).alias(c) for c in columns]
    elif strategy == "median":
        aggs = [F.percentile_approx(c, 0.5, accuracy).alias(c) for c in columns]
    else:
        raise ValueError(f"unknown fill strategy {strategy!r}")
    row = df.agg(*aggs).first()
    return {c: (None if row[c] is None else float(row[c])) for c in columns}


def fill_missing(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Replace nulls of each column by its value; a None value leaves the column as is."""
    return df.withColumns(
        {
            c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
            for c, v in values.items()
            if v is not None
        }
    )


def fill_missing_constant(df: DataFrame, constants: Mapping[str, float]) -> DataFrame:
    """Replace nulls of each metric by a caller-given constant."""
    return fill_missing(df, constants)


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] = settings.FARM_METRICS
) -> DataFrame:
    """Keep rows whose given columns are all present."""
    return df.dropna(how="any", subset=list(columns))
