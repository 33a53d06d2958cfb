"""Operators over loan applications: current versions, defaults, validation, codes.

Every operator here is a projection or a filter, except ``current_applications``
which shuffles once on ``application_id``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage import settings
from tillage.functions import applications as app_fn
from tillage.operators.versions import latest_per_key


def current_applications(deliveries: DataFrame) -> DataFrame:
    """The latest delivery (by ``ingested_at``) of each application_id.

    Deliveries equal in application_id and ingested_at are copies, so any of
    them may stand for the version.
    """
    return latest_per_key(deliveries, ["application_id"], [F.col("ingested_at").desc()])


def apply_defaults(
    df: DataFrame, defaults: Mapping[str, object] = settings.FORM_DEFAULTS
) -> DataFrame:
    """Replace each null form field by the form's default; other values are kept as given."""
    return df.withColumns(
        {
            name: F.coalesce(F.col(name), F.lit(value).cast(df.schema[name].dataType))
            for name, value in defaults.items()
        }
    )


def validate_applications(
    df: DataFrame,
    ranges: Mapping[str, tuple[int, int]] = settings.FORM_RANGES,
    terms: tuple[int, ...] = settings.LOAN_TERMS,
) -> DataFrame:
    """Add ``violations`` (failing fields in form order) and ``is_valid``."""
    return df.withColumn("violations", app_fn.violations(ranges, terms)).withColumn(
        "is_valid", F.size("violations") == 0
    )


def encode_categoricals(df: DataFrame) -> DataFrame:
    """Add the 0/1 model codes ``education_code`` and ``self_employed``."""
    return df.withColumns(
        {
            "education_code": app_fn.education_code("education"),
            "self_employed": app_fn.self_employed_code("employment"),
        }
    )


def decode_categoricals(
    df: DataFrame, education: str = "education_code", self_employed: str = "self_employed"
) -> DataFrame:
    """Add display labels for the two category codes."""
    return df.withColumns(
        {
            "education_label": app_fn.education_label(education),
            "employment_label": app_fn.employment_label(self_employed),
            "self_employed_text": app_fn.yes_no(self_employed),
        }
    )


def feature_columns(education: str = "education_code") -> list:
    """The eleven model inputs as DOUBLE columns in the model's input order."""
    cols = []
    for name in settings.APPLICATION_FEATURES:
        source = education if name == "education" else name
        cols.append(F.col(source).cast("double").alias(name))
    return cols


def assemble_features(df: DataFrame) -> DataFrame:
    """Add ``features``: the eleven model inputs as an ARRAY<DOUBLE> in input order."""
    return df.withColumn("features", F.array(*feature_columns()))


def model_inputs(df: DataFrame) -> DataFrame:
    """Add the eleven model inputs as DOUBLE columns ``f_<feature>``, for a vector assembler."""
    coded = encode_categoricals(df)
    return coded.withColumns(
        {f"f_{name}": col for name, col in zip(settings.APPLICATION_FEATURES, feature_columns())}
    )


def key_figures(df: DataFrame) -> DataFrame:
    """Add ``ratio`` (loan to income, 999 without income) and ``total_assets``."""
    return df.withColumns(
        {"ratio": app_fn.loan_to_income(), "total_assets": app_fn.total_assets()}
    )


MODEL_INPUTS = tuple(f"f_{name}" for name in settings.APPLICATION_FEATURES)
