"""Top features, prompts, action plans and optional text generation.

Everything except ``generate_text`` is a column expression. Generation is the
only Python-worker step: it sends prompts alone, and falls back to the rule text
wherever a call fails.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillage import settings
from tillage.functions import formatting as fmt

NO_IMPORTANCES = "Feature importance not available"


def top_features(importances: DataFrame, k: int = 5) -> DataFrame:
    """Per model, features by importance descending (ties by feature_idx), ranks 1..k."""
    window = Window.partitionBy("model_name").orderBy(
        F.col("importance").desc(), F.col("feature_idx").asc()
    )
    return (
        importances.withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") <= k)
        .select("model_name", "rank", "feature_idx", "feature", "importance")
    )


def format_top_features(top: DataFrame, models: DataFrame | None = None) -> DataFrame:
    """One text block per model: ``rank. Label: 0.720`` lines joined by newlines.

    ``collect_list`` gathers at most k short lines per model. Models listed in
    ``models`` without any importance get a fixed 'not available' line.
    """
    lines = top.select(
        "model_name",
        F.struct(
            F.col("rank"),
            F.concat(
                F.col("rank").cast("string"), F.lit(". "), fmt.title_label("feature"),
                F.lit(": "), fmt.decimals("importance", 3),
            ).alias("line"),
        ).alias("entry"),
    )
    blocks = lines.groupBy("model_name").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("entry")), lambda e: e["line"]), "\n")
        .alias("feature_text")
    )
    if models is not None:
        blocks = models.select("model_name").distinct().join(blocks, "model_name", "left")
    return blocks.select(
        "model_name", F.coalesce(F.col("feature_text"), F.lit(NO_IMPORTANCES)).alias("feature_text")
    )


def application_prompt(feature_text: Column | str = "feature_text") -> Column:
    """Advisory prompt of one assessed application; remarks are never included."""
    weights = F.col(feature_text) if isinstance(feature_text, str) else feature_text
    request = (
        "Explain the decision below to the applicant in under 200 words. After a rejection, add three "
        "actions that would improve the next application; after an approval, add the risk factors that remain."
    )
    return F.concat(
        F.lit(request),
        F.lit("\n\nDecision: "), F.col("status"), F.lit(", "), F.col("confidence_text"), F.lit(" certain."),
        F.lit("\nRequest: "), F.col("loan_text"), F.lit(" over "), F.col("loan_term").cast("string"), F.lit(" months."),
        F.lit("\nMeans: "), F.col("income_text"), F.lit(" a year; homes worth "), fmt.money("residential_assets_value"),
        F.lit(", business property "), fmt.money("commercial_assets_value"),
        F.lit(", valuables "), fmt.money("luxury_assets_value"),
        F.lit(" and "), fmt.money("bank_asset_value"), F.lit(" in the bank."),
        F.lit("\nPerson: "), F.col("education_label"), F.lit(", works for themselves: "), F.col("self_employed_text"),
        F.lit(", supports "), F.col("no_of_dependents").cast("string"), F.lit(" others, credit score "),
        F.col("cibil_score").cast("string"), F.lit("."),
        F.lit("\n\nModel-level background, the same for every applicant: what the model weighs most.\n"),
        weights,
    )


def farm_actions(
    importances: Mapping[str, float] | None = None,
    names: Mapping[str, str] = settings.COMPONENT_NAMES,
    k: int = 3,
) -> Column:
    """Changeable metrics ordered by importance * (1 - component score), gain > 0, top k.

    Ties go to the metric name; the sort runs on a three-element array per row.
    """
    weights = importances or {m: w for m, w in settings.SCORE_WEIGHTS if m in settings.CHANGEABLE_METRICS}
    entries = F.array(
        *[
            F.struct(
                (-(F.lit(float(weights[m])) * (F.lit(1.0) - F.col(names[m])))).alias("neg_gain"),
                F.lit(m).alias("metric"),
            )
            for m in settings.CHANGEABLE_METRICS
            if m in weights
        ]
    )
    positive = F.filter(entries, lambda e: e["neg_gain"] < 0)
    return F.transform(F.slice(F.array_sort(positive), 1, k), lambda e: e["metric"])


def farm_prompt() -> Column:
    """Advisory prompt of one scored farmer from gold values and the action plan."""
    metrics = F.concat(
        F.lit("\n- Crop yield (kg/ha): "), F.col("crop_yield").cast("string"),
        F.lit("\n- Farm size (acres): "), F.col("farm_size").cast("string"),
        F.lit("\n- Rainfall (mm/year): "), F.col("rainfall").cast("string"),
        F.lit("\n- Soil quality (0-100): "), F.col("soil_quality").cast("string"),
        F.lit("\n- Fertilizer usage (kg/acre): "), F.col("fertilizer_usage").cast("string"),
    )
    plan = F.concat(
        F.lit("\n\nMetrics to improve, most valuable first: "),
        F.array_join(F.col("actions"), ", "),
        F.lit("\nGive the farmer a step-by-step plan to improve these metrics and raise the score."),
    )
    keep = F.lit(
        "\n\nNo changeable metric offers a gain. Explain how the farmer can keep the current standing."
    )
    return F.concat(
        F.lit("You advise farmers on their agricultural credit score.\n\nSynthetic agri credit score: "),
        F.col("synthetic_agri_cibil").cast("string"),
        F.lit("\nFarm metrics:"),
        metrics,
        F.when(F.size("actions") > 0, plan).otherwise(keep),
    )


def generate_text(
    df: DataFrame,
    prompt_col: str,
    fallback_col: str,
    client_factory: Callable[[], Callable[[str], str]] | None = None,
    output: str = "advice",
    source: str = "advice_source",
) -> DataFrame:
    """Send each prompt to a caller's text generator, falling back to ``fallback_col``.

    Only prompts go to Python, where each task opens one client. A row whose call
    fails or returns nothing, or any row if no client can be made, gets the fallback
    and ``advice_source = 'rules'``. Results should be written once: a task retry
    calls the generator again.
    """
    if client_factory is None:
        return df.withColumns({output: F.col(fallback_col), source: F.lit("rules")})

    @F.pandas_udf("string")
    def ask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        try:
            client = client_factory()
        except Exception:
            client = None

        def one(prompt: str | None) -> str | None:
            try:
                text = client(prompt) if client and prompt is not None else None
            except Exception:
                return None
            return text if isinstance(text, str) and text else None

        for prompts in batches:
            yield pd.Series([one(prompt) for prompt in prompts], dtype=object)

    asked = df.withColumn("_generated", ask.asNondeterministic()(prompt_col))
    return asked.withColumns(
        {
            output: F.coalesce("_generated", fallback_col),
            source: F.when(F.col("_generated").isNotNull(), "llm").otherwise("rules"),
        }
    ).drop("_generated")
