"""Farm jobs: bronze to silver to gold, the agri score, reports and action plans.

Layers are stored once for each version of the input tables (see ``store``):
``combined`` (one row per farmer, unfilled), ``silver`` (filled), ``gold``
(scored) and the gold ``calibration``. Later jobs read those files instead of
re-running the shuffles that built them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage import settings
from tillage.operators import advice, cleaning, farm, scoring
from tillage.operators.merge import MergeTable
from tillage.operators.percentiles import moving_percentiles, summarise_days
from tillage.operators.timeline import known_at, unchanged_periods
from tillage.plans import store
from tillage.session import read_table

SILVER_COLUMNS = ("farmer_id",) + settings.FARM_METRICS + ("defaulted",)
COMPONENT_COLUMNS = tuple(settings.COMPONENT_NAMES[m] for m, _ in settings.SCORE_WEIGHTS)
GOLD_COLUMNS = (
    ("farmer_id",) + settings.FARM_METRICS + COMPONENT_COLUMNS
    + ("composite", "percentile", "synthetic_agri_cibil", "defaulted")
)


def details_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "farm_details_raw")


def environment_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "farm_environment_raw")


def loan_book(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "loan_history")


# ---------------------------------------------------------------- silver


def combined(spark: SparkSession, root: str) -> DataFrame:
    """combine_sources, stored: one unfilled row per farmer with a valid details key."""

    def build() -> DataFrame:
        return farm.combine_raw_sources(
            details_raw(spark, root), environment_raw(spark, root), loan_book(spark, root)
        )

    return store.stored_table(spark, root, "combined", build)


def silver_fill(spark: SparkSession, root: str) -> dict[str, float | None]:
    """Column means over the unfilled farmers, the values silver fills with."""
    return store.stored_value(
        spark, root, "silver_fill", lambda: cleaning.fill_values(combined(spark, root))
    )


def quarantined_farm_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw farm rows without a usable farmer key, stored in their own table."""

    def build() -> DataFrame:
        return farm.quarantine_bad_farm_keys(details_raw(spark, root), environment_raw(spark, root))

    return store.stored_table(spark, root, "farm_quarantine", build)


def silver(spark: SparkSession, root: str) -> DataFrame:
    """The silver farmer table: combined rows with missing metrics filled by the column mean."""

    def build() -> DataFrame:
        quarantined_farm_rows(spark, root)
        filled = cleaning.fill_missing(combined(spark, root), silver_fill(spark, root))
        return filled.select(*SILVER_COLUMNS)

    return store.stored_table(spark, root, "silver", build)


# ---------------------------------------------------------------- gold


def _gold_build(spark: SparkSession, root: str):
    silver_rows = silver(spark, root)
    gold, calibration = scoring.fit_gold(silver_rows, silver_fill(spark, root))
    gold_path = store.new_path_for(spark, root, "tables", "gold")
    gold.select(*GOLD_COLUMNS).write.parquet(gold_path)
    calibration = scoring.with_thresholds(calibration, spark.read.parquet(gold_path))
    calibration_path = store.new_path_for(spark, root, "tables", "calibration")
    scoring.calibration_frame(spark, calibration).coalesce(1).write.parquet(
        calibration_path
    )
    return gold_path, calibration_path


def gold_layer(spark: SparkSession, root: str):
    """(gold path, calibration path) of the one gold run of this input."""
    return store.stored_value(spark, root, "gold", lambda: _gold_build(spark, root))


def gold(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(gold_layer(spark, root)[0])


def calibration(spark: SparkSession, root: str) -> scoring.Calibration:
    """The stored gold calibration, read back from its table."""
    return scoring.read_calibration(spark.read.parquet(gold_layer(spark, root)[1]))


# ---------------------------------------------------------------- jobs


def cast_farm_metrics(spark: SparkSession, root: str) -> DataFrame:
    return farm.cast_farm_metrics(details_raw(spark, root))


def quarantine_bad_farm_keys(spark: SparkSession, root: str) -> DataFrame:
    return quarantined_farm_rows(spark, root)


def latest_farm_details(spark: SparkSession, root: str) -> DataFrame:
    return farm.latest_farm_details(details_raw(spark, root))


def latest_environment_readings(spark: SparkSession, root: str) -> DataFrame:
    return farm.latest_environment_readings(environment_raw(spark, root))


def farmer_default_labels(spark: SparkSession, root: str) -> DataFrame:
    return farm.farmer_default_labels(loan_book(spark, root))


def combine_sources(spark: SparkSession, root: str) -> DataFrame:
    return combined(spark, root)


def build_farm_silver(spark: SparkSession, root: str) -> DataFrame:
    return silver(spark, root)


def silver_missing_report(spark: SparkSession, root: str) -> DataFrame:
    """Per metric: farmers, how many lacked a value, and the fill value silver used."""
    fill = silver_fill(spark, root)
    counts = combined(spark, root).agg(
        F.count("*").alias("farmers"),
        *[F.count_if(F.col(m).isNull()).alias(m) for m in settings.FARM_METRICS],
    )
    stacked = counts.select(
        "farmers",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("metric"),
                        F.col(m).alias("missing"),
                        F.lit(fill[m]).cast("double").alias("fill_value"),
                    )
                    for m in settings.FARM_METRICS
                ]
            )
        ).alias("entry"),
    )
    return stacked.select(
        "entry.metric", F.col("farmers").cast("bigint"),
        F.col("entry.missing").cast("bigint").alias("missing"), "entry.fill_value",
    )


def fill_missing_median(spark: SparkSession, root: str) -> DataFrame:
    rows = combined(spark, root)
    return cleaning.fill_missing(rows, cleaning.fill_values(rows, strategy="median")).select(
        *SILVER_COLUMNS
    )


def fill_missing_constant(spark: SparkSession, root: str) -> DataFrame:
    zeros = {m: 0.0 for m in settings.FARM_METRICS}
    return cleaning.fill_missing_constant(combined(spark, root), zeros).select(*SILVER_COLUMNS)


def drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.drop_incomplete_rows(combined(spark, root)).select(*SILVER_COLUMNS)


def _components(spark: SparkSession, root: str) -> DataFrame:
    rows = silver(spark, root)
    return scoring.scale_metrics(rows, scoring.metric_ranges(rows))


def scale_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _components(spark, root).select("farmer_id", *COMPONENT_COLUMNS)


def weighted_score(spark: SparkSession, root: str) -> DataFrame:
    return scoring.weighted_score(_components(spark, root)).select("farmer_id", "composite")


def population_percentile(spark: SparkSession, root: str) -> DataFrame:
    return scoring.population_percentile(weighted_score(spark, root)).select(
        "farmer_id", "composite", "percentile"
    )


def approx_population_percentile(spark: SparkSession, root: str) -> DataFrame:
    return scoring.approx_population_percentile(weighted_score(spark, root)).select(
        "farmer_id", "composite", "percentile"
    )


def build_farm_gold(spark: SparkSession, root: str) -> DataFrame:
    return gold(spark, root)


def farm_calibration(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(gold_layer(spark, root)[1])


def score_new_farms(spark: SparkSession, root: str) -> DataFrame:
    """Score the unfilled farmers from the stored calibration alone."""
    scored = scoring.score_new_farms(combined(spark, root), calibration(spark, root))
    return scored.select("farmer_id", "composite", "synthetic_agri_cibil")


def gold_score_summary(spark: SparkSession, root: str) -> DataFrame:
    s = F.col("synthetic_agri_cibil")
    return gold(spark, root).agg(
        F.count("*").alias("farmers"),
        F.avg(s).alias("mean_score"),
        F.stddev_samp(s).alias("sd_score"),
        F.min(s).cast("int").alias("min_score"),
        F.max(s).cast("int").alias("max_score"),
    )


def default_rate_by_score_band(spark: SparkSession, root: str) -> DataFrame:
    """Observed default rate per 50-point score band, labelled farmers only."""
    labelled = gold(spark, root).where(F.col("defaulted").isNotNull())
    band = (F.floor(F.col("synthetic_agri_cibil") / 50) * 50).cast("int")
    return (
        labelled.groupBy(band.alias("band_start"))
        .agg(
            F.count("*").alias("farmers"),
            F.count_if(F.col("defaulted") == 1).alias("defaults"),
        )
        .withColumn("default_rate", F.col("defaults") / F.col("farmers"))
    )


SCORE_QUANTILES = (0.01, 0.10, 0.25, 0.50, 0.75, 0.90, 0.99)


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate gold score quantiles from one sketch aggregate (rank error below 1%)."""
    qs = F.array(*[F.lit(q) for q in SCORE_QUANTILES])
    sketch = gold(spark, root).agg(
        F.percentile_approx("synthetic_agri_cibil", qs, 10_000).alias("scores")
    )
    return sketch.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("scores").alias("score")))).select(
        F.col("q").cast("double"), F.col("score").cast("int")
    )


def _with_actions(gold_rows: DataFrame) -> DataFrame:
    return gold_rows.withColumn("actions", advice.farm_actions())


def farm_advice(spark: SparkSession, root: str) -> DataFrame:
    return _with_actions(gold(spark, root)).select("farmer_id", "actions")


def farm_advice_amounts(spark: SparkSession, root: str) -> DataFrame:
    """By how much each farmer has to raise a changeable metric to reach a higher score band."""
    return scoring.raises_to_next_band(combined(spark, root), calibration(spark, root))


def cheapest_farm_plan(spark: SparkSession, root: str) -> DataFrame:
    """Each farmer's cheapest combination of improvements that reaches a higher score band."""
    plans = scoring.cheapest_raises(combined(spark, root), calibration(spark, root))
    return plans.select(
        "farmer_id", "synthetic_agri_cibil", "cost", F.col("crop_yield").alias("raise_yield"),
        F.col("soil_quality").alias("raise_soil"), F.col("fertilizer_usage").alias("raise_fertilizer"), "new_score",
    )


def farm_advice_prompts(spark: SparkSession, root: str) -> DataFrame:
    return _with_actions(gold(spark, root)).select(
        "farmer_id", advice.farm_prompt().alias("prompt")
    )


def generate_farm_advice(spark: SparkSession, root: str, client_factory=None) -> DataFrame:
    """Advice per farmer from a caller's generator; without one, the plain action list."""
    rows = _with_actions(gold(spark, root)).select(
        "farmer_id",
        advice.farm_prompt().alias("prompt"),
        F.when(
            F.size("actions") > 0,
            F.concat(F.lit("Improve, in this order: "), F.array_join("actions", ", ")),
        ).otherwise(F.lit("Keep the current farm practices.")).alias("plan_text"),
    )
    return advice.generate_text(rows, "prompt", "plan_text", client_factory).select(
        "farmer_id", "advice", "advice_source"
    )


def farmer_loan_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Open and defaulted principal of every borrower, with the agri score where there is one.

    Loans are reduced to one row each first, so a farmer with very many spreads over tasks.
    """
    status = F.lower(F.trim("status"))

    def principal(of: str):
        return F.coalesce(F.sum(F.when(F.col("status") == of, F.col("principal"))), F.lit(0)).cast("bigint")

    exposure = (
        loan_book(spark, root)
        .where(F.col("farmer_id").isNotNull())
        .distinct()
        .select("farmer_id", "principal", status.alias("status"))
        .groupBy("farmer_id")
        .agg(principal("active").alias("open_principal"), principal("defaulted").alias("defaulted_principal"))
    )
    scores = gold(spark, root).select("farmer_id", "synthetic_agri_cibil")
    band = (F.floor(F.col("synthetic_agri_cibil") / 50) * 50).cast("int")
    return exposure.join(scores, "farmer_id", "left").withColumn("band_start", band)


# ---------------------------------------------------------------- history


def farm_events(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals of farm data in time: (farmer_id, at, details, reading), one of the two in each row.

    The newer of two details or readings is the larger struct, by the same rules as in
    ``latest_farm_details`` and ``latest_environment_readings``.
    """
    details = farm.cast_farm_metrics(details_raw(spark, root)).select(
        "farmer_id", F.col("submitted_at").alias("at"),
        F.struct("submitted_at", "crop_yield", "farm_size", "fertilizer_usage").alias("details"),
    )
    readings = farm.cast_environment(environment_raw(spark, root)).select(
        "farmer_id", F.col("received_at").alias("at"),
        F.struct("observed_at", "received_at", "rainfall", "soil_quality").alias("reading"),
    )
    return details.unionByName(readings, allowMissingColumns=True).where("farmer_id is not null")


def known_metrics() -> list[Column]:
    """The five metrics of the details and reading known at a time."""
    return [
        F.col("details.crop_yield"), F.col("details.farm_size"), F.col("reading.rainfall"),
        F.col("reading.soil_quality"), F.col("details.fertilizer_usage"),
    ]


def farm_score_history(spark: SparkSession, root: str) -> DataFrame:
    """Write every farmer's agri score over time, by the data known then and the stored calibration."""

    def build() -> DataFrame:
        known = known_at(farm_events(spark, root), "farmer_id", "at", ["details", "reading"])
        known = known.where("details is not null").select("farmer_id", "at", *known_metrics())
        scored = scoring.score_new_farms(known, calibration(spark, root))
        return unchanged_periods(scored, "farmer_id", "at", "synthetic_agri_cibil")

    return store.stored_table(spark, root, "score_history", build)


def score_percentiles_by_day(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """How the scores of the uploads of the last ``days`` days were distributed, for each day.

    Every day's scores are stored as a summary, so a run only reads uploads since the last
    stored day; that one is summarised again, as it may not have been over. All days are
    scored with the calibration of the first run, which keeps them comparable.
    """
    first_calibration = store.stored_value(
        spark, root, "calibration of daily scores", lambda: gold_layer(spark, root)[1], tables=()
    )
    summaries = MergeTable(spark, store.path_for(spark, root, "daily_scores"), ["day"], "summarised_at")
    uploads = details_raw(spark, root)
    stored = summaries.current()
    last = stored.agg(F.max("day")).first()[0] if stored is not None else None
    if last is not None:
        uploads = uploads.where(F.col("submitted_at") >= F.lit(dt.datetime.combine(last, dt.time(), dt.timezone.utc)))
    typed = farm.cast_farm_metrics(uploads.distinct()).where(F.col("farmer_id").isNotNull())
    readings = farm.latest_environment_readings(environment_raw(spark, root)).drop("observed_at")
    scored = scoring.score_new_farms(
        typed.join(readings, "farmer_id", "left"), scoring.read_calibration(spark.read.parquet(first_calibration))
    )
    utc = F.to_utc_timestamp("submitted_at", F.current_timezone())
    new_days = summarise_days(scored.withColumn("day", F.to_date(utc)), "day", "synthetic_agri_cibil")
    summaries.merge(new_days.withColumn("summarised_at", F.current_timestamp()))
    return moving_percentiles(summaries.current(), days).withColumnRenamed("n", "uploads")


def loan_training_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write each finished loan with what was known about the farm when it was paid out."""

    def build() -> DataFrame:
        loans = (
            loan_book(spark, root)
            .where("farmer_id is not null and defaulted is not null")
            .dropDuplicates(["loan_id"])
            .select("farmer_id", F.col("disbursed_at").alias("at"), F.struct("loan_id", "disbursed_at", "defaulted").alias("loan"))
        )
        events = farm_events(spark, root).unionByName(loans, allowMissingColumns=True)
        known = known_at(events, "farmer_id", "at", ["details", "reading"])
        return known.where("loan is not null").select(
            "loan.loan_id", "farmer_id", "loan.disbursed_at", "details.crop_yield", "details.farm_size",
            "details.fertilizer_usage", "reading.rainfall", "reading.soil_quality", F.col("loan.defaulted").cast("int").alias("defaulted"),
        )

    return store.stored_table(spark, root, "loan_snapshot", build)
