"""Bronze to silver for the farm sources: typing, quarantine, latest values, join.

Each source is reduced to one row per farmer with a single shuffle on
``farmer_id``; the three reduced sources then join on that same key, so the
join reuses their hash partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.functions.parsing import is_valid_key, parse_key, parse_number
from tillage.operators.versions import latest_per_key


def cast_farm_metrics(details_raw: DataFrame) -> DataFrame:
    """Typed farmer details: integer key and DOUBLE metrics, unreadable text as null."""
    return details_raw.select(
        parse_key("farmer_id").alias("farmer_id"),
        parse_number("crop_yield").alias("crop_yield"),
        parse_number("farm_size").alias("farm_size"),
        parse_number("fertilizer_usage").alias("fertilizer_usage"),
        F.col("submitted_at"),
    )


def cast_environment(environment_raw: DataFrame) -> DataFrame:
    """Typed provider readings: integer key and DOUBLE rainfall and soil quality."""
    return environment_raw.select(
        parse_key("farmer_id").alias("farmer_id"),
        parse_number("rainfall").alias("rainfall"),
        parse_number("soil_quality").alias("soil_quality"),
        F.col("observed_at"),
        F.col("received_at"),
    )


def quarantine_bad_farm_keys(details_raw: DataFrame, environment_raw: DataFrame) -> DataFrame:
    """Raw rows of either source whose farmer key is missing or unreadable."""
    details = details_raw.where(~is_valid_key("farmer_id")).select(
        F.lit("details").alias("source"),
        F.col("farmer_id").alias("raw_farmer_id"),
        F.col("submitted_at").alias("event_at"),
    )
    environment = environment_raw.where(~is_valid_key("farmer_id")).select(
        F.lit("environment").alias("source"),
        F.col("farmer_id").alias("raw_farmer_id"),
        F.col("observed_at").alias("event_at"),
    )
    return details.unionByName(environment)


def latest_farm_details(details_raw: DataFrame) -> DataFrame:
    """Each valid farmer's most recent details submission, typed.

    Ties on ``submitted_at`` are broken on the values themselves so the pick is
    repeatable; nulls in the chosen row are never filled from older rows.
    """
    typed = cast_farm_metrics(details_raw).where(F.col("farmer_id").isNotNull())
    return latest_per_key(
        typed,
        ["farmer_id"],
        [
            F.col("submitted_at").desc(),
            F.col("crop_yield").desc_nulls_last(),
            F.col("farm_size").desc_nulls_last(),
            F.col("fertilizer_usage").desc_nulls_last(),
        ],
    )


def latest_environment_readings(environment_raw: DataFrame) -> DataFrame:
    """Each valid farmer's reading with the latest ``observed_at``, then latest ``received_at``.

    Arrival order never matters: a late reading of an older observation
    cannot replace a newer one.
    """
    typed = cast_environment(environment_raw).where(F.col("farmer_id").isNotNull())
    latest = latest_per_key(
        typed,
        ["farmer_id"],
        [
            F.col("observed_at").desc(),
            F.col("received_at").desc(),
            F.col("rainfall").desc_nulls_last(),
            F.col("soil_quality").desc_nulls_last(),
        ],
    )
    return latest.select("farmer_id", "rainfall", "soil_quality", "observed_at")


def farmer_default_labels(history: DataFrame) -> DataFrame:
    """Per borrowing farmer: distinct loans and a default label (1 if any loan defaulted).

    Loans are first reduced on (farmer_id, loan_id), which collapses exported
    copies and spreads a farmer with very many loans over many tasks; the
    per-farmer step then only adds one partial row per map task. The label is
    null when every loan is still active.
    """
    loans = (
        history.where(F.col("farmer_id").isNotNull())
        .groupBy("farmer_id", "loan_id")
        .agg(F.max("defaulted").alias("defaulted"))
    )
    return loans.groupBy("farmer_id").agg(
        F.count("*").cast("int").alias("loans"),
        F.max("defaulted").cast("int").alias("defaulted"),
    )


def combine_sources(
    details: DataFrame, environment: DataFrame, labels: DataFrame
) -> DataFrame:
    """One row per farmer with a details row: details, latest reading and default label."""
    return (
        details.select("farmer_id", "crop_yield", "farm_size", "fertilizer_usage")
        .join(environment.select("farmer_id", "rainfall", "soil_quality"), "farmer_id", "left")
        .join(labels.select("farmer_id", "defaulted"), "farmer_id", "left")
        .select(
            "farmer_id",
            "crop_yield",
            "farm_size",
            "rainfall",
            "soil_quality",
            "fertilizer_usage",
            "defaulted",
        )
    )


def combine_raw_sources(
    details_raw: DataFrame, environment_raw: DataFrame, history: DataFrame
) -> DataFrame:
    """combine_sources straight from the raw tables."""
    return combine_sources(
        latest_farm_details(details_raw),
        latest_environment_readings(environment_raw),
        farmer_default_labels(history),
    )
