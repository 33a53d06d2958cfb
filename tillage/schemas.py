"""Declared schemas of the raw inputs; files are never read with inferred types."""

from __future__ import annotations

from pyspark.sql import types as T

APPLICATIONS = T.StructType(
    [
        T.StructField("application_id", T.LongType()),
        T.StructField("farmer_id", T.LongType()),
        T.StructField("district_code", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("education", T.StringType()),
        T.StructField("employment", T.StringType()),
        T.StructField("no_of_dependents", T.IntegerType()),
        T.StructField("income_annum", T.LongType()),
        T.StructField("loan_amount", T.LongType()),
        T.StructField("loan_term", T.IntegerType()),
        T.StructField("cibil_score", T.IntegerType()),
        T.StructField("residential_assets_value", T.LongType()),
        T.StructField("commercial_assets_value", T.LongType()),
        T.StructField("luxury_assets_value", T.LongType()),
        T.StructField("bank_asset_value", T.LongType()),
        T.StructField("remarks", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("approved", T.IntegerType()),
    ]
)

FARM_DETAILS_RAW = T.StructType(
    [
        T.StructField("farmer_id", T.StringType()),
        T.StructField("crop_yield", T.StringType()),
        T.StructField("farm_size", T.StringType()),
        T.StructField("fertilizer_usage", T.StringType()),
        T.StructField("crop", T.StringType()),
        T.StructField("district_code", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

FARM_ENVIRONMENT_RAW = T.StructType(
    [
        T.StructField("farmer_id", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("rainfall", T.StringType()),
        T.StructField("soil_quality", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

LOAN_HISTORY = T.StructType(
    [
        T.StructField("loan_id", T.LongType()),
        T.StructField("farmer_id", T.LongType()),
        T.StructField("disbursed_at", T.TimestampType()),
        T.StructField("principal", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("defaulted", T.IntegerType()),
    ]
)

MODEL_RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("f1_weighted", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("model_path", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
    ]
)

SILVER = T.StructType(
    [
        T.StructField("farmer_id", T.LongType()),
        T.StructField("crop_yield", T.DoubleType()),
        T.StructField("farm_size", T.DoubleType()),
        T.StructField("rainfall", T.DoubleType()),
        T.StructField("soil_quality", T.DoubleType()),
        T.StructField("fertilizer_usage", T.DoubleType()),
        T.StructField("defaulted", T.IntegerType()),
    ]
)
