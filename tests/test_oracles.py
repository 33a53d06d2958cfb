"""Spark jobs against their reference SQL on DuckDB, on the regular and the odd tables."""

import pytest
from oracle import assert_same, duck

from tillage.plans import applications as apps
from tillage.plans import applications_sql as app_sql
from tillage.plans import catalog, catalog_sql, farms, farms_sql

CASES = [
    (apps.validate_applications, app_sql.APPLICATION_VIOLATIONS_SQL,
     ["application_id", "violations", "is_valid"], 1),
    (apps.apply_defaults, app_sql.FORM_DEFAULTS_FILLED_SQL,
     ["application_id", "education", "employment", "no_of_dependents", "income_annum", "loan_amount",
      "loan_term", "cibil_score", "residential_assets_value", "commercial_assets_value",
      "luxury_assets_value", "bank_asset_value"], 1),
    (apps.quarantine_invalid_applications, app_sql.INVALID_APPLICATIONS_SQL,
     ["application_id", "violations", "district_code", "channel", "ingested_at"], 1),
    (apps.violation_counts, app_sql.VIOLATIONS_PER_CHANNEL_SQL, ["channel", "field", "applications"], 2),
    (apps.encode_categoricals, app_sql.CATEGORY_CODES_SQL, ["application_id", "education", "self_employed"], 1),
    (apps.loan_to_income, app_sql.LOAN_TO_INCOME_SQL, ["application_id", "ratio"], 1),
    (apps.total_assets, app_sql.TOTAL_ASSETS_SQL, ["application_id", "total_assets"], 1),
    (apps.district_risk_summary, app_sql.DISTRICT_RISK_SUMMARY_SQL,
     ["district_code", "applications", "invalid", "rule_flagged", "labelled", "approved_share"], 1),
    (farms.cast_farm_metrics, farms_sql.TYPED_FARM_DETAILS_SQL,
     ["farmer_id", "crop_yield", "farm_size", "fertilizer_usage", "submitted_at"], 5),
    (farms.quarantine_bad_farm_keys, farms_sql.BAD_FARM_KEYS_SQL, ["source", "raw_farmer_id", "event_at"], 3),
    (farms.farmer_default_labels, farms_sql.FARMER_DEFAULT_LABELS_SQL, ["farmer_id", "loans", "defaulted"], 1),
    (farms.latest_farm_details, farms_sql.LATEST_FARM_DETAILS_SQL,
     ["farmer_id", "crop_yield", "farm_size", "fertilizer_usage", "submitted_at"], 1),
    (farms.latest_environment_readings, farms_sql.LATEST_ENVIRONMENT_READINGS_SQL,
     ["farmer_id", "rainfall", "soil_quality", "observed_at"], 1),
    (farms.combine_sources, farms_sql.COMBINED_FARMERS_SQL,
     ["farmer_id", "crop_yield", "farm_size", "rainfall", "soil_quality", "fertilizer_usage", "defaulted"], 1),
    (farms.build_farm_silver, farms_sql.SILVER_FARMERS_SQL,
     ["farmer_id", "crop_yield", "farm_size", "rainfall", "soil_quality", "fertilizer_usage", "defaulted"], 1),
    (farms.fill_missing_constant, farms_sql.ZERO_FILLED_FARMERS_SQL,
     ["farmer_id", "crop_yield", "farm_size", "rainfall", "soil_quality", "fertilizer_usage", "defaulted"], 1),
    (farms.drop_incomplete_rows, farms_sql.COMPLETE_FARMERS_SQL,
     ["farmer_id", "crop_yield", "farm_size", "rainfall", "soil_quality", "fertilizer_usage", "defaulted"], 1),
    (farms.scale_metrics, farms_sql.COMPONENT_SCORES_SQL,
     ["farmer_id", "yield_score", "soil_score", "rainfall_score", "fertilizer_score", "size_score"], 1),
    (farms.silver_missing_report, farms_sql.SILVER_MISSING_REPORT_SQL,
     ["metric", "farmers", "missing", "fill_value"], 1),
    (catalog.best_run, catalog_sql.BEST_RUNS_SQL, ["experiment", "run_id", "algorithm", "f1", "model_path"], 1),
    (catalog.top_features, catalog_sql.TOP_FEATURES_SQL,
     ["model_name", "rank", "feature_idx", "feature", "importance"], 2),
    (catalog.format_top_features, catalog_sql.TOP_FEATURE_LINES_SQL, ["model_name", "feature_text"], 1),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,columns,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql, columns, keys):
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), duck(root), sql, columns, keys=keys)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_composites_match_reference_sql(spark, data_root, folder):
    # Means may differ in the last bit between engines; composites are integers, so
    # allow a difference of one unit on rows whose fill made them differ.
    root = f"{data_root}/{folder}"
    left = {r["farmer_id"]: r["composite"] for r in farms.weighted_score(spark, root).collect()}
    right = dict(duck(root).sql(farms_sql.COMPOSITE_SCORES_SQL).fetchall())
    assert left.keys() == right.keys()
    assert all((left[k] is None) == (right[k] is None) for k in left)
    assert all(abs(left[k] - right[k]) <= 1 for k in left if left[k] is not None)
    exact = sum(left[k] == right[k] for k in left)
    assert exact >= 0.99 * len(left)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentiles_match_reference_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    left = {r["farmer_id"]: r["percentile"] for r in farms.population_percentile(spark, root).collect()}
    right = {k: p for k, _, p in duck(root).sql(farms_sql.POPULATION_PERCENTILES_SQL).fetchall()}
    assert left.keys() == right.keys()
    assert max(abs(left[k] - right[k]) for k in left) < 1e-3
