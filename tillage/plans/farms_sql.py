"""Reference SQL (DuckDB dialect) stating what the farm jobs return.

Ties among distinct rows follow the jobs' own tie-break (newest first, then
larger metric values, nulls last) so the results compare row for row.
"""

from __future__ import annotations

_NUMBER = r"'^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$'"


def _num(column: str) -> str:
    return (
        f"(CASE WHEN regexp_matches(trim({column}), {_NUMBER}) "
        f"AND isfinite(TRY_CAST(trim({column}) AS DOUBLE)) "
        f"THEN TRY_CAST(trim({column}) AS DOUBLE) END)"
    )


_KEY = "(CASE WHEN regexp_matches(trim(farmer_id), '^[0-9]+$') THEN TRY_CAST(trim(farmer_id) AS BIGINT) END)"

# Typed farmer details, one row per raw row.
TYPED_FARM_DETAILS_SQL = f"""
SELECT {_KEY} AS farmer_id, {_num('crop_yield')} AS crop_yield, {_num('farm_size')} AS farm_size,
  {_num('fertilizer_usage')} AS fertilizer_usage, submitted_at
FROM farm_details_raw
"""

# Raw farm rows whose key is missing or unreadable.
BAD_FARM_KEYS_SQL = f"""
SELECT 'details' AS source, farmer_id AS raw_farmer_id, submitted_at AS event_at
FROM farm_details_raw WHERE {_KEY} IS NULL
UNION ALL
SELECT 'environment', farmer_id, observed_at FROM farm_environment_raw WHERE {_KEY} IS NULL
"""

# Default label and distinct loans per borrowing farmer.
FARMER_DEFAULT_LABELS_SQL = """
SELECT farmer_id, CAST(count(DISTINCT loan_id) AS INTEGER) AS loans, max(defaulted) AS defaulted
FROM loan_history WHERE farmer_id IS NOT NULL GROUP BY farmer_id
"""

_LATEST_DETAILS = f"""
latest_details AS (
  SELECT * FROM ({TYPED_FARM_DETAILS_SQL}) WHERE farmer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY farmer_id ORDER BY submitted_at DESC,
    crop_yield DESC NULLS LAST, farm_size DESC NULLS LAST, fertilizer_usage DESC NULLS LAST) = 1
)"""

_LATEST_READINGS = f"""
latest_readings AS (
  SELECT farmer_id, rainfall, soil_quality, observed_at FROM (
    SELECT {_KEY} AS farmer_id, {_num('rainfall')} AS rainfall, {_num('soil_quality')} AS soil_quality,
      observed_at, received_at
    FROM farm_environment_raw) WHERE farmer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY farmer_id ORDER BY observed_at DESC, received_at DESC,
    rainfall DESC NULLS LAST, soil_quality DESC NULLS LAST) = 1
)"""

# Each farmer's most recent details submission.
LATEST_FARM_DETAILS_SQL = f"WITH {_LATEST_DETAILS} SELECT * FROM latest_details"

# Each farmer's most recently observed reading.
LATEST_ENVIRONMENT_READINGS_SQL = f"WITH {_LATEST_READINGS} SELECT * FROM latest_readings"

_COMBINED = f"""
{_LATEST_DETAILS}, {_LATEST_READINGS},
labels AS ({FARMER_DEFAULT_LABELS_SQL}),
combined AS (
  SELECT d.farmer_id, d.crop_yield, d.farm_size, r.rainfall, r.soil_quality, d.fertilizer_usage,
    l.defaulted
  FROM latest_details d
  LEFT JOIN latest_readings r USING (farmer_id)
  LEFT JOIN labels l USING (farmer_id)
)"""

# One unfilled row per farmer from the three sources.
COMBINED_FARMERS_SQL = f"WITH {_COMBINED} SELECT * FROM combined"

_SILVER = f"""
{_COMBINED},
means AS (SELECT avg(crop_yield) AS m_y, avg(farm_size) AS m_s, avg(rainfall) AS m_r,
  avg(soil_quality) AS m_q, avg(fertilizer_usage) AS m_f FROM combined),
silver AS (
  SELECT farmer_id, coalesce(crop_yield, m_y) AS crop_yield, coalesce(farm_size, m_s) AS farm_size,
    coalesce(rainfall, m_r) AS rainfall, coalesce(soil_quality, m_q) AS soil_quality,
    coalesce(fertilizer_usage, m_f) AS fertilizer_usage, defaulted
  FROM combined, means
)"""

# The silver farmer table: combined rows filled with column means.
SILVER_FARMERS_SQL = f"WITH {_SILVER} SELECT * FROM silver"

# Combined rows with every missing metric set to 0.
ZERO_FILLED_FARMERS_SQL = f"""
WITH {_COMBINED}
SELECT farmer_id, coalesce(crop_yield, 0.0) AS crop_yield, coalesce(farm_size, 0.0) AS farm_size,
  coalesce(rainfall, 0.0) AS rainfall, coalesce(soil_quality, 0.0) AS soil_quality,
  coalesce(fertilizer_usage, 0.0) AS fertilizer_usage, defaulted
FROM combined
"""

# Combined rows with all five metrics present.
COMPLETE_FARMERS_SQL = f"""
WITH {_COMBINED}
SELECT * FROM combined WHERE crop_yield IS NOT NULL AND farm_size IS NOT NULL
  AND rainfall IS NOT NULL AND soil_quality IS NOT NULL AND fertilizer_usage IS NOT NULL
"""


def _component(metric: str) -> str:
    return (
        f"CASE WHEN {metric} IS NULL THEN NULL WHEN hi_{metric} = lo_{metric} THEN 0.5 "
        f"ELSE least(greatest(({metric} - lo_{metric}) / (hi_{metric} - lo_{metric}), 0.0), 1.0) END"
    )


_METRICS = ("crop_yield", "farm_size", "rainfall", "soil_quality", "fertilizer_usage")

_COMPONENTS = f"""
{_SILVER},
ranges AS (SELECT {', '.join(f'min({m}) AS lo_{m}, max({m}) AS hi_{m}' for m in _METRICS)} FROM silver),
components AS (
  SELECT farmer_id,
    {_component('crop_yield')} AS yield_score,
    {_component('soil_quality')} AS soil_score,
    {_component('rainfall')} AS rainfall_score,
    {_component('fertilizer_usage')} AS fertilizer_score,
    {_component('farm_size')} AS size_score
  FROM silver, ranges
),
composites AS (
  SELECT farmer_id, CAST(floor((0.3 * yield_score + 0.25 * soil_score + 0.2 * rainfall_score
    + 0.15 * fertilizer_score + 0.1 * size_score) * 1000000.0 + 0.5) AS BIGINT) AS composite
  FROM components
)"""

# 0-1 component score of each silver metric.
COMPONENT_SCORES_SQL = f"WITH {_COMPONENTS} SELECT * FROM components"

# Integer composite of the five component scores.
COMPOSITE_SCORES_SQL = f"WITH {_COMPONENTS} SELECT * FROM composites"

# Mid-rank population percentile of each composite.
POPULATION_PERCENTILES_SQL = f"""
WITH {_COMPONENTS},
ranked AS (SELECT * FROM composites WHERE composite IS NOT NULL)
SELECT farmer_id, composite,
  (rank() OVER (ORDER BY composite) - 1 + count(*) OVER (PARTITION BY composite) / 2.0)
    / count(*) OVER () AS percentile
FROM ranked
"""

# Missing values per metric and the mean that fills them.
SILVER_MISSING_REPORT_SQL = f"""
WITH {_COMBINED}
SELECT metric, farmers, missing, fill_value FROM (
  SELECT 'crop_yield' AS metric, count(*) AS farmers, count(*) - count(crop_yield) AS missing,
    avg(crop_yield) AS fill_value FROM combined
  UNION ALL SELECT 'farm_size', count(*), count(*) - count(farm_size), avg(farm_size) FROM combined
  UNION ALL SELECT 'rainfall', count(*), count(*) - count(rainfall), avg(rainfall) FROM combined
  UNION ALL SELECT 'soil_quality', count(*), count(*) - count(soil_quality), avg(soil_quality) FROM combined
  UNION ALL SELECT 'fertilizer_usage', count(*), count(*) - count(fertilizer_usage), avg(fertilizer_usage)
    FROM combined
)
"""
