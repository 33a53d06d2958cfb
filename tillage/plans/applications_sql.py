"""Reference SQL (DuckDB dialect) stating what the application jobs return.

Each constant reads the input tables as views named after them; tests compare
the Spark jobs with these results.
"""

from __future__ import annotations

CURRENT_CTE = """
current_applications AS (
  SELECT * FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
)"""

CHECKED_CTE = """
checked AS (
  SELECT *, list_filter([
    CASE WHEN lower(trim(education)) IN ('graduate', 'not graduate') THEN NULL ELSE 'education' END,
    CASE WHEN trim(replace(lower(trim(employment)), '-', ' ')) IN ('salaried', 'self employed')
         THEN NULL ELSE 'employment' END,
    CASE WHEN no_of_dependents BETWEEN 0 AND 10 THEN NULL ELSE 'no_of_dependents' END,
    CASE WHEN income_annum BETWEEN 100000 AND 100000000 THEN NULL ELSE 'income_annum' END,
    CASE WHEN loan_amount BETWEEN 100000 AND 100000000 THEN NULL ELSE 'loan_amount' END,
    CASE WHEN loan_term IN (6, 12, 24, 36, 60, 84, 120, 180, 240, 360) THEN NULL ELSE 'loan_term' END,
    CASE WHEN cibil_score BETWEEN 300 AND 900 THEN NULL ELSE 'cibil_score' END,
    CASE WHEN residential_assets_value BETWEEN 0 AND 100000000 THEN NULL ELSE 'residential_assets_value' END,
    CASE WHEN commercial_assets_value BETWEEN 0 AND 100000000 THEN NULL ELSE 'commercial_assets_value' END,
    CASE WHEN luxury_assets_value BETWEEN 0 AND 50000000 THEN NULL ELSE 'luxury_assets_value' END,
    CASE WHEN bank_asset_value BETWEEN 0 AND 50000000 THEN NULL ELSE 'bank_asset_value' END
  ], lambda x: x IS NOT NULL) AS violations
  FROM current_applications
)"""

# Validation result of every current application.
APPLICATION_VIOLATIONS_SQL = f"""
WITH {CURRENT_CTE}, {CHECKED_CTE}
SELECT application_id, violations, len(violations) = 0 AS is_valid FROM checked
"""

# Current applications with each null form field replaced by the form default.
FORM_DEFAULTS_FILLED_SQL = f"""
WITH {CURRENT_CTE}
SELECT application_id,
  coalesce(education, 'Graduate') AS education,
  coalesce(employment, 'Salaried') AS employment,
  coalesce(no_of_dependents, 2) AS no_of_dependents,
  coalesce(income_annum, 5000000) AS income_annum,
  coalesce(loan_amount, 10000000) AS loan_amount,
  coalesce(loan_term, 12) AS loan_term,
  coalesce(cibil_score, 700) AS cibil_score,
  coalesce(residential_assets_value, 5000000) AS residential_assets_value,
  coalesce(commercial_assets_value, 0) AS commercial_assets_value,
  coalesce(luxury_assets_value, 0) AS luxury_assets_value,
  coalesce(bank_asset_value, 0) AS bank_asset_value
FROM current_applications
"""

# Invalid current applications with their violations, set aside for review.
INVALID_APPLICATIONS_SQL = f"""
WITH {CURRENT_CTE}, {CHECKED_CTE}
SELECT application_id, violations, district_code, channel, ingested_at
FROM checked WHERE len(violations) > 0
"""

# Failing current applications per intake channel and form field.
VIOLATIONS_PER_CHANNEL_SQL = f"""
WITH {CURRENT_CTE}, {CHECKED_CTE}
SELECT channel, field, count(*) AS applications
FROM (SELECT channel, unnest(violations) AS field FROM checked)
GROUP BY channel, field
"""

# Model codes of the two categorical fields.
CATEGORY_CODES_SQL = f"""
WITH {CURRENT_CTE}
SELECT application_id,
  CASE WHEN lower(trim(education)) = 'graduate' THEN 1 ELSE 0 END AS education,
  CASE WHEN trim(replace(lower(trim(employment)), '-', ' ')) = 'self employed' THEN 1 ELSE 0 END
    AS self_employed
FROM current_applications
"""

# Loan-to-income ratio of each current application.
LOAN_TO_INCOME_SQL = f"""
WITH {CURRENT_CTE}
SELECT application_id,
  CASE WHEN loan_amount IS NULL OR income_annum IS NULL THEN NULL
       WHEN income_annum > 0 THEN CAST(loan_amount AS DOUBLE) / CAST(income_annum AS DOUBLE)
       ELSE 999.0 END AS ratio
FROM current_applications
"""

# Sum of the four declared asset values.
TOTAL_ASSETS_SQL = f"""
WITH {CURRENT_CTE}
SELECT application_id,
  residential_assets_value + commercial_assets_value + luxury_assets_value + bank_asset_value
    AS total_assets
FROM current_applications
"""

# Intake quality per district.
DISTRICT_RISK_SUMMARY_SQL = f"""
WITH {CURRENT_CTE}, {CHECKED_CTE}
SELECT district_code,
  count(*) AS applications,
  count(*) FILTER (WHERE len(violations) > 0) AS invalid,
  count(*) FILTER (WHERE len(violations) = 0 AND (cibil_score < 650
      OR (CASE WHEN income_annum > 0 THEN CAST(loan_amount AS DOUBLE) / income_annum ELSE 999.0 END) > 3
      OR income_annum < 2000000)) AS rule_flagged,
  count(approved) AS labelled,
  avg(approved) AS approved_share
FROM checked GROUP BY district_code
"""
