"""Reference SQL (DuckDB dialect) for the model catalog jobs."""

from __future__ import annotations

# Each experiment's best run by F1; ties to the earliest start, then the smallest run_id.
BEST_RUNS_SQL = """
SELECT experiment, run_id, algorithm, f1, model_path FROM model_runs WHERE f1 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY f1 DESC, started_at, run_id) = 1
"""

# Each model's five most important features, ties by feature index.
TOP_FEATURES_SQL = """
SELECT model_name, rank, feature_idx, feature, importance FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY model_name ORDER BY importance DESC, feature_idx)
    AS INTEGER) AS rank
  FROM model_importances)
WHERE rank <= 5
"""

# Each model's top five features as numbered prompt lines.
TOP_FEATURE_LINES_SQL = f"""
SELECT model_name, string_agg(
    rank || '. ' || list_aggr(list_transform(string_split(feature, '_'),
      lambda w: upper(w[1]) || lower(w[2:])), 'string_agg', ' ')
    || ': ' || printf('%.3f', importance), chr(10) ORDER BY rank) AS feature_text
FROM ({TOP_FEATURES_SQL}) GROUP BY model_name
"""
