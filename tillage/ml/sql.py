"""Independent DuckDB SQL implementations of the features and reports that do not require a trained model."""

from __future__ import annotations

from tillage.operators.sql import BANDS, COLUMNS, FINITE_SILVER
from tillage.quality.sql import feature_labels_subquery

MODEL_ROWS = f"(SELECT * FROM {FINITE_SILVER} WHERE education IS NOT NULL AND product_category IS NOT NULL)"

LABEL_INDEXES = f"""
WITH model_rows AS {MODEL_ROWS}
SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, label) - 1)::DOUBLE AS label_index
FROM (SELECT column_name, label, count(*) AS row_count FROM {feature_labels_subquery("model_rows")} GROUP BY ALL)
"""

_CATEGORICAL_FEATURES = (
    "product_category",
    "education",
    "income_category",
    "age_group",
)
_LABEL_LISTS = ", ".join(
    f"(SELECT list(label ORDER BY label_index) FROM learned WHERE column_name = '{name}') AS {name}_labels"
    for name in _CATEGORICAL_FEATURES
)
_ONE_HOT_BLOCKS = " || ".join(
    f"[(known = {name})::DOUBLE FOR known IN {name}_labels[:-2]]"
    for name in _CATEGORICAL_FEATURES
)
_VECTOR = f"{_ONE_HOT_BLOCKS} || [age::DOUBLE, income]"
_ALL_KNOWN = " AND ".join(
    f"list_contains({name}_labels, {name})" for name in _CATEGORICAL_FEATURES
)

FEATURE_VECTORS = f"""
WITH learned AS ({LABEL_INDEXES})
SELECT {COLUMNS}, {_VECTOR} AS features FROM (SELECT *, {_LABEL_LISTS} FROM {MODEL_ROWS})
"""

ENCODED_REQUESTS = f"""
WITH learned AS ({LABEL_INDEXES})
SELECT request_id,
       CASE WHEN (age BETWEEN 18 AND 100 AND income > 0 AND isfinite(income)
                  AND education <> '' AND product_category <> '') IS NOT TRUE THEN 'invalid'
            WHEN {_ALL_KNOWN} THEN 'ok' ELSE 'unseen_label' END AS status,
       CASE WHEN status = 'ok' THEN {_VECTOR} END AS features
FROM (SELECT *, {BANDS}, {_LABEL_LISTS} FROM scoring_requests)
"""

BASELINE_ERRORS = f"""
WITH guesses AS (
    SELECT purchase_amount,
           avg(purchase_amount) OVER () AS overall_mean,
           avg(purchase_amount) OVER (PARTITION BY product_category) AS category_mean,
           avg(purchase_amount) OVER (PARTITION BY product_category, age_group, income_category) AS segment_mean
    FROM {MODEL_ROWS})
SELECT predictor, count(*) AS row_count, sqrt(avg(pow(guess - purchase_amount, 2))) AS rmse,
       avg(abs(guess - purchase_amount)) AS mae
FROM guesses UNPIVOT (guess FOR predictor IN (overall_mean, category_mean, segment_mean))
GROUP BY predictor
"""

_PEARSON = "CASE WHEN count(DISTINCT {0}) > 1 AND count(DISTINCT {1}) > 1 THEN corr({0}, {1}) END"

FEATURE_CORRELATIONS = f"""
SELECT product_category, count(*) AS row_count,
       {_PEARSON.format("age", "purchase_amount")} AS age_amount,
       {_PEARSON.format("income", "purchase_amount")} AS income_amount,
       {_PEARSON.format("age", "income")} AS age_income
FROM {MODEL_ROWS} GROUP BY product_category
"""

RUN_LEADERBOARD = r"""
WITH latest AS (
    SELECT * FROM tracking_log
    QUALIFY row_number() OVER (PARTITION BY experiment, run_id, kind, entry_name
                               ORDER BY logged_at DESC, entry_id DESC) = 1),
runs AS (
    SELECT experiment, run_id,
           max(entry_value) FILTER (kind = 'param' AND entry_name = 'num_trees') AS num_trees,
           max(entry_value) FILTER (kind = 'param' AND entry_name = 'max_depth') AS max_depth,
           max(entry_value) FILTER (kind = 'metric' AND entry_name = 'rmse') AS error
    FROM latest GROUP BY experiment, run_id)
SELECT experiment, row_number() OVER (PARTITION BY experiment ORDER BY error::DOUBLE, run_id)::INT AS run_rank,
       run_id, num_trees, max_depth, error::DOUBLE AS rmse
FROM runs WHERE regexp_full_match(error, '\d+(\.\d+)?') QUALIFY run_rank <= 3
"""
