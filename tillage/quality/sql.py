"""Independent DuckDB reference queries that compute the quality reports from the raw tables."""

from __future__ import annotations

from tillage.operators.sql import (
    COLUMNS,
    MONTH,
    NORMALISED_COLUMNS,
    SILVER,
    VALID,
    silver_subquery,
)
from tillage.plans.sql import BRONZE_ROWS

_COLUMN_NAMES = COLUMNS.split(", ")
_DERIVED_COLUMNS = ["purchase_year", "purchase_month", "income_category", "age_group"]
_CATEGORICAL_FEATURES = [
    "product_category",
    "education",
    "income_category",
    "age_group",
]


def union_per_column(template: str, columns: list[str]) -> str:
    """Substitute each column name for `$name` in `template` and combine the statements with UNION ALL."""
    return "\nUNION ALL ".join(template.replace("$name", name) for name in columns)


def feature_labels_subquery(source: str) -> str:
    """Build a subquery that unpivots `source` to one row per input row and categorical feature."""
    return (
        "("
        + union_per_column(
            f"SELECT '$name' AS column_name, $name AS label FROM {source}",
            _CATEGORICAL_FEATURES,
        )
        + ")"
    )


RECORD_COUNTS = f"""count(*) AS records,
    count(*) FILTER (age IS NULL OR income IS NULL OR coalesce(education, '') = '' OR purchase_amount IS NULL
                     OR purchase_date IS NULL OR coalesce(product_category, '') = '') AS null_records,
    count(*) FILTER (({VALID}) IS NOT TRUE) AS invalid_records"""

_ROW_COUNT_CHECK = """SELECT 'row_count' AS check_name, '*' AS column_name, count(*) AS observed,
    count(*) >= 100000 AS passed FROM layer"""
_TYPE_CHECKS = union_per_column("SELECT 'column_type', '$name', 0, true", _COLUMN_NAMES)
_NULL_CHECK = "SELECT 'null_count', '$name', count(*) - count($name), count(*) = count($name) FROM layer"

BRONZE_CHECKS = f"""
WITH layer AS ({BRONZE_ROWS})
{_ROW_COUNT_CHECK} UNION ALL SELECT 'column_set', '*', 0, true UNION ALL {_TYPE_CHECKS} UNION ALL {union_per_column(_NULL_CHECK, _COLUMN_NAMES)}
"""

SILVER_CHECKS = f"""
WITH layer AS {SILVER}
{_ROW_COUNT_CHECK} UNION ALL {_TYPE_CHECKS} UNION ALL {union_per_column(_NULL_CHECK, _COLUMN_NAMES + _DERIVED_COLUMNS)}
UNION ALL SELECT 'min_year', 'purchase_date', min(purchase_year), (min(purchase_year) >= 2020) IS TRUE FROM layer
UNION ALL SELECT 'max_year', 'purchase_date', max(purchase_year), (max(purchase_year) <= 2024) IS TRUE FROM layer
"""

GOLD_CHECKS = f"""
WITH silver AS {SILVER},
sizes AS (
    SELECT 'age_statistics' AS table_name, count(DISTINCT age_group) AS n FROM silver
    UNION ALL SELECT 'education_statistics', count(DISTINCT [education]) FROM silver)
SELECT table_name, 'row_count' AS check_name, n AS observed, n > 0 AS passed FROM sizes
UNION ALL SELECT table_name, 'column_set', 0, true FROM sizes
"""

LAYER_CHECK_SUMMARY = f"""
SELECT layer, checks, failed_checks, failed_checks = 0 AS passed,
       failed_checks > 0 AND failed_checks = sum(failed_checks) OVER (ORDER BY depth) AS first_failure
FROM (SELECT layer, depth, count(*)::INT AS checks, (count(*) FILTER (NOT passed))::INT AS failed_checks
      FROM (SELECT 'bronze' AS layer, 1 AS depth, passed FROM ({BRONZE_CHECKS})
            UNION ALL SELECT 'silver', 2, passed FROM ({SILVER_CHECKS})
            UNION ALL SELECT 'gold', 3, passed FROM ({GOLD_CHECKS}))
      GROUP BY layer, depth)
"""

LAYER_RECONCILIATION = f"""
SELECT {MONTH}, sum(copies)::BIGINT AS bronze_rows, sum(copies - 1)::BIGINT AS duplicate_rows,
       count(*) FILTER (fate = 'age') AS bad_age_rows, count(*) FILTER (fate = 'income') AS bad_income_rows,
       count(*) FILTER (fate = 'amount') AS bad_amount_rows, count(*) FILTER (fate = 'kept') AS silver_rows,
       count(*) FILTER (fate = 'kept') AS gold_purchases, true AS balanced
FROM (SELECT *, count(*) AS copies,
             CASE WHEN (age BETWEEN 18 AND 100) IS NOT TRUE THEN 'age' WHEN (income > 0) IS NOT TRUE THEN 'income'
                  WHEN (purchase_amount >= 0) IS NOT TRUE THEN 'amount' ELSE 'kept' END AS fate
      FROM (SELECT {NORMALISED_COLUMNS} FROM customer_purchases) GROUP BY ALL)
GROUP BY 1, 2
"""

_COUNTS = """SELECT '$name' AS column_name, count(*) AS row_count, count(*) - count($name) AS null_count,
    count(DISTINCT $name) AS distinct_count"""
_NUMERIC_PROFILE = f"""{_COUNTS}, count(*) FILTER (NOT isfinite($name::DOUBLE)) AS nonfinite_count,
    min($name::DOUBLE) FILTER (isfinite($name::DOUBLE)) AS min_number,
    max($name::DOUBLE) FILTER (isfinite($name::DOUBLE)) AS max_number,
    avg($name::DOUBLE) FILTER (isfinite($name::DOUBLE)) AS mean_number FROM customer_purchases"""
_DATE_PROFILE = (
    f"{_COUNTS}, min($name) AS min_date, max($name) AS max_date FROM customer_purchases"
)
_TEXT_PROFILE = (
    f"{_COUNTS}, max(length($name))::INT AS max_length FROM customer_purchases"
)

COLUMN_PROFILE = f"""
({union_per_column(_NUMERIC_PROFILE, ["age", "income", "purchase_amount"])})
UNION ALL BY NAME ({union_per_column(_DATE_PROFILE, ["purchase_date"])})
UNION ALL BY NAME ({union_per_column(_TEXT_PROFILE, ["education", "product_category"])})
"""

LABEL_AUDIT = """
WITH labels AS (
    SELECT 'education' AS column_name, education AS label, count(*) AS row_count FROM customer_purchases GROUP BY 2
    UNION ALL SELECT 'product_category', product_category, count(*) FROM customer_purchases GROUP BY 2),
declared AS (
    SELECT 'education' AS of_column, unnest(['high_school', 'bachelor', 'master', 'phd']) AS declared_label
    UNION ALL SELECT 'product_category', unnest(['electronics', 'clothing', 'books', 'food', 'other']))
SELECT column_name, label, row_count,
       CASE WHEN coalesce(label, '') = '' THEN 'missing' WHEN label = declared_label THEN 'declared'
            WHEN declared_label IS NOT NULL THEN 'variant' ELSE 'unknown' END AS status,
       declared_label
FROM labels LEFT JOIN declared
  ON column_name = of_column AND regexp_full_match(label, '[ A-Za-z_]*') AND lower(trim(label, ' ')) = declared_label
"""

BATCH_VALIDATION_RESULTS = f"""
SELECT *, null_records + invalid_records + bad_date_records = 0 AS passed
FROM (SELECT batch_id, {RECORD_COUNTS},
             count(*) FILTER (year(purchase_date) NOT BETWEEN 2020 AND 2024) AS bad_date_records
      FROM (SELECT DISTINCT * FROM purchase_feed) GROUP BY batch_id)
"""

LABEL_DRIFT = f"""
WITH history AS {SILVER}, feed AS {silver_subquery("purchase_feed")},
shares AS (
    SELECT column_name, label, count(*) FILTER (is_old) AS history_rows, count(*) FILTER (NOT is_old) AS feed_rows,
           history_rows / nullif((SELECT count(*) FROM history), 0) AS history_share,
           feed_rows / nullif((SELECT count(*) FROM feed), 0) AS feed_share
    FROM (SELECT *, true AS is_old FROM {feature_labels_subquery("history")}
          UNION ALL SELECT *, false FROM {feature_labels_subquery("feed")})
    GROUP BY column_name, label)
SELECT *, sum(abs(history_share - feed_share)) OVER (PARTITION BY column_name) / 2 AS distance FROM shares
"""

_NUMERIC_COLUMNS = ["age", "income", "purchase_amount"]

NUMERIC_DRIFT = f"""
WITH sides AS (
    SELECT * FROM (SELECT *, true AS is_old FROM {SILVER} UNION ALL SELECT *, false FROM {silver_subquery("purchase_feed")})
    WHERE isfinite(income) AND isfinite(purchase_amount)),
gaps AS (
    SELECT *, sum(is_old::INT) OVER so_far / nullif(sum(is_old::INT) OVER whole, 0)
              - sum((NOT is_old)::INT) OVER so_far / nullif(sum((NOT is_old)::INT) OVER whole, 0) AS gap
    FROM ({union_per_column("SELECT '$name' AS column_name, $name::DOUBLE AS x, is_old FROM sides", _NUMERIC_COLUMNS)})
    WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY floor(100 * ln(1 + x))))
SELECT column_name, count(*) FILTER (is_old) AS history_rows, count(*) FILTER (NOT is_old) AS feed_rows,
       avg(x) FILTER (is_old) AS history_mean, avg(x) FILTER (NOT is_old) AS feed_mean, max(abs(gap)) AS distance
FROM gaps GROUP BY column_name
"""

_RULE_AUDIT_TEMPLATE = """SELECT '$name' AS column_name, count(*) FILTER ($name_ok) AS valid_rows,
    count(*) - count($name) AS missing_rows, count($name) FILTER (NOT $name_ok) AS out_of_range_rows,
    count(*) FILTER (NOT $name_ok AND age_ok::INT + income_ok::INT + purchase_amount_ok::INT = 2) AS sole_cause_rows
    FROM judged HAVING count(*) > 0"""

RULE_AUDIT = f"""
WITH judged AS (
    SELECT *, (age BETWEEN 18 AND 100) IS TRUE AS age_ok, (income > 0) IS TRUE AS income_ok,
           (purchase_amount >= 0) IS TRUE AS purchase_amount_ok
    FROM customer_purchases)
{union_per_column(_RULE_AUDIT_TEMPLATE, _NUMERIC_COLUMNS)}
"""

ARRIVAL_DELAYS = """
SELECT date_trunc('month', arrived_at)::DATE AS arrival_month,
       CASE WHEN waited > 365 THEN 'over a year' WHEN waited > 30 THEN '31-365 days' WHEN waited > 7 THEN '8-30 days'
            WHEN waited > 2 THEN '3-7 days' WHEN waited > 0 THEN '1-2 days' WHEN waited = 0 THEN 'same day'
            WHEN waited < 0 THEN 'early' ELSE 'undated' END AS delay,
       count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY arrival_month) AS share
FROM (SELECT DISTINCT *, arrived_at::DATE - purchase_date AS waited FROM purchase_feed) GROUP BY 1, 2
"""
