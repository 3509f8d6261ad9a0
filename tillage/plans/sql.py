"""Independent DuckDB reference queries that compute the batch jobs' output from the raw tables."""

from __future__ import annotations

from tillage.operators.sql import (
    COLUMNS,
    NORMALISED_COLUMNS,
    SILVER,
    VALID,
    silver_subquery,
)

BRONZE_COLUMNS = "age, income, nullif(education, '') AS education, purchase_amount, purchase_date, product_category"

HISTORY_AND_FEED = f"(SELECT {COLUMNS} FROM customer_purchases UNION ALL SELECT {COLUMNS} FROM purchase_feed)"


def table_totals_subquery(source: str) -> str:
    """Build a subquery for each table's row count, purchase count and revenue after a refresh from `source`."""
    totals_sql = "count(*) AS total_purchases, sum(purchase_amount) AS total_revenue"
    return f"""(
    WITH silver AS {silver_subquery(source)}
    SELECT 'bronze' AS table_name, count(*) AS row_count, {totals_sql} FROM {source}
    UNION ALL SELECT 'silver', count(*), {totals_sql} FROM silver
    UNION ALL SELECT 'product_analytics', count(DISTINCT [product_category]), {totals_sql} FROM silver
    UNION ALL SELECT 'customer_analytics', count(DISTINCT [age_group, income_category]), {totals_sql} FROM silver
    UNION ALL SELECT 'time_analytics', count(DISTINCT [purchase_year, purchase_month]), {totals_sql} FROM silver)"""


BRONZE_ROWS = f"SELECT {BRONZE_COLUMNS} FROM customer_purchases"

SILVER_ROWS = f"SELECT * FROM {SILVER}"

REFRESHED_TABLE_TOTALS = f"SELECT * FROM {table_totals_subquery('customer_purchases')}"

BRONZE_WITH_FEED = f"{BRONZE_ROWS} UNION ALL SELECT {BRONZE_COLUMNS} FROM (SELECT DISTINCT * FROM purchase_feed)"

TABLE_TOTALS_WITH_FEED = (
    f"SELECT * FROM {table_totals_subquery(f'({BRONZE_WITH_FEED})')}"
)

CSV_LINE_OUTCOMES = rf"""
WITH fields AS (
    SELECT line_id, line_text,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){{6}}') AS has_six,
           [nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS f
    FROM purchase_csv_lines),
judged AS (
    SELECT *, CASE
        WHEN line_text = replace('{COLUMNS}', ' ', '') THEN 'header'
        WHEN has_six
         AND (f[1] IS NULL OR regexp_full_match(f[1], '-?\d+') AND try_cast(f[1] AS INT) IS NOT NULL)
         AND (f[2] IS NULL OR regexp_full_match(f[2], '-?\d+(\.\d+)?'))
         AND (f[4] IS NULL OR regexp_full_match(f[4], '-?\d+(\.\d+)?'))
         AND (f[5] IS NULL OR regexp_full_match(f[5], '\d{{4}}-\d\d-\d\d') AND year(try_cast(f[5] AS DATE)) > 0)
        THEN 'loaded' ELSE 'malformed' END AS status
    FROM fields)
SELECT line_id, status, v[1]::INT AS age, v[2]::DOUBLE AS income, v[3] AS education,
       v[4]::DOUBLE AS purchase_amount, v[5]::DATE AS purchase_date, v[6] AS product_category
FROM (SELECT *, CASE WHEN status = 'loaded' THEN f END AS v FROM judged)
"""

REJECTED_PURCHASES = f"""
SELECT *, (age BETWEEN 18 AND 100) IS NOT TRUE AS bad_age, (income > 0) IS NOT TRUE AS bad_income,
       (purchase_amount >= 0) IS NOT TRUE AS bad_amount, count(*) AS copies
FROM (SELECT {NORMALISED_COLUMNS} FROM customer_purchases)
WHERE bad_age OR bad_income OR bad_amount
GROUP BY ALL
"""

MERGED_SILVER = f"""
SELECT *, false AS inserted FROM {SILVER}
UNION ALL SELECT *, true FROM ({silver_subquery("purchase_feed")} EXCEPT {SILVER})
"""

UPSERTED_TIME_ANALYTICS = f"""
SELECT purchase_year, purchase_month, count(*) AS total_purchases, sum(purchase_amount) AS monthly_revenue,
       avg(purchase_amount) AS avg_purchase_amount,
       CASE WHEN bool_and(inserted) THEN 'inserted' WHEN bool_or(inserted) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM ({MERGED_SILVER}) GROUP BY purchase_year, purchase_month
"""

BACKFILLED_PARTITIONS = f"""
SELECT income_category, product_category, count(*) AS row_count, sum(purchase_amount) AS total_revenue,
       product_category IS NOT DISTINCT FROM 'electronics' AS rebuilt
FROM ({SILVER} UNION SELECT * FROM {silver_subquery("purchase_feed")} WHERE product_category = 'electronics')
GROUP BY income_category, product_category
"""

LUXURY_ELECTRONICS = f"SELECT * FROM {SILVER} WHERE income_category = 'luxury' AND product_category = 'electronics'"

_GROUP_KEYS = "table_name, education, product_category, age_group, income_category, purchase_year, purchase_month"
_SILVER_GROUPS = {
    "silver": "income_category, product_category",
    "product_analytics": "product_category",
    "customer_analytics": "age_group, income_category",
    "time_analytics": "purchase_year, purchase_month",
}


def _group_comparison_subquery(
    before: str, after: str, group_keys_by_table: dict[str, str]
) -> str:
    """Build a subquery for the purchase counts in `before` and `after` and revenue in `after`, per table and group."""
    aggregates_sql = " UNION ALL BY NAME ".join(
        f"""SELECT '{name}' AS table_name, {keys}, count(*) FILTER (NOT is_after) AS purchases_before,
               count(*) FILTER (is_after) AS total_purchases, sum(purchase_amount) FILTER (is_after) AS revenue
        FROM states GROUP BY {keys}"""
        for name, keys in group_keys_by_table.items()
    )
    states_sql = f"SELECT *, false AS is_after FROM {before} UNION ALL SELECT *, true FROM {after}"
    return f"(WITH states AS ({states_sql}) {aggregates_sql})"


GROUPS_AFTER_RETRACTION = f"""
WITH faulty AS (
    SELECT batch_id FROM purchase_feed
    WHERE ({VALID} AND education <> '' AND product_category <> ''
           AND year(purchase_date) BETWEEN 2020 AND 2024) IS NOT TRUE),
loaded AS ({BRONZE_WITH_FEED}),
remaining AS ({BRONZE_WITH_FEED} WHERE batch_id NOT IN (FROM faulty))
SELECT {_GROUP_KEYS}, purchases_before - total_purchases AS removed_purchases, total_purchases, revenue
FROM ({_group_comparison_subquery("loaded", "remaining", {"bronze": "education"})}
      UNION ALL BY NAME {_group_comparison_subquery(silver_subquery("loaded"), silver_subquery("remaining"), _SILVER_GROUPS)})
"""


def _canonical_label_sql(name: str, *declared_labels: str) -> str:
    normalised_sql = f"translate(trim({name}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"CASE WHEN {normalised_sql} IN {declared_labels} THEN {normalised_sql} ELSE {name} END AS {name}"


_REPAIRED_GROUPS = _SILVER_GROUPS | {
    "age_statistics": "age_group",
    "education_statistics": "education",
}

GROUPS_AFTER_LABEL_REPAIR = f"""
WITH respelt AS (
    SELECT * REPLACE ({_canonical_label_sql("education", "high_school", "bachelor", "master", "phd")},
                      {_canonical_label_sql("product_category", "electronics", "clothing", "books", "food", "other")})
    FROM customer_purchases)
SELECT {_GROUP_KEYS}, purchases_before, total_purchases,
       CASE WHEN table_name NOT LIKE '%statistics' THEN revenue END AS revenue
FROM {_group_comparison_subquery(SILVER, silver_subquery("respelt"), _REPAIRED_GROUPS)}
"""
