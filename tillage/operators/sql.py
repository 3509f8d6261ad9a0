"""Independent DuckDB SQL reference implementations of this package's queries, run against the raw tables."""

from __future__ import annotations

COLUMNS = "age, income, education, purchase_amount, purchase_date, product_category"

NORMALISED_COLUMNS = """age, income, nullif(education, '') AS education, purchase_amount, purchase_date,
    nullif(product_category, '') AS product_category"""

VALID = "age BETWEEN 18 AND 100 AND income > 0 AND purchase_amount >= 0"

MONTH = "year(purchase_date)::INT AS purchase_year, month(purchase_date)::INT AS purchase_month"

BANDS = """CASE WHEN income < 30000 THEN 'low' WHEN income < 70000 THEN 'medium'
         WHEN income < 150000 THEN 'high' ELSE 'luxury' END AS income_category,
    CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 50 THEN '35-49'
         WHEN age < 65 THEN '50-64' ELSE '65+' END AS age_group"""


def silver_subquery(source: str) -> str:
    """Build a subquery that derives silver rows from a table or subquery."""
    return f"(SELECT *, {MONTH}, {BANDS} FROM (SELECT DISTINCT {NORMALISED_COLUMNS} FROM {source} WHERE {VALID}))"


def analytics_subquery(silver: str) -> str:
    """Build a subquery that unions the three analytics tables, with a distinct age count per group."""
    measures = """count(*) AS total_purchases, sum(purchase_amount) AS revenue,
        avg(purchase_amount) AS avg_purchase_amount, count(DISTINCT age) AS distinct_ages"""
    return f"""(
    WITH silver AS {silver}
    SELECT table_name, product_category, age_group, income_category, purchase_year, purchase_month,
           total_purchases, revenue, avg_purchase_amount, distinct_ages
    FROM (SELECT 'product_analytics' AS table_name, product_category, {measures} FROM silver GROUP BY ALL
          UNION ALL BY NAME
          SELECT 'customer_analytics' AS table_name, age_group, income_category, {measures} FROM silver GROUP BY ALL
          UNION ALL BY NAME
          SELECT 'time_analytics' AS table_name, purchase_year, purchase_month, {measures} FROM silver GROUP BY ALL))"""


SILVER = silver_subquery("customer_purchases")

FINITE_SILVER = (
    f"(SELECT * FROM {SILVER} WHERE isfinite(income) AND isfinite(purchase_amount))"
)

ENRICHED_VALID_PURCHASES = f"SELECT {NORMALISED_COLUMNS}, {MONTH}, {BANDS} FROM customer_purchases WHERE {VALID}"

DUPLICATE_PURCHASES = f"""
SELECT *, count(*) AS copies FROM (SELECT {NORMALISED_COLUMNS} FROM customer_purchases) GROUP BY ALL HAVING copies > 1
"""

_PLAIN = "translate(trim({0}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS {0}"

NEAR_DUPLICATE_PURCHASES = f"""
SELECT {COLUMNS}, count(*) OVER (PARTITION BY {COLUMNS}) AS spellings, stored_education, stored_product_category
FROM (SELECT education AS stored_education, product_category AS stored_product_category,
             * REPLACE ({_PLAIN.format("education")}, {_PLAIN.format("product_category")})
      FROM {SILVER})
QUALIFY spellings > 1
"""

PRODUCT_ANALYTICS = f"""
SELECT product_category, count(*) AS total_purchases, avg(purchase_amount) AS avg_purchase_amount,
       sum(purchase_amount) AS total_revenue, count(DISTINCT age) AS unique_customers
FROM {SILVER} GROUP BY ALL
"""

CUSTOMER_ANALYTICS = f"""
SELECT age_group, income_category, count(*) AS total_purchases, avg(purchase_amount) AS avg_purchase_amount,
       sum(purchase_amount) AS total_revenue
FROM {SILVER} GROUP BY ALL
"""

TIME_ANALYTICS = f"""
SELECT purchase_year, purchase_month, count(*) AS total_purchases, sum(purchase_amount) AS monthly_revenue,
       avg(purchase_amount) AS avg_purchase_amount
FROM {SILVER} GROUP BY ALL
"""

_STATISTICS = """avg(income) FILTER (isfinite(income)) AS avg_income,
    avg(purchase_amount) FILTER (isfinite(purchase_amount)) AS avg_purchase, count(*) AS customer_count"""

AGE_STATISTICS = f"SELECT age_group, {_STATISTICS} FROM {SILVER} GROUP BY ALL"

EDUCATION_STATISTICS = f"SELECT education, {_STATISTICS} FROM {SILVER} GROUP BY ALL"

COMBINED_ANALYTICS = f"SELECT * FROM {analytics_subquery(SILVER)}"

REVENUE_CUBE = f"""
SELECT grouping(product_category, age_group, income_category, purchase_year)::INT AS rollup_level,
       product_category, age_group, income_category, purchase_year,
       count(*) AS total_purchases, sum(purchase_amount) AS total_revenue
FROM {SILVER}
GROUP BY CUBE (product_category, age_group, income_category, purchase_year)
HAVING count(*) > 0
"""

MONTHLY_REVENUE_TREND = f"""
WITH months AS (
    SELECT product_category, purchase_year, purchase_month, 12 * purchase_year + purchase_month AS month_no,
           sum(purchase_amount) AS revenue
    FROM {FINITE_SILVER} WHERE purchase_date IS NOT NULL GROUP BY ALL)
SELECT this.product_category, this.purchase_year, this.purchase_month, this.revenue AS monthly_revenue,
       sum(other.revenue) FILTER (other.month_no = this.month_no - 1) AS previous_month_revenue,
       sum(other.revenue) FILTER (other.month_no = this.month_no - 12) AS previous_year_revenue,
       sum(other.revenue) FILTER (other.purchase_year = this.purchase_year) AS year_to_date_revenue
FROM months this JOIN months other
  ON this.product_category IS NOT DISTINCT FROM other.product_category
 AND this.month_no - other.month_no BETWEEN 0 AND 12
GROUP BY ALL
"""

DAILY_REVENUE_ROLLING = f"""
SELECT *,
       sum(daily_revenue) OVER (days RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
       sum(daily_revenue) OVER (days RANGE INTERVAL 27 DAYS PRECEDING) AS revenue_28d
FROM (SELECT product_category, purchase_date, count(*) AS total_purchases, sum(purchase_amount) AS daily_revenue
      FROM {FINITE_SILVER} WHERE purchase_date IS NOT NULL GROUP BY ALL)
WINDOW days AS (PARTITION BY product_category ORDER BY purchase_date)
"""

SEGMENT_CATEGORY_MIX = f"""
SELECT age_group, income_category, product_category, n AS total_purchases,
       revenue / nullif(sum(revenue) OVER segment, 0) AS revenue_share,
       (n / sum(n) OVER segment) / (sum(n) OVER (PARTITION BY product_category) / sum(n) OVER ()) AS lift
FROM (SELECT age_group, income_category, product_category, count(*) AS n, sum(purchase_amount) AS revenue
      FROM {FINITE_SILVER} GROUP BY ALL)
WINDOW segment AS (PARTITION BY age_group, income_category)
"""

TOP_MONTHLY_PURCHASES = f"""
SELECT {COLUMNS}, purchase_year, purchase_month,
       rank() OVER (PARTITION BY product_category, purchase_year, purchase_month
                    ORDER BY purchase_amount DESC)::INT AS amount_rank
FROM {FINITE_SILVER} WHERE purchase_date IS NOT NULL QUALIFY amount_rank <= 10
"""

BUYER_PROFILE_SUMMARY = f"""
SELECT age, income, education, count(*) AS total_purchases, sum(purchase_amount) AS total_revenue,
       min(purchase_date) AS first_date, max(purchase_date) AS last_date,
       count(DISTINCT product_category) AS categories,
       first(product_category ORDER BY product_category IS NULL, in_category DESC, product_category) AS top_category
FROM (SELECT *, count(*) OVER (PARTITION BY age, income, education, product_category) AS in_category
      FROM {FINITE_SILVER})
GROUP BY age, income, education
"""

BUYER_COHORT_RETENTION = f"""
WITH visits AS (
    SELECT (age, income, education) AS buyer, purchase_date,
           date_trunc('month', min(purchase_date) OVER (PARTITION BY age, income, education))::DATE AS cohort_month
    FROM {FINITE_SILVER} WHERE purchase_date IS NOT NULL),
cohorts AS (SELECT cohort_month, count(DISTINCT buyer) AS buyers FROM visits GROUP BY ALL),
months AS (
    SELECT *, unnest(range(date_diff('month', cohort_month, (SELECT max(purchase_date) FROM visits)) + 1)) AS since
    FROM cohorts),
active AS (
    SELECT cohort_month, date_diff('month', cohort_month, purchase_date) AS since, count(DISTINCT buyer) AS returned
    FROM visits GROUP BY ALL)
SELECT cohort_month, since::INT AS months_since, coalesce(returned, 0) AS active_buyers,
       active_buyers / buyers AS retention
FROM months LEFT JOIN active USING (cohort_month, since)
"""

FREQUENT_BUYER_PROFILES = """
SELECT age, income, education, count(*) AS approx_rows FROM customer_purchases
GROUP BY ALL HAVING 1000 * approx_rows >= (SELECT count(*) FROM customer_purchases)
"""
