"""DuckDB batch queries that define each streaming job's expected output once all input is processed."""

from __future__ import annotations

from tillage.operators.sql import analytics_subquery, silver_subquery
from tillage.plans.sql import BRONZE_COLUMNS
from tillage.quality.sql import RECORD_COUNTS

LANDED_RECORDS = f"SELECT DISTINCT record_id, batch_id, arrived_at, {BRONZE_COLUMNS} FROM purchase_feed"

FEED_SILVER = f"SELECT * FROM {silver_subquery('purchase_feed')}"

FEED_ANALYTICS = f"""
SELECT * EXCLUDE (distinct_ages), CASE WHEN table_name = 'product_analytics' THEN distinct_ages END AS unique_customers
FROM {analytics_subquery(silver_subquery("purchase_feed"))}
"""

DAILY_FEED_HEALTH = f"""
SELECT arrived_at::DATE AS arrival_date, sum(copies)::BIGINT AS deliveries, {RECORD_COUNTS},
       count(*) FILTER (arrived_at::DATE - purchase_date > 7) AS late_records
FROM (SELECT *, count(*) AS copies FROM purchase_feed GROUP BY ALL) GROUP BY 1
"""

_ON_TIME_PURCHASES = "(SELECT * FROM purchase_feed WHERE arrived_at::DATE - purchase_date BETWEEN 0 AND 7)"

SLIDING_REVENUE = f"""
SELECT window_start, product_category, count(*) AS total_purchases, sum(purchase_amount) AS total_revenue
FROM (SELECT *, purchase_date - unnest(range(7))::INT AS window_start FROM {silver_subquery(_ON_TIME_PURCHASES)}) GROUP BY ALL
"""
