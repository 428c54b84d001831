"""DuckDB reference queries that the tests compare with the final output of the streaming jobs."""

from tallywright.plans.ingest.sql import SUBSCRIPTIONS_UPSERT
from tallywright.plans.marketing.sql import AB_Z_TEST
from tallywright.plans.shop.sql import SALES, STANDARD_COUNTRY, WITH_CLEAN_ORDERS

STREAM_ORDER_INTAKE = f"""
SELECT orders.*,
    CASE
        WHEN quantity < 0 THEN 'return'
        WHEN quantity IS NULL OR product_category IS NULL THEN 'unusable'
        ELSE 'sale' END AS route,
    {STANDARD_COUNTRY} AS country
FROM (SELECT DISTINCT * FROM shop_orders) AS orders LEFT JOIN shop_customers USING (customer_id)"""

STREAM_MONTHLY_REVENUE = f"""{WITH_CLEAN_ORDERS}
SELECT date_trunc('month', order_date)::DATE AS order_month, product_category,
    count(*) AS row_count, sum(quantity)::BIGINT AS units, coalesce(fsum(revenue), 0) AS revenue
FROM clean GROUP BY ALL"""

STREAM_CUSTOMER_ACTIVITY = f"""
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    count(DISTINCT order_id) AS frequency, sum(quantity)::BIGINT AS units
FROM (SELECT DISTINCT * {SALES}) WHERE customer_id IS NOT NULL GROUP BY ALL"""

STREAM_CHANNEL_ROI = """
SELECT date_trunc('week', report_date)::DATE AS week_start, channel,
    count(*) - count(spend) AS missing_spend_rows, coalesce(fsum(spend), 0) AS total_spend,
    coalesce(sum(conversions), 0)::BIGINT AS total_conversions,
    coalesce(fsum(revenue), 0) AS total_revenue,
    total_spend / nullif(total_conversions, 0) AS cac,
    total_revenue / nullif(total_spend, 0) AS roas
FROM (SELECT DISTINCT * FROM channel_performance)
WHERE channel IS NOT NULL GROUP BY week_start, channel"""

STREAM_AB_MONITOR = f"""
SELECT n1, x1, n2, x2, n2 / nullif(n1 + n2, 0) AS treatment_share, abs_lift, z_stat, p_value
FROM ({AB_Z_TEST})"""

STREAM_MRR_BY_PLAN = f"""
SELECT plan, count(*) - count(churn_date) AS open_accounts, count(churn_date) AS cancelled_accounts,
    coalesce(fsum(mrr) FILTER (churn_date IS NULL), 0) AS mrr
FROM ({SUBSCRIPTIONS_UPSERT}) WHERE plan IS NOT NULL GROUP BY plan"""
