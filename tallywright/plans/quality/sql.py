"""DuckDB reference queries that the tests compare the data quality jobs against."""

from tallywright.plans.shop.sql import WITH_CLEAN_ORDERS

_UNION_ALL = "\nUNION ALL\n"

_LOG_COUNTS = {
    "shop_orders": f"""{WITH_CLEAN_ORDERS}, once AS (SELECT DISTINCT * FROM shop_orders)
        SELECT (SELECT count(*) FROM shop_orders) AS raw_rows,
            (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM once) AS duplicates_removed,
            (SELECT count(*) FROM once WHERE quantity < 0) AS returns_removed,
            (SELECT count(*) FROM once
                WHERE quantity IS NULL OR (quantity >= 0 AND product_category IS NULL))
                AS unusable_removed,
            count(*) FILTER (unit_price > upper_fence) AS price_outliers,
            count(*) - count(discount_pct) AS discount_missing,
            count(*) - count(unit_price) AS price_missing, count(*) AS clean_rows
        FROM judged""",
    "shop_customers": """
        SELECT count(*) AS raw_rows,
            count(*) FILTER (country IN ('UK', 'united kingdom', 'USA')) AS countries_renamed,
            count(*) - count(age) AS age_missing, count(*) AS clean_rows
        FROM shop_customers""",
    "channel_performance": """
        SELECT *, raw_rows - clean_rows AS duplicates_removed FROM (
            SELECT (SELECT count(*) FROM channel_performance) AS raw_rows,
                count(*) - count(spend) AS spend_missing, count(*) AS clean_rows
            FROM (SELECT DISTINCT * FROM channel_performance))""",
    "hr_employees": """
        SELECT *, raw_rows - clean_rows AS duplicates_removed FROM (
            SELECT (SELECT count(*) FROM hr_employees) AS raw_rows,
                count(*) - count(job_satisfaction) AS job_satisfaction_missing,
                count(*) - count(distance_from_home_km) AS distance_missing, count(*) AS clean_rows
            FROM (SELECT DISTINCT * EXCLUDE (employee_id) FROM hr_employees))""",
    "saas_subscriptions": """
        SELECT *, raw_rows - clean_rows AS duplicates_removed FROM (
            SELECT (SELECT count(*) FROM saas_subscriptions) AS raw_rows,
                count(*) - count(nps_score) AS nps_missing, count(*) AS clean_rows
            FROM (SELECT DISTINCT * EXCLUDE (customer_id) FROM saas_subscriptions))""",
}

DATA_QUALITY_LOG = _UNION_ALL.join(
    f"""SELECT '{table}' AS table_name, metric, row_count
    FROM ({counts_query}) UNPIVOT (row_count FOR metric IN (COLUMNS(*)))"""
    for table, counts_query in _LOG_COUNTS.items()
)

DUPLICATE_AUDIT = _UNION_ALL.join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS exact_surplus,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(key)} FROM {table}))
            AS key_surplus,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE ({key[0]}) FROM {table}))
            AS content_surplus
    FROM {table}"""
    for table, *key in [
        ("shop_orders", "order_id"),
        ("channel_performance", "campaign_id", "report_date"),
        ("hr_employees", "employee_id"),
        ("saas_subscriptions", "customer_id"),
    ]
)

CONFLICTING_ORDER_IDS = """
SELECT order_id, count(*) AS row_count, count(DISTINCT shop_orders) AS versions,
    concat_ws(',',
        if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
        if(count(DISTINCT [order_date]) > 1, 'order_date', NULL),
        if(count(DISTINCT [product_category]) > 1, 'product_category', NULL),
        if(count(DISTINCT [unit_price]) > 1, 'unit_price', NULL),
        if(count(DISTINCT [quantity]) > 1, 'quantity', NULL),
        if(count(DISTINCT [discount_pct]) > 1, 'discount_pct', NULL)) AS differing_columns
FROM shop_orders GROUP BY order_id HAVING versions > 1"""

MERGED_ID_MAP = _UNION_ALL.join(
    f"""SELECT '{table}' AS table_name, dropped_id, kept_id, count(*) AS row_count
    FROM (
        SELECT unnest(ids) AS dropped_id, list_min(ids) AS kept_id
        FROM (SELECT list({key}) AS ids, * EXCLUDE ({key}) FROM {table} GROUP BY ALL))
    WHERE dropped_id <> kept_id GROUP BY dropped_id, kept_id"""
    for table, key in [
        ("hr_employees", "employee_id"),
        ("saas_subscriptions", "customer_id"),
    ]
)

MISSING_VALUE_PROFILE = _UNION_ALL.join(
    f"""SELECT '{table}' AS table_name, column_name, row_count, row_count - filled AS missing_count,
        missing_count / nullif(row_count, 0) AS missing_share
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {table})
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))"""
    for table in [
        "shop_customers",
        "shop_orders",
        "channel_performance",
        "ab_test",
        "hr_employees",
        "saas_subscriptions",
    ]
)

_VIOLATION_CONDITIONS = {
    "shop_orders": {
        "unknown_customer": """customer_id IS NOT NULL
            AND customer_id NOT IN (SELECT customer_id FROM shop_customers)""",
        "order_before_signup": """order_date < (
            SELECT signup_date FROM shop_customers WHERE customer_id = shop_orders.customer_id)""",
        "discount_out_of_range": "discount_pct < 0 OR discount_pct > 1",
    },
    "channel_performance": {
        "clicks_above_impressions": "clicks > impressions",
        "conversions_above_clicks": "conversions > clicks",
    },
    "ab_test": {"unknown_arm": "arm <> 'control' AND arm <> 'treatment'"},
    "hr_employees": {
        "promotion_gap_above_tenure": "years_since_last_promotion > years_at_company"
    },
    "saas_subscriptions": {
        "churn_before_signup": "churn_date < signup_date",
        "churn_flag_mismatch": "is_churned = (churn_date IS NULL)",
        "after_observation_end": "signup_date > '2024-12-31' OR churn_date > '2024-12-31'",
    },
}

INPUT_RULE_CHECKS = _UNION_ALL.join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule_name,
        (SELECT count(*) FROM {table}) AS row_count, count(*) AS violations, count(*) = 0 AS passed
    FROM {table} WHERE {condition}"""
    for table, rules in _VIOLATION_CONDITIONS.items()
    for rule, condition in rules.items()
)

CATEGORY_VALUE_SHARES = _UNION_ALL.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS label,
        count(*) AS row_count, count(*) / (SELECT count({column}) FROM {table}) AS share
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, column in [
        ("shop_customers", "country"),
        ("shop_orders", "product_category"),
        ("channel_performance", "channel"),
        ("ab_test", "arm"),
        ("ab_test", "device"),
        ("hr_employees", "department"),
        ("hr_employees", "attrition"),
        ("saas_subscriptions", "plan"),
    ]
)

LABEL_SPELLING_VARIANTS = rf"""
SELECT * EXCLUDE (share), first(label) OVER (
    PARTITION BY table_name, column_name, lower(regexp_replace(label, '[\s\pZ\pP]', '', 'g'))
    ORDER BY row_count DESC, label) AS usual_label
FROM ({CATEGORY_VALUE_SHARES}) QUALIFY label <> usual_label"""

NUMERIC_COLUMN_SUMMARY = _UNION_ALL.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(x) AS value_count,
        coalesce(fsum(x), 0) AS total, favg(x) AS mean, min(x) AS minimum,
        quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
        max(x) AS maximum
    FROM (SELECT {column}::DOUBLE AS x FROM {table})"""
    for table, column in [
        ("shop_orders", "unit_price"),
        ("shop_orders", "quantity"),
        ("channel_performance", "spend"),
        ("channel_performance", "revenue"),
        ("ab_test", "session_duration_sec"),
        ("hr_employees", "monthly_income"),
        ("saas_subscriptions", "mrr"),
    ]
)
