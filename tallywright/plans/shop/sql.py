"""DuckDB reference queries that the tests use to verify the shop jobs' results."""

SALES = "FROM shop_orders WHERE product_category IS NOT NULL AND quantity >= 0"

STANDARD_COUNTRY = """CASE
    WHEN country IN ('UK', 'united kingdom') THEN 'United Kingdom'
    WHEN country = 'USA' THEN 'United States'
    ELSE country END"""

WITH_CLEAN_ORDERS = f"""
WITH sales AS (SELECT DISTINCT * {SALES}),
fences AS (
    SELECT product_category, q3 + 3 * (q3 - q1) AS upper_fence
    FROM (
        SELECT product_category,
            quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.75) AS q3
        FROM sales GROUP BY ALL)),
judged AS (
    SELECT *, median(unit_price) FILTER (unit_price <= upper_fence)
        OVER (PARTITION BY product_category) AS replacement_price
    FROM sales JOIN fences USING (product_category)),
clean AS (
    SELECT *, unit_price * quantity * (1 - discount_pct) AS revenue
    FROM (
        SELECT order_id, customer_id, order_date, product_category,
            if(unit_price <= upper_fence, unit_price, replacement_price) AS unit_price,
            quantity, coalesce(discount_pct, 0) AS discount_pct
        FROM judged))"""

_ORDER_MONTH = "date_trunc('month', order_date)::DATE AS order_month"
_COHORT_MONTH = "date_trunc('month', signup_date)::DATE AS cohort_month"

_SEGMENTS_TEMPLATE = """(
    WITH chosen AS (FROM clean WHERE {condition}),
    metrics AS (
        SELECT customer_id,
            ((SELECT max(order_date) FROM chosen) - max(order_date) + 1)::INT AS recency,
            count(DISTINCT order_id) AS frequency,
            round(coalesce(fsum(revenue), 0), 6) AS monetary
        FROM chosen WHERE customer_id IS NOT NULL GROUP BY customer_id),
    placed AS (
        SELECT *,
            quantile_cont(recency, [0.25, 0.5, 0.75]) OVER () AS r_cuts,
            quantile_cont(monetary, [0.25, 0.5, 0.75]) OVER () AS m_cuts,
            row_number() OVER (ORDER BY frequency, customer_id) AS f_rank,
            count(*) OVER () AS n
        FROM metrics),
    scores AS (
        SELECT customer_id, recency, frequency, monetary,
            (4 - len([cut FOR cut IN r_cuts IF recency > cut]))::INT AS r_score,
            greatest(1, ceil(4 * (f_rank - 1) / greatest(1, n - 1)))::INT AS f_score,
            (1 + len([cut FOR cut IN m_cuts IF monetary > cut]))::INT AS m_score
        FROM placed)
    SELECT *, r_score + f_score + m_score AS rfm_score,
        CASE
            WHEN rfm_score >= 10 THEN 'Champions'
            WHEN rfm_score >= 8 THEN 'Loyal Customers'
            WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
            WHEN r_score <= 2 THEN 'Lost / Churned'
            ELSE 'Potential Loyalist' END AS segment
    FROM scores)"""

_WITH_SEGMENTS = (
    f"{WITH_CLEAN_ORDERS}, segments AS {_SEGMENTS_TEMPLATE.format(condition='true')}"
)

SHOP_ORDERS_CLEAN = f"{WITH_CLEAN_ORDERS} FROM clean"

SHOP_CUSTOMERS_CLEAN = f"""
SELECT * REPLACE ({STANDARD_COUNTRY} AS country, coalesce(age, median(age) OVER ()) AS age)
FROM shop_customers"""

SHOP_ORDERS_QUARANTINE = """
SELECT *,
    CASE
        WHEN quantity < 0 THEN 'return'
        WHEN quantity IS NULL THEN 'no_quantity'
        ELSE 'no_category' END AS reason,
    count(*) AS copies
FROM shop_orders
WHERE quantity < 0 OR quantity IS NULL OR product_category IS NULL
GROUP BY ALL"""

RETURN_RATE_BY_CATEGORY = """
SELECT product_category, sum(greatest(quantity, 0))::BIGINT AS units_sold,
    sum(greatest(-quantity, 0))::BIGINT AS units_returned,
    units_returned / nullif(units_sold, 0) AS return_rate
FROM (SELECT DISTINCT * FROM shop_orders)
WHERE product_category IS NOT NULL AND quantity IS NOT NULL GROUP BY product_category"""

SHOP_PRICE_OUTLIERS = f"""{WITH_CLEAN_ORDERS}
SELECT order_id, order_date, product_category, unit_price, upper_fence, replacement_price
FROM judged WHERE unit_price > upper_fence"""

ORDER_FRACTION_SAMPLE = """
FROM shop_orders WHERE ('0x' || md5('42:' || order_id)[:8])::BIGINT < 0.1 * 4294967296"""

CUSTOMER_EXACT_SAMPLE = """
SELECT *, (row_number() OVER (ORDER BY md5('42:' || customer_id), customer_id))::INT AS draw_no
FROM shop_customers QUALIFY draw_no <= 500"""

MONTHLY_REVENUE = f"""{WITH_CLEAN_ORDERS}
SELECT *, revenue / order_count AS aov
FROM (
    SELECT {_ORDER_MONTH},
        coalesce(fsum(revenue), 0) AS revenue, count(DISTINCT order_id) AS order_count
    FROM clean GROUP BY ALL)"""

CATEGORY_REVENUE = f"""{WITH_CLEAN_ORDERS}
SELECT *, revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share,
    (row_number() OVER (ORDER BY revenue DESC, product_category))::INT AS revenue_rank
FROM (SELECT product_category, coalesce(fsum(revenue), 0) AS revenue FROM clean GROUP BY ALL)"""

DAILY_REVENUE_CALENDAR = f"""{WITH_CLEAN_ORDERS},
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
        AS order_date
    FROM clean)
SELECT *, lag(revenue, 7) OVER (ORDER BY order_date) AS revenue_week_before
FROM (
    SELECT order_date, (isodow(order_date) - 1)::INT AS weekday,
        count(DISTINCT order_id) AS order_count, coalesce(fsum(revenue), 0) AS revenue
    FROM calendar LEFT JOIN clean USING (order_date) GROUP BY ALL)"""

CATEGORY_MONTHLY_GROWTH = f"""{WITH_CLEAN_ORDERS},
dated AS (SELECT product_category, {_ORDER_MONTH}, revenue FROM clean),
calendar AS (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE
        AS order_month
    FROM dated),
grid AS (FROM (SELECT DISTINCT product_category FROM dated), calendar)
SELECT *, lag(revenue) OVER history AS previous_revenue,
    revenue / nullif(lag(revenue) OVER history, 0) - 1 AS growth,
    sum(revenue) OVER history AS running_revenue
FROM (
    SELECT product_category, order_month, coalesce(fsum(revenue), 0) AS revenue
    FROM grid LEFT JOIN dated USING (product_category, order_month) GROUP BY ALL)
WINDOW history AS (PARTITION BY product_category ORDER BY order_month)"""

REVENUE_BY_COUNTRY_CHANNEL = f"""{WITH_CLEAN_ORDERS},
accounts AS (
    SELECT * REPLACE ({STANDARD_COUNTRY} AS country) FROM shop_customers
    WHERE country IS NOT NULL AND acquisition_channel IS NOT NULL)
SELECT *, revenue / order_count AS aov
FROM (
    SELECT country, acquisition_channel, count(DISTINCT customer_id) AS buyers,
        count(DISTINCT order_id) AS order_count, coalesce(fsum(revenue), 0) AS revenue
    FROM clean JOIN accounts USING (customer_id) GROUP BY ALL)"""

MONTHLY_KPI_REPORT = f"""{WITH_CLEAN_ORDERS},
months AS (
    SELECT {_ORDER_MONTH}, coalesce(fsum(revenue), 0) AS total, count(DISTINCT order_id) AS orders
    FROM clean GROUP BY ALL),
leaders AS (
    FROM (
        SELECT {_ORDER_MONTH}, product_category, coalesce(fsum(revenue), 0) AS best
        FROM clean GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY order_month ORDER BY best DESC, product_category) = 1)
SELECT order_month, metric, label, display
FROM months JOIN leaders USING (order_month), LATERAL (VALUES
    ('total_revenue', 'Total Revenue', format('£{{:,}}', round_even(round(total, 7), 0)::BIGINT)),
    ('total_orders', 'Total Orders', format('{{:,}}', orders)),
    ('average_order_value', 'Average Order Value',
        format('£{{:,.2f}}', round_even(round(100 * total / orders, 7), 0) / 100)),
    ('top_revenue_category', 'Top Revenue Category', product_category),
    ('top_category_share', 'Top Category Share',
        format('{{:,.1f}}%', round_even(round(1000 * best / nullif(total, 0), 7), 0) / 10))
) AS shown (metric, label, display)"""

PURCHASE_COHORT_RETENTION = f"""
WITH cells AS (
    SELECT {_COHORT_MONTH}, date_diff('month', signup_date, order_date)::INT AS period_number,
        count(DISTINCT customer_id) AS customers
    FROM ({SALES}) JOIN shop_customers USING (customer_id) GROUP BY ALL),
baselines AS (
    SELECT cohort_month, customers AS baseline FROM cells
    WHERE period_number = (SELECT min(period_number) FROM cells))
SELECT cohort_month, period_number, customers, customers / baseline AS retention
FROM cells LEFT JOIN baselines USING (cohort_month)"""

PURCHASE_RETENTION_MATRIX = f"""
SELECT cohort_month,
    {", ".join(f"max(retention) FILTER (place = {k + 1}) AS period_{k}" for k in range(7))}
FROM (
    SELECT *, dense_rank() OVER (ORDER BY period_number) AS place
    FROM ({PURCHASE_COHORT_RETENTION}))
GROUP BY ALL ORDER BY cohort_month LIMIT 12"""

SECOND_PURCHASE_BY_COHORT = f"""
WITH buyers AS (
    SELECT customer_id, list_sort(list(DISTINCT order_date)) AS days {SALES} GROUP BY ALL)
SELECT {_COHORT_MONTH}, count(*) AS signups, count(days) AS buyers, count(days[2]) AS repeat_buyers,
    count(days[2]) / nullif(count(days), 0) AS repeat_rate,
    median(days[2] - days[1]) AS median_days_to_second
FROM shop_customers LEFT JOIN buyers USING (customer_id) GROUP BY ALL"""

RFM_METRICS = (
    f"{_WITH_SEGMENTS} SELECT customer_id, recency, frequency, monetary FROM segments"
)

RFM_SEGMENTS = f"{_WITH_SEGMENTS} FROM segments"

RFM_SEGMENT_SUMMARY = f"""{_WITH_SEGMENTS}
SELECT segment, count(*) AS customers, avg(monetary) AS avg_monetary,
    fsum(monetary) AS total_monetary,
    (row_number() OVER (ORDER BY fsum(monetary) DESC, segment))::INT AS value_rank
FROM segments GROUP BY segment"""

AT_RISK_WINBACK_LIST = f"""{_WITH_SEGMENTS}
SELECT customer_id, recency, frequency, monetary,
    row_number() OVER (ORDER BY monetary DESC, customer_id) AS contact_rank,
    signup_date, acquisition_channel
FROM segments LEFT JOIN shop_customers USING (customer_id) WHERE segment = 'At Risk'"""

RFM_SEGMENT_MIGRATION = f"""{_WITH_SEGMENTS},
earlier AS {_SEGMENTS_TEMPLATE.format(condition="order_date <= DATE '2024-06-30'")}
SELECT coalesce(earlier.segment, 'New') AS from_segment, segments.segment AS to_segment,
    count(*) AS customers
FROM segments LEFT JOIN earlier USING (customer_id) GROUP BY ALL"""

CUSTOMER_REVENUE_PARETO = f"""{_WITH_SEGMENTS}
SELECT customer_id, monetary, row_number() OVER by_value AS revenue_rank,
    row_number() OVER by_value / count(*) OVER () AS customer_share,
    sum(monetary) OVER by_value / nullif(sum(monetary) OVER (), 0) AS revenue_share
FROM segments WINDOW by_value AS (ORDER BY monetary DESC, customer_id)"""

ECOMMERCE_STUDY = f"""{_WITH_SEGMENTS}
SELECT coalesce(fsum(revenue), 0) AS total_revenue, count(DISTINCT order_id) AS total_orders,
    total_revenue / nullif(total_orders, 0) AS aov,
    (SELECT product_category FROM clean GROUP BY product_category
        ORDER BY coalesce(fsum(revenue), 0) DESC, product_category LIMIT 1) AS top_category,
    (SELECT avg((segment = 'Champions')::INT) FROM segments) AS champions_pct,
    (SELECT count(*) FROM segments WHERE segment = 'At Risk') AS at_risk_customers,
    (SELECT coalesce(fsum(monetary), 0) FROM segments WHERE segment = 'At Risk') AS at_risk_value
FROM clean"""
