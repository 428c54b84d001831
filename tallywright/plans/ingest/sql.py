"""DuckDB reference queries that the tests use to verify the ingestion jobs."""

_WITH_FIELDS = r"""
WITH split AS (
    SELECT *, [
        if(f LIKE '"%', replace(regexp_replace(f, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), f)
        FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)] AS fields
    FROM export_lines),
headers AS (SELECT file_name, fields AS names FROM split WHERE line_no = 1),
data AS (
    SELECT *, [nullif(field, '') FOR field IN fields] AS f
    FROM split WHERE line_no <> 1 AND line <> '')"""

_IS_VALID_NUMBER = r"coalesce(regexp_full_match(f[{0}], '[+-]?\d+(\.\d+)?'), true)"
_AS_BIGINT = r"TRY_CAST(regexp_extract(f[{0}], '^([+-]?\d+)(\.0+)?$', 1) AS BIGINT)"
_IS_VALID_BIGINT = f"(f[{{0}}] IS NULL OR {_AS_BIGINT} IS NOT NULL)"
_IS_VALID_DATE = "(length(f[{0}]) = 10 AND TRY_CAST(f[{0}] AS DATE)::VARCHAR = f[{0}])"

ORDERS_CSV_INGEST = f"""{_WITH_FIELDS}
SELECT line_id, f[1] AS order_id, f[2] AS customer_id, TRY_CAST(f[3] AS DATE) AS order_date,
    f[4] AS product_category, TRY_CAST(f[5] AS DOUBLE) AS unit_price,
    {_AS_BIGINT.format(6)} AS quantity, TRY_CAST(f[7] AS DOUBLE) AS discount_pct
FROM data
WHERE feed = 'orders' AND len(f) = 7 AND f[1] IS NOT NULL AND {_IS_VALID_DATE.format(3)}
    AND {_IS_VALID_NUMBER.format(5)} AND {_IS_VALID_BIGINT.format(6)} AND {_IS_VALID_NUMBER.format(7)}"""

SUBSCRIPTIONS_CSV_INGEST = f"""{_WITH_FIELDS}
SELECT line_id, f[1] AS customer_id, TRY_CAST(f[2] AS DATE) AS signup_date, f[3] AS plan,
    f[4] AS acquisition_channel, TRY_CAST(f[5] AS DOUBLE) AS mrr,
    TRY_CAST(f[6] AS DOUBLE) AS avg_logins_per_month,
    {_AS_BIGINT.format(7)} AS support_tickets_opened, TRY_CAST(f[8] AS DOUBLE) AS nps_score,
    TRY_CAST(f[9] AS DATE) AS churn_date, f[10] = 'True' AS is_churned
FROM data
WHERE feed = 'subscriptions' AND len(f) = 10 AND f[1] IS NOT NULL AND {_IS_VALID_DATE.format(2)}
    AND {_IS_VALID_NUMBER.format(5)} AND {_IS_VALID_NUMBER.format(6)} AND {_IS_VALID_BIGINT.format(7)} AND {_IS_VALID_NUMBER.format(8)}
    AND (f[9] IS NULL OR {_IS_VALID_DATE.format(9)}) AND f[10] IN ('True', 'False')"""

CSV_TYPE_INFERENCE = rf"""{_WITH_FIELDS}
SELECT feed, column_name,
    CASE
        WHEN bool_and(regexp_full_match(field, '[+-]?\d+')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(field, '([+-]?\d+(\.\d+)?)?')) THEN 'double'
        WHEN bool_and(field IN ('True', 'False')) THEN 'boolean'
        ELSE 'string' END AS inferred_type,
    count(*) AS field_count, count(*) FILTER (field = '') AS missing_count
FROM (
    SELECT feed, unnest(names) AS column_name, unnest(fields) AS field
    FROM data JOIN headers USING (file_name) WHERE len(fields) = len(names))
GROUP BY feed, column_name"""

EXPORT_FILE_AUDIT = f"""{_WITH_FIELDS},
sightings AS (
    SELECT line_id, row_number() OVER (PARTITION BY feed, line ORDER BY line_id) AS sighting
    FROM data)
SELECT file_name, count(sighting) AS data_lines,
    count(*) FILTER (line_no <> 1 AND line = '') AS empty_lines,
    count(sighting) FILTER (len(fields) <> len(names)) AS ragged_lines,
    count(*) FILTER (sighting > 1) AS resent_lines
FROM split LEFT JOIN headers USING (file_name) LEFT JOIN sightings USING (line_id)
GROUP BY file_name"""

ORDERS_INCREMENTAL_LOAD = f"""
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS row_count,
    count(*) FILTER (added) AS added_rows, count(DISTINCT order_id) AS order_count,
    coalesce(sum(quantity), 0)::BIGINT AS units
FROM (
    SELECT DISTINCT *, false AS added FROM shop_orders
    UNION ALL
    SELECT *, true
    FROM (SELECT * EXCLUDE (line_id) FROM ({ORDERS_CSV_INGEST}) EXCEPT FROM shop_orders))
GROUP BY order_month"""

SUBSCRIPTIONS_UPSERT = """
SELECT DISTINCT * FROM saas_subscriptions ANTI JOIN subscription_updates USING (customer_id)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at, change_type)
FROM (
    FROM subscription_updates
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1)
WHERE change_type <> 'delete'"""

SUBSCRIPTION_HISTORY = """
WITH changes AS (
    SELECT DISTINCT customer_id, NULL::TIMESTAMP AS since,
        struct_pack(plan, mrr, churn_date) AS state
    FROM saas_subscriptions
    UNION ALL
    SELECT customer_id, make_timestamp(epoch_us(changed_at)),
        if(change_type = 'delete', NULL, struct_pack(plan, mrr, churn_date))
    FROM subscription_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1),
turns AS (
    FROM changes QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY customer_id ORDER BY since NULLS FIRST))
SELECT customer_id, (count(state) OVER in_time)::INTEGER AS version, since AS valid_from,
    lead(since) OVER in_time AS valid_to, state.plan, state.mrr, state.churn_date
FROM turns WINDOW in_time AS (PARTITION BY customer_id ORDER BY since NULLS FIRST)
QUALIFY state IS NOT NULL"""
