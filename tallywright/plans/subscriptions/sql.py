"""DuckDB reference queries that the tests compare with the subscription jobs' output.

Balances are computed directly from their definition, per account and month.
"""

from tallywright.operators.sql import CHI_SQUARE_TESTS, WELCH_TESTS

_END = "DATE '2024-12-31'"

_WITH_ACCOUNTS = """
WITH accounts AS (
    SELECT min(customer_id) AS customer_id, * EXCLUDE (customer_id)
    FROM saas_subscriptions GROUP BY ALL)"""

_MONTH_ENDS = f"""
SELECT last_day(unnest(
    generate_series(date_trunc('month', min(signup_date)), {_END}, INTERVAL 1 MONTH))) AS month"""

_ACTIVE = "signup_date <= month AND (churn_date IS NULL OR churn_date > month)"
_EXPOSURE = (
    f"greatest(1, date_diff('month', signup_date, coalesce(churn_date, {_END})))"
)

_ENGAGEMENT_METRICS = ["avg_logins_per_month", "support_tickets_opened", "nps_score"]
_ENGAGEMENT_VALUES = f"""
SELECT variable, is_churned, is_churned AS in_first, value::DOUBLE AS value
FROM accounts UNPIVOT (value FOR variable IN ({", ".join(_ENGAGEMENT_METRICS)}))"""

SUBSCRIPTIONS_CLEAN = f"{_WITH_ACCOUNTS} FROM accounts"

MRR_TREND = f"""{_WITH_ACCOUNTS}
SELECT *, lag(active_customers) OVER (ORDER BY month) AS opening,
    churned / nullif(opening, 0) AS logo_churn_rate
FROM (
    SELECT month, count(*) FILTER ({_ACTIVE}) AS active_customers,
        coalesce(fsum(mrr) FILTER ({_ACTIVE}), 0) AS mrr,
        count(*) FILTER (last_day(churn_date) = month) AS churned
    FROM ({_MONTH_ENDS} FROM accounts), accounts GROUP BY month)"""

MRR_MOVEMENT_BY_PLAN = f"""{_WITH_ACCOUNTS},
kept AS (FROM accounts WHERE plan IS NOT NULL AND (churn_date < signup_date) IS NOT TRUE)
SELECT plan, month, lag(closing_mrr, 1, 0) OVER (PARTITION BY plan ORDER BY month) AS opening_mrr,
    new_mrr, churned_mrr, closing_mrr, churned_mrr / nullif(opening_mrr, 0) AS mrr_churn_rate
FROM (
    SELECT plan, month,
        coalesce(fsum(mrr) FILTER (last_day(signup_date) = month), 0) AS new_mrr,
        coalesce(fsum(mrr) FILTER (last_day(churn_date) = month), 0) AS churned_mrr,
        coalesce(fsum(mrr) FILTER ({_ACTIVE}), 0) AS closing_mrr
    FROM ({_MONTH_ENDS} FROM kept), kept GROUP BY plan, month)"""

SUBSCRIPTION_COHORT_RETENTION = f"""{_WITH_ACCOUNTS}
SELECT date_trunc('month', signup_date)::DATE AS cohort_month,
    date_diff('month', signup_date, month)::INT AS month_offset,
    count(*) AS cohort_size, count(*) FILTER ({_ACTIVE}) AS retained,
    retained / cohort_size AS retained_pct
FROM ({_MONTH_ENDS} FROM accounts), accounts
WHERE month_offset BETWEEN 0 AND 12 GROUP BY cohort_month, month_offset"""

COHORT_REVENUE_RETENTION = f"""{_WITH_ACCOUNTS}
SELECT date_trunc('month', signup_date)::DATE AS cohort_month,
    date_diff('month', signup_date, month)::INT AS month_offset,
    coalesce(fsum(mrr), 0) AS cohort_mrr, coalesce(fsum(mrr) FILTER ({_ACTIVE}), 0) AS retained_mrr,
    retained_mrr / nullif(cohort_mrr, 0) AS retained_share
FROM ({_MONTH_ENDS} FROM accounts), accounts
WHERE month_offset BETWEEN 0 AND 12 GROUP BY cohort_month, month_offset"""

SUBSCRIPTION_RETENTION_MATRIX = f"""
SELECT cohort_month,
    {", ".join(f"max(retained_pct) FILTER (month_offset = {k}) AS offset_{k}" for k in range(7))}
FROM ({SUBSCRIPTION_COHORT_RETENTION}) GROUP BY ALL ORDER BY cohort_month LIMIT 12"""

LTV_BY_PLAN = f"""{_WITH_ACCOUNTS}
SELECT *, (row_number() OVER (ORDER BY estimated_ltv DESC NULLS LAST, plan))::INT AS ltv_rank
FROM (
    SELECT plan, count(*) FILTER (is_churned) AS churned,
        sum({_EXPOSURE})::BIGINT AS customer_months, favg(mrr) AS avg_mrr,
        churned / customer_months AS monthly_churn_rate,
        1 / nullif(monthly_churn_rate, 0) AS avg_lifetime_months,
        avg_mrr / nullif(monthly_churn_rate, 0) AS estimated_ltv
    FROM accounts WHERE plan IS NOT NULL GROUP BY plan)"""

CHURN_RATE_BY_GROUP = f"""{_WITH_ACCOUNTS}
SELECT variable, label, count(*) AS accounts, count(*) FILTER (is_churned) AS churned,
    churned / count(*) AS churn_rate, churned / sum({_EXPOSURE}) AS monthly_churn_rate,
    (SELECT avg(is_churned::INT) FROM accounts) AS overall_rate
FROM (SELECT *, if(nps_score IS NULL, 'No', 'Yes') AS nps_answered FROM accounts)
UNPIVOT (label FOR variable IN (plan, acquisition_channel, nps_answered))
GROUP BY variable, label"""

ACTIVE_SUBSCRIPTIONS_AS_OF = f"""{_WITH_ACCOUNTS}
SELECT customer_id, signup_date, plan, mrr, (month - signup_date)::INT AS tenure_days
FROM accounts, (SELECT DATE '2024-06-30' AS month) WHERE {_ACTIVE}"""

SUBSCRIPTION_MONTH_PANEL = f"""{_WITH_ACCOUNTS}
SELECT customer_id, month, plan, mrr, date_diff('month', signup_date, month)::INT AS month_offset,
    coalesce(last_day(churn_date) = last_day(month + 1), false) AS churns_next_month
FROM ({_MONTH_ENDS} FROM accounts), accounts WHERE {_ACTIVE}"""

SUBSCRIPTIONS_RIGHT_CENSOR = f"""{_WITH_ACCOUNTS}
SELECT customer_id, signup_date, plan, known_churn AS churn_date,
    known_churn IS NOT NULL AS is_churned,
    greatest(1, date_diff('month', signup_date, coalesce(known_churn, cutoff)))::INT
        AS months_observed
FROM (
    SELECT *, DATE '2023-12-31' AS cutoff, if(churn_date <= cutoff, churn_date, NULL) AS known_churn
    FROM accounts)
WHERE signup_date <= cutoff"""

SUBSCRIPTION_SURVIVAL_CURVE = f"""{_WITH_ACCOUNTS},
lives AS (
    SELECT plan, coalesce(churn_date <= {_END}, false) AS lost,
        greatest(1, date_diff('month', signup_date, if(lost, churn_date, {_END}))) AS duration
    FROM accounts WHERE plan IS NOT NULL AND signup_date <= {_END})
SELECT *, product(1 - hazard) OVER (PARTITION BY plan ORDER BY tenure_month) AS survival
FROM (
    SELECT plan, tenure_month, count(*) AS at_risk,
        count(*) FILTER (lost AND duration = tenure_month) AS churned, churned / at_risk AS hazard
    FROM (SELECT *, unnest(generate_series(1, duration))::INT AS tenure_month FROM lives)
    GROUP BY plan, tenure_month)"""

_LABELS = """
SELECT variable, label, is_churned AS outcome
FROM accounts UNPIVOT (label FOR variable IN (plan, acquisition_channel))"""

CHURN_CHI_SQUARE = f"""{_WITH_ACCOUNTS}
FROM ({CHI_SQUARE_TESTS.format(rows=_LABELS, variables=["plan", "acquisition_channel"])})"""

CHURN_WELCH_TESTS = f"""{_WITH_ACCOUNTS}
SELECT variable, n1 AS n_churned, n2 AS n_active, mean1 AS mean_churned, mean2 AS mean_active,
    t_stat, dof, p_value, significant
FROM ({WELCH_TESTS.format(rows=_ENGAGEMENT_VALUES, variables=_ENGAGEMENT_METRICS)})"""

ENGAGEMENT_BOX_SUMMARY = f"""{_WITH_ACCOUNTS},
engagement AS ({_ENGAGEMENT_VALUES}),
boxes AS (
    SELECT variable, is_churned, quantile_cont(value, 0.25) AS q1, median(value) AS median,
        quantile_cont(value, 0.75) AS q3,
        round(q1 - 1.5 * (q3 - q1), 6) AS low, round(q3 + 1.5 * (q3 - q1), 6) AS high
    FROM engagement GROUP BY variable, is_churned)
SELECT variable, is_churned, count(*) AS value_count, q1, median, q3,
    least(q1, min(value) FILTER (value BETWEEN low AND high)) AS whisker_low,
    greatest(q3, max(value) FILTER (value BETWEEN low AND high)) AS whisker_high,
    count(*) FILTER (value NOT BETWEEN low AND high) AS outliers
FROM engagement JOIN boxes USING (variable, is_churned)
GROUP BY variable, is_churned, q1, median, q3"""

CHURN_OUTREACH_SCORECARD = f"""{_WITH_ACCOUNTS}
SELECT customer_id, mrr,
    least(0.2, greatest(0.005, 0.028
        + if(avg_logins_per_month < 3, 0.035, 0)
        + if(nps_score < 0, 0.03, 0)
        + if(support_tickets_opened >= 3, 0.02, 0)
        + if(plan = 'Enterprise', -0.018, 0)
        + if(acquisition_channel = 'Sales-led', -0.012, 0)))::DOUBLE AS monthly_risk,
    mrr * monthly_risk AS mrr_at_risk
FROM accounts WHERE churn_date IS NULL"""

SAAS_CHURN_STUDY = f"""{_WITH_ACCOUNTS}
SELECT (SELECT count(*) FROM saas_subscriptions) AS raw_rows, count(*) AS accounts,
    count(*) - count(nps_score) AS missing_nps,
    coalesce(fsum(mrr) FILTER ({_ACTIVE}), 0) AS current_mrr,
    (SELECT avg(logo_churn_rate) FROM ({MRR_TREND})) AS avg_logo_churn,
    avg(is_churned::INT) AS overall_churn_rate
FROM accounts, (SELECT {_END} AS month)"""

MRR_FORECAST_BACKTEST = f"""{_WITH_ACCOUNTS},
cutoffs AS ({_MONTH_ENDS}, plan FROM accounts WHERE plan IS NOT NULL GROUP BY plan),
known AS (
    SELECT *, coalesce(churn_date <= month, false) AS lost,
        last_day(month + to_months(ahead::INTEGER)) AS target
    FROM cutoffs JOIN accounts USING (plan), range(1, 13) AS horizon (ahead)
    WHERE signup_date <= month)
SELECT plan, month AS cutoff, ahead::INTEGER AS months_ahead,
    count(*) FILTER (lost)
        / sum(greatest(1, date_diff('month', signup_date, if(lost, churn_date, month))))
        AS monthly_churn_rate,
    coalesce(sum(mrr) FILTER (NOT lost), 0) * (1 - monthly_churn_rate) ^ ahead AS forecast_mrr,
    if(target > {_END}, NULL,
        coalesce(sum(mrr) FILTER (churn_date IS NULL OR churn_date > target), 0)) AS actual_mrr,
    forecast_mrr / nullif(actual_mrr, 0) AS forecast_ratio
FROM known GROUP BY plan, month, ahead, target"""
