"""DuckDB reference queries that the tests use to validate the marketing job outputs."""

from tallywright.operators.sql import WITH_CHI_SQUARE_TAIL

_WITH_CHANNELS = """
WITH days AS (
    SELECT * REPLACE (
        coalesce(spend, if(channel IS NULL, NULL, median(spend) OVER (PARTITION BY channel)))
        AS spend)
    FROM (SELECT DISTINCT * FROM channel_performance)),
channels AS (
    SELECT channel, coalesce(fsum(spend), 0) AS total_spend,
        coalesce(sum(conversions), 0)::BIGINT AS total_conversions,
        coalesce(fsum(revenue), 0) AS total_revenue,
        coalesce(sum(clicks), 0) / nullif(sum(impressions), 0) AS ctr,
        total_conversions / nullif(sum(clicks), 0) AS cvr,
        total_spend / nullif(total_conversions, 0) AS cac,
        total_revenue / nullif(total_spend, 0) AS roas
    FROM days WHERE channel IS NOT NULL GROUP BY channel)"""

CHANNEL_FUNNEL_RATIOS = f"""{_WITH_CHANNELS}
SELECT *, clicks / nullif(impressions, 0) AS ctr, conversions / nullif(clicks, 0) AS cvr,
    spend / nullif(conversions, 0) AS cac, revenue / nullif(spend, 0) AS roas
FROM days"""

CHANNEL_ROI = f"""{_WITH_CHANNELS}
SELECT *, roas >= 1 AS breaks_even,
    (row_number() OVER (ORDER BY roas DESC NULLS LAST, channel))::INT AS roas_rank,
    (row_number() OVER (ORDER BY cac NULLS LAST, channel))::INT AS cac_rank
FROM channels"""

TOP_CHANNEL_TREND = f"""{_WITH_CHANNELS}
SELECT report_date, channel, coalesce(fsum(revenue), 0) AS revenue
FROM days
WHERE channel IN (SELECT channel FROM channels ORDER BY roas DESC NULLS LAST, channel LIMIT 3)
GROUP BY ALL"""

TOP_CAMPAIGNS_PER_CHANNEL = f"""{_WITH_CHANNELS},
campaigns AS (
    SELECT channel, campaign_id,
        fsum(spend) AS total_spend, coalesce(fsum(revenue), 0) AS total_revenue,
        total_revenue / total_spend AS roas
    FROM days GROUP BY channel, campaign_id HAVING total_spend > 0)
SELECT campaigns.*, channels.roas AS channel_roas,
    (row_number() OVER (PARTITION BY channel ORDER BY campaigns.roas DESC, campaign_id))::INT
        AS campaign_rank
FROM campaigns JOIN channels USING (channel) QUALIFY campaign_rank <= 10"""

_CONVERSION = """count(*) AS users, sum(converted)::BIGINT AS conversions,
    avg(converted) AS conversion_rate"""

_ARM_COUNTS = """
    count(*) FILTER (arm = 'control') AS n1,
    count(*) FILTER (arm = 'control' AND converted = 1) AS x1,
    x1 / nullif(n1, 0) AS p1,
    count(*) FILTER (arm = 'treatment') AS n2,
    count(*) FILTER (arm = 'treatment' AND converted = 1) AS x2,
    x2 / nullif(n2, 0) AS p2"""

_DEVICES = f"""
SELECT device, {_ARM_COUNTS} FROM ab_test
WHERE device IS NOT NULL AND arm IN ('control', 'treatment') GROUP BY device"""

AB_ARM_SUMMARY = f"""
SELECT arm, {_CONVERSION}, 1.96 * sqrt(conversion_rate * (1 - conversion_rate) / users) AS margin
FROM ab_test GROUP BY arm"""

AB_CONVERSION_BY_DEVICE = f"""
WITH rates AS (SELECT device, arm, {_CONVERSION} FROM ab_test WHERE device IS NOT NULL GROUP BY ALL)
SELECT rates.*, rates.conversion_rate - control.conversion_rate AS lift_over_control
FROM rates LEFT JOIN (FROM rates WHERE arm = 'control') AS control USING (device)"""

# The square of a standard normal variable is chi-square with one degree of freedom.
_Z_STATISTIC = f"""
SELECT *, p2 - p1 AS abs_lift, abs_lift / nullif(p1, 0) AS relative_lift,
    1.96 * sqrt(p1 * (1 - p1) / n1 + p2 * (1 - p2) / n2) AS margin,
    (x1 + x2) / nullif(n1 + n2, 0) AS p,
    abs_lift / nullif(sqrt(p * (1 - p) * (1 / nullif(n1, 0) + 1 / nullif(n2, 0))), 0) AS z_stat,
    z_stat ^ 2 AS chi2, 1 AS dof
FROM (SELECT {_ARM_COUNTS} FROM ab_test)"""

AB_Z_TEST = f"""
SELECT n1, x1, p1, n2, x2, p2, abs_lift, relative_lift,
    abs_lift - margin AS ci_low, abs_lift + margin AS ci_high, z_stat,
    round(tail, 4) AS p_value, coalesce(tail < 0.05, false) AS significant
FROM ({WITH_CHI_SQUARE_TAIL.format(rows=_Z_STATISTIC)})"""

_COCHRANS_Q = f"""
WITH lifts AS (
    SELECT p2 - p1 AS lift, p1 * (1 - p1) / n1 + p2 * (1 - p2) / n2 AS v
    FROM ({_DEVICES}) WHERE v > 0)
SELECT count(*) AS devices, max(pooled) AS pooled_lift,
    if(devices > 1, sum((lift - pooled) ^ 2 / v), NULL) AS chi2,
    if(devices > 1, devices - 1, NULL) AS dof
FROM (SELECT *, sum(lift / v) OVER () / sum(1 / v) OVER () AS pooled FROM lifts)"""

AB_DEVICE_INTERACTION = f"""
SELECT devices, pooled_lift, chi2 AS q_stat, dof,
    round(tail, 5) AS p_value, coalesce(tail < 0.05, false) AS significant
FROM ({WITH_CHI_SQUARE_TAIL.format(rows=_COCHRANS_Q)})"""

_IMBALANCE = f"""
SELECT *, (n2 - n1) / sqrt(n1 + n2) AS z_stat, z_stat ^ 2 AS chi2, 1 AS dof FROM ({_DEVICES})"""

AB_TRAFFIC_BALANCE = f"""
SELECT device, n1, n2, n2 / (n1 + n2) AS treatment_share, z_stat,
    round(tail, 5) AS p_value, tail < 0.001 AS significant
FROM ({WITH_CHI_SQUARE_TAIL.format(rows=_IMBALANCE)})"""

AB_POWER_CHECK = f"""
SELECT device, lift_pct, p1 AS control_rate,
    ceil((1.96 + 0.8416) ^ 2 * (p1 * (1 - p1) + aim * (1 - aim)) / (aim - p1) ^ 2)::BIGINT
        AS needed_per_arm,
    least(n1, n2) AS smaller_arm, coalesce(smaller_arm >= needed_per_arm, false) AS enough
FROM (
    SELECT *, p1 * (1 + lift_pct / 100) AS lifted, if(p1 > 0 AND lifted <= 1, lifted, NULL) AS aim
    FROM ({_DEVICES}), (VALUES (2), (5), (10)) AS lifts (lift_pct))"""

MARKETING_STUDY = f"""
SELECT 'channel' AS section, channel AS name, metric, value::DOUBLE AS value
FROM ({CHANNEL_ROI}) UNPIVOT INCLUDE NULLS (
    value FOR metric IN (total_spend, total_conversions, total_revenue, cac, roas))
UNION ALL
SELECT 'arm', arm, metric, value
FROM ({AB_ARM_SUMMARY}) UNPIVOT (value FOR metric IN (users, conversions, conversion_rate))
UNION ALL
SELECT 'test', 'checkout', metric, value
FROM ({AB_Z_TEST}) UNPIVOT INCLUDE NULLS (
    value FOR metric IN (abs_lift, relative_lift, ci_low, ci_high, z_stat, p_value))"""

MULTI_TOUCH_ATTRIBUTION = """
WITH usable AS (
    SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
purchases AS MATERIALIZED (
    SELECT row_number() OVER () AS purchase, user_id, ts, coalesce(value, 0) AS amount, (
        SELECT max(earlier.ts) FROM usable AS earlier
        WHERE earlier.user_id = own.user_id AND earlier.event_type = 'purchase'
            AND earlier.ts < own.ts) AS since
    FROM usable AS own WHERE event_type = 'purchase'),
paths AS (
    SELECT amount, coalesce(event_type, '(direct)') AS channel,
        row_number() OVER (PARTITION BY purchase ORDER BY touch.ts, event_id, event_type) AS place,
        count(*) OVER (PARTITION BY purchase) AS touches
    FROM purchases LEFT JOIN (FROM usable WHERE event_type NOT IN ('purchase', 'error')) AS touch
        ON touch.user_id = purchases.user_id AND touch.ts < purchases.ts
            AND coalesce(touch.ts >= since, true)),
shares AS (
    SELECT *, unnest(['last_touch', 'first_touch', 'linear']) AS model,
        unnest([(place = touches)::DOUBLE, (place = 1)::DOUBLE, 1 / touches]) AS share
    FROM paths)
SELECT model, channel, sum(share) AS conversions, sum(share * amount) AS revenue
FROM shares WHERE share > 0 GROUP BY ALL"""
