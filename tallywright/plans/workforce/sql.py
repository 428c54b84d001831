"""DuckDB reference queries that define the expected output of the workforce jobs in tests."""

from tallywright.operators.sql import CHI_SQUARE_TESTS, CROSSTAB, WELCH_TESTS

_WITH_STAFF = """
WITH merged AS (
    SELECT min(employee_id) AS employee_id, * EXCLUDE (employee_id) FROM hr_employees GROUP BY ALL),
staff AS (
    SELECT * REPLACE (
        coalesce(job_satisfaction, median(job_satisfaction) OVER ()) AS job_satisfaction,
        coalesce(distance_from_home_km, median(distance_from_home_km) OVER ())
            AS distance_from_home_km)
    FROM merged)"""

_LABELS = """
SELECT variable, label, outcome
FROM (SELECT attrition AS outcome, overtime, department, job_level::VARCHAR AS job_level FROM staff)
UNPIVOT (label FOR variable IN (overtime, department, job_level))"""

_NUMERIC_FACTORS = [
    "job_satisfaction",
    "work_life_balance",
    "monthly_income",
    "years_since_last_promotion",
    "distance_from_home_km",
    "years_at_company",
]
_CORRELATION_COLUMNS = [
    *_NUMERIC_FACTORS,
    "age",
    "environment_satisfaction",
    "training_times_last_year",
]
_VALUES = f"""
SELECT employee_id, attrition, variable, value::DOUBLE AS value
FROM staff UNPIVOT (value FOR variable IN ({", ".join(_CORRELATION_COLUMNS)}))"""

EMPLOYEES_CLEAN = f"{_WITH_STAFF} FROM staff"

ATTRITION_RATE_BY_GROUP = f"""{_WITH_STAFF}
SELECT variable, label, count(*) AS employees, count(*) FILTER (attrition = 'Yes') AS leavers,
    leavers / employees AS attrition_rate,
    (SELECT count(*) FILTER (attrition = 'Yes') / count(*) FROM staff) AS overall_rate
FROM (
    SELECT attrition, overtime, department, printf('%.1f', job_satisfaction) AS job_satisfaction
    FROM staff)
UNPIVOT (label FOR variable IN (overtime, job_satisfaction, department))
GROUP BY variable, label"""

ATTRITION_CROSSTAB = f"""{_WITH_STAFF}
SELECT variable, label, outcome AS attrition, observed, expected
FROM ({CROSSTAB.format(rows=_LABELS)})"""

ATTRITION_CHI_SQUARE = f"""{_WITH_STAFF}
FROM ({CHI_SQUARE_TESTS.format(rows=_LABELS, variables=["overtime", "department", "job_level"])})"""

_LEAVERS_AND_STAYERS = f"""
SELECT *, attrition = 'Yes' AS in_first FROM ({_VALUES}) WHERE attrition IN ('Yes', 'No')"""

ATTRITION_WELCH_TESTS = f"""{_WITH_STAFF}
SELECT variable, mean1 AS mean_attrition_yes, mean2 AS mean_attrition_no,
    t_stat, dof, p_value, significant
FROM ({WELCH_TESTS.format(rows=_LEAVERS_AND_STAYERS, variables=_NUMERIC_FACTORS)})"""

HR_CORRELATION_MATRIX = f"""{_WITH_STAFF},
pairs AS (
    SELECT x.variable AS var_x, y.variable AS var_y, x.value AS x_value, y.value AS y_value
    FROM ({_VALUES}) AS x JOIN ({_VALUES}) AS y USING (employee_id)),
cells AS (FROM (SELECT unnest({_CORRELATION_COLUMNS}) AS var_x), (SELECT unnest({_CORRELATION_COLUMNS}) AS var_y))
SELECT var_x, var_y, count(x_value) AS pair_count,
    if(count(DISTINCT x_value) > 1 AND count(DISTINCT y_value) > 1, corr(x_value, y_value), NULL)
        AS corr
FROM cells LEFT JOIN pairs USING (var_x, var_y) GROUP BY ALL"""

HR_STANDARDIZED_FEATURES = f"""{_WITH_STAFF},
features AS (
    SELECT employee_id, if(attrition = 'Yes', 1, 0) AS attrition_flag,
        job_satisfaction, work_life_balance, environment_satisfaction,
        if(overtime = 'Yes', 1, 0) AS overtime_flag, years_since_last_promotion,
        distance_from_home_km, monthly_income, years_at_company, job_level, training_times_last_year
    FROM staff)
SELECT employee_id, attrition_flag, coalesce(
    (COLUMNS(* EXCLUDE (employee_id, attrition_flag))
        - avg(COLUMNS(* EXCLUDE (employee_id, attrition_flag))) OVER ())
    / nullif(stddev_pop(COLUMNS(* EXCLUDE (employee_id, attrition_flag))) OVER (), 0), 0)
FROM features"""

ATTRITION_RULE_SCORECARD = f"""{_WITH_STAFF}
SELECT *, (risk_points - min(risk_points) OVER ())
    / nullif(max(risk_points) OVER () - min(risk_points) OVER (), 0) AS risk_scaled
FROM (
    SELECT employee_id, (
        if(job_satisfaction <= 2, 1.3, 0)
        + if(work_life_balance <= 2, 1.0, 0)
        + if(overtime = 'Yes', 1.1, 0)
        + if(years_since_last_promotion >= 5, 0.9, 0)
        + if(distance_from_home_km >= 20, 0.6, 0)
        + if(monthly_income < 0.7 * median(monthly_income) OVER (), 0.8, 0)
        + if(years_at_company <= 1, 0.7, 0)
        + if(job_level >= 4, -0.5, 0))::DOUBLE AS risk_points
    FROM staff)"""

PAY_VERSUS_LEVEL = f"""{_WITH_STAFF},
base (job_level, base_income) AS (VALUES (1, 2800), (2, 4200), (3, 6000), (4, 8500), (5, 12000)),
peers AS (
    SELECT department, job_level, median(monthly_income) AS peer_median FROM staff GROUP BY ALL)
SELECT employee_id, department, job_level, monthly_income, base_income::DOUBLE AS base_income,
    peer_median, monthly_income / base_income AS base_ratio,
    monthly_income / nullif(peer_median, 0) AS peer_ratio
FROM staff LEFT JOIN base USING (job_level) LEFT JOIN peers USING (department, job_level)"""

PROMOTION_GAP_MATCHING = f"""{_WITH_STAFF}
SELECT own.employee_id, department, coalesce(own.attrition = 'Yes', false) AS has_left,
    peer.employee_id AS peer_id, own.monthly_income - peer.monthly_income AS income_gap,
    if(peer_id IS NULL, NULL, coalesce(peer.attrition = 'Yes', false)) AS peer_has_left
FROM (FROM staff WHERE years_since_last_promotion >= 4) AS own
LEFT JOIN (FROM staff WHERE years_since_last_promotion < 4) AS peer
    USING (department, job_level, overtime, years_at_company)
QUALIFY row_number() OVER (PARTITION BY own.employee_id ORDER BY abs(income_gap), peer_id) = 1"""
