"""DuckDB SQL templates for statistical tests, used by the ``sql`` module of each analysis.

DuckDB has no distribution functions, so tail probabilities are integrated numerically with the
midpoint rule. This also makes them independent of the library used by the Spark implementation.
"""

_SERIES_TERMS = 20000

# Adds the p-value `tail` to rows with `chi2` and `dof` by integrating the density of sqrt(chi2).
WITH_CHI_SQUARE_TAIL = f"""
SELECT *, CASE WHEN dof = 0 OR chi2 = 0 THEN 1 ELSE greatest(0, 1 - (
    SELECT fsum(exp((dof - 1) * ln(u) - u * u / 2 - (dof / 2 - 1) * ln(2) - lgamma(dof / 2)))
    FROM (SELECT (i + 0.5) * sqrt(chi2) / {_SERIES_TERMS} AS u FROM range({_SERIES_TERMS}) AS steps (i))
    WHERE u > 0 AND dof > 0
) * sqrt(chi2) / {_SERIES_TERMS}) + 0 * chi2 END AS tail
FROM ({{rows}})"""

# Full `label` by `outcome` contingency table per `variable`, with observed and expected counts.
CROSSTAB = """
WITH pairs AS (FROM ({rows}) WHERE label IS NOT NULL AND outcome IS NOT NULL),
grid AS (
    SELECT variable, label, outcome, coalesce(n, 0) AS observed
    FROM (SELECT DISTINCT variable, label FROM pairs)
    JOIN (SELECT DISTINCT variable, outcome FROM pairs) USING (variable)
    LEFT JOIN (SELECT *, count(*) AS n FROM pairs GROUP BY ALL) USING (variable, label, outcome))
SELECT *, sum(observed) OVER (PARTITION BY variable, label)
    * sum(observed) OVER (PARTITION BY variable, outcome)
    / sum(observed) OVER (PARTITION BY variable) AS expected
FROM grid"""

_CHI_SQUARE_STATISTICS = f"""
SELECT variable,
    coalesce(sum(greatest(0, abs(observed - expected) - if(dof = 1, 0.5, 0)) ^ 2 / expected), 0)
        AS chi2,
    coalesce(max(dof), 0) AS dof
FROM (SELECT unnest({{variables}}) AS variable) LEFT JOIN (
    SELECT *,
        (count(DISTINCT label) OVER whole - 1) * (count(DISTINCT outcome) OVER whole - 1) AS dof
    FROM ({CROSSTAB}) WINDOW whole AS (PARTITION BY variable)) USING (variable)
GROUP BY variable"""

CHI_SQUARE_TESTS = f"""
SELECT variable, chi2, dof, round(tail, 5) AS p_value, tail < 0.05 AS significant
FROM ({WITH_CHI_SQUARE_TAIL.format(rows=_CHI_SQUARE_STATISTICS)})"""

# Expects rows with `variable`, `value` and `in_first` (true for the first group). Substituting
# t = sqrt(dof) * tan(a) turns Student's t density into a power of cos(a) on a finite range.
WELCH_TESTS = f"""
WITH moments AS (
    SELECT variable,
        count(value) FILTER (in_first) AS n1, count(value) FILTER (NOT in_first) AS n2,
        avg(value) FILTER (in_first) AS mean1, avg(value) FILTER (NOT in_first) AS mean2,
        var_samp(value) FILTER (in_first) / n1 AS v1,
        var_samp(value) FILTER (NOT in_first) / n2 AS v2
    FROM (SELECT unnest({{variables}}) AS variable) LEFT JOIN ({{rows}}) USING (variable)
    GROUP BY variable),
tested AS (
    SELECT *, (mean1 - mean2) / sqrt(nullif(v1 + v2, 0)) AS t_stat,
        nullif(v1 + v2, 0) ^ 2 / (v1 ^ 2 / (n1 - 1) + v2 ^ 2 / (n2 - 1)) AS dof,
        atan(abs(t_stat) / sqrt(dof)) / {_SERIES_TERMS} AS step
    FROM moments),
tails AS (
    SELECT *, 1 - 2 * exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(pi()) * step * (
        SELECT fsum(cos((i + 0.5) * step) ^ (dof - 1)) FROM range({_SERIES_TERMS}) AS steps (i)) AS tail
    FROM tested)
SELECT variable, n1, n2, mean1, mean2, t_stat, dof,
    abs(round(tail, 5)) AS p_value, coalesce(tail < 0.05, false) AS significant
FROM tails"""
