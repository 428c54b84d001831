"""Tests that approximate results are within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from tallywright.operators import scoring
from tallywright.plans.marketing import experiment
from tallywright.plans.marketing.jobs import ab_bootstrap_lift
from tallywright.plans.shop import jobs, rfm, sql
from tallywright.sources.schemas import EXPERIMENT
from tallywright.sources.tables import read_table
from tests.support import LARGE_INPUT_CONF, assert_same_rows, run_sql, settings

QUARTILES = (0.25, 0.5, 0.75)
METRICS_SCHEMA = "customer_id string, recency int, frequency long, monetary double"


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_quantile_bounds(values, p, rank_error):
    sorted_values, n = sorted(values), len(values)
    ranks = (math.floor((p - rank_error) * n), math.ceil((p + rank_error) * n) + 1)
    return [sorted_values[min(max(rank, 1), n) - 1] for rank in ranks]


def assert_boundaries_near_quartiles(values, buckets):
    for quartile, p in enumerate(QUARTILES, start=1):
        low, high = get_quantile_bounds(values, p, 0.005)
        above = [value for value, bucket in zip(values, buckets) if bucket >= quartile]
        at_or_below = [
            value for value, bucket in zip(values, buckets) if bucket < quartile
        ]
        assert max(at_or_below) <= high
        assert not above or min(above) > max(low, max(at_or_below))


def test_approx_price_fences_within_error_bounds(spark, data_dir):
    sales_pdf = run_sql(
        data_dir, f"SELECT DISTINCT * {sql.SALES} AND unit_price IS NOT NULL"
    ).df()
    prices_by_category = dict(iter(sales_pdf.groupby("product_category").unit_price))
    fences = jobs.approx_price_fences(spark, data_dir).collect()
    assert sorted(row.product_category for row in fences) == sorted(prices_by_category)
    for row in fences:
        prices = prices_by_category[row.product_category]
        for p, estimate in zip(QUARTILES, (row.q1, row.median, row.q3)):
            low, high = get_quantile_bounds(prices, p, 0.001)
            assert low <= estimate <= high
        assert row.upper_fence == row.q3 + 3 * (row.q3 - row.q1)
        assert (row.price_count, row.outliers) == (
            len(prices),
            (prices > row.upper_fence).sum(),
        )


def test_approx_rfm_scores_within_error_bounds(spark, data_dir):
    scores_df = jobs.approx_rfm_scores(spark, data_dir)
    metrics_df = scores_df.select("customer_id", *rfm.RFM_COLUMNS)
    assert_same_rows(metrics_df, run_sql(data_dir, sql.RFM_METRICS).fetchall())
    scores_pdf = scores_df.toPandas()
    assert_boundaries_near_quartiles(scores_pdf.recency, 4 - scores_pdf.r_score)
    assert_boundaries_near_quartiles(scores_pdf.monetary, scores_pdf.m_score - 1)
    assert_boundaries_near_quartiles(
        list(zip(scores_pdf.frequency, scores_pdf.customer_id)), scores_pdf.f_score - 1
    )


def test_approx_cut_points_split_ties_evenly(spark):
    n_rows = 1_200_000
    df = spark.range(n_rows).selectExpr(
        "IF(id % 5 = 0, 2L, 1L) AS frequency", "string(id) AS key"
    )
    cut_points = scoring.approx_cut_points(df, df.columns, QUARTILES, n_rows)
    positions_df = df.selectExpr("struct(*) AS position")
    bucket_sizes = (
        positions_df.groupBy(
            scoring.count_cut_points_below(positions_df.position, cut_points)
        )
        .count()
        .collect()
    )
    cumulative_fractions = (
        np.cumsum([size for _, size in sorted(bucket_sizes)]) / n_rows
    )
    assert cumulative_fractions == pytest.approx(
        [*QUARTILES, 1], abs=scoring.QUANTILE_ERROR
    )


def test_approx_cohort_buyers_within_error_bounds(spark, data_dir):
    exact_rows = run_sql(
        data_dir,
        f"""WITH sales AS (
            SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort,
                date_diff('month', signup_date, order_date) AS period
            FROM ({sql.SALES}) JOIN shop_customers USING (customer_id))
        SELECT DISTINCT cohort, period, count(*) OVER cell, count(DISTINCT customer_id) OVER cell,
            count(DISTINCT customer_id) OVER (PARTITION BY cohort ORDER BY period)
        FROM sales WINDOW cell AS (PARTITION BY cohort, period)""",
    ).fetchall()
    approx_rows = sorted(jobs.approx_cohort_buyers(spark, data_dir).collect())
    for row, expected_row in zip(approx_rows, sorted(exact_rows), strict=True):
        assert row[:3] == expected_row[:3]
        assert row[3:] == pytest.approx(expected_row[3:], rel=0.03, abs=1)


def assert_converged_and_tighter_than_spending_bands(clusters_df):
    clusters_pdf = clusters_df.toPandas()
    log_metrics = np.log1p(clusters_pdf[list(rfm.RFM_COLUMNS)].clip(lower=0))
    log_metrics = log_metrics.loc[:, log_metrics.nunique() > 1]
    points = (log_metrics - log_metrics.mean()) / log_metrics.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(clusters_pdf.cluster).mean()
    nearest_cluster = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (nearest_cluster == clusters_pdf.cluster).mean() > 0.99
    spending_bands = pd.qcut(
        clusters_pdf.monetary.rank(method="first"), 5, labels=False
    )
    assert (
        compute_inertia(clusters_pdf.cluster) < compute_inertia(spending_bands)
        or (clusters_pdf.cluster == spending_bands).all()
    )


def test_clusters_converge_and_are_tighter_than_spending_bands(spark, medium_dir):
    assert_converged_and_tighter_than_spending_bands(
        jobs.rfm_learned_clusters(spark, medium_dir)
    )


def test_clusters_are_no_worse_than_optimal_spending_bands(frame):
    log_spends = np.repeat([1, 2, 3, 8, 12], 40) + np.linspace(0, 0.2, 200)
    rows = [(f"c{n}", 3, 1, spend) for n, spend in enumerate(np.expm1(log_spends))]
    assert_converged_and_tighter_than_spending_bands(
        rfm.cluster_customers(frame(METRICS_SCHEMA, rows))
    )


@pytest.mark.parametrize("sizes", [[20] * 5, [96, 1, 1, 1, 1], [50, 50], [1]])
def test_assigns_one_cluster_per_point_with_at_most_k_distinct_points(frame, sizes):
    distinct_points = [
        (1, 1, -5.0),
        (900, 1, 0.0),
        (1, 1, 9e5),
        (900, 1, 9e5),
        (30, 1, 900.0),
    ]
    rows = [
        (f"c{point}{n}", *point)
        for point, size in zip(distinct_points, sizes)
        for n in range(size)
    ]
    result_rows = (
        rfm.cluster_customers(frame(METRICS_SCHEMA, rows))
        .drop("customer_id")
        .distinct()
        .collect()
    )
    assert sorted(row.cluster for row in result_rows) == list(range(len(sizes)))


def test_bootstrap_interval_matches_reference_resampling(spark, data_dir):
    users_pdf = run_sql(data_dir, "FROM ab_test").df()
    rng = np.random.default_rng(0)

    def resampled_mean(values):
        return rng.choice(values, len(values)).mean()

    intervals = ab_bootstrap_lift(spark, data_dir).collect()
    assert sorted(row.metric for row in intervals) == [
        "converted",
        "session_duration_sec",
    ]
    for row in intervals:
        control, treatment = (
            users_pdf.loc[users_pdf.arm == arm, row.metric].dropna().to_numpy(float)
            for arm in ("control", "treatment")
        )
        lifts = [
            resampled_mean(treatment) - resampled_mean(control) for _ in range(10_000)
        ]
        assert (row.n_control, row.n_treatment) == (len(control), len(treatment))
        assert row.lift == pytest.approx(treatment.mean() - control.mean())
        assert np.quantile(lifts, 0.01) <= row.ci_low <= np.quantile(lifts, 0.05)
        assert np.quantile(lifts, 0.95) <= row.ci_high <= np.quantile(lifts, 0.99)


def test_bootstrap_is_deterministic_across_partitionings(spark, medium_dir):
    def collect_intervals(df):
        return sorted(experiment.bootstrap_lift(df).drop("lift").collect())

    users_df = read_table(spark, medium_dir, EXPERIMENT)
    with settings(spark, {**LARGE_INPUT_CONF, "spark.sql.shuffle.partitions": "5"}):
        repartitioned_intervals = collect_intervals(users_df.repartition(3))
    assert collect_intervals(users_df) == repartitioned_intervals


def test_bootstrap_returns_nulls_when_an_arm_is_missing(frame):
    users = [("u1", "control", 1, None, None), ("u2", "other", 0, None, 1.0)]
    assert_same_rows(
        experiment.bootstrap_lift(frame(EXPERIMENT.schema, users)),
        [
            ("converted", 1, 0, None, None, None),
            ("session_duration_sec", 0, 0, None, None, None),
        ],
    )
