"""Test statistical operators against worked examples."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallywright.operators import (
    bootstrap,
    contingency,
    means,
    proportions,
    scaling,
    scoring,
)
from tallywright.operators.evaluation import classification_metrics
from tests.support import assert_same_rows


def approx(*values):
    return pytest.approx(values, abs=1e-6)


def expand_contingency_table(table):
    return [
        (f"v{i}", j) for (i, j), count in np.ndenumerate(table) for _ in range(count)
    ]


def test_z_test_uses_pooled_statistic_and_unpooled_confidence_interval(frame):
    counts_df = frame("n1 long, x1 long, n2 long, x2 long", [(5200, 489, 5150, 548)])
    result = proportions.z_test(counts_df).first()
    assert (result.z_stat, result.p_value, result.relative_lift) == approx(
        2.095495, 0.036127, 0.131535
    )
    assert (result.abs_lift, result.ci_low, result.ci_high) == approx(
        0.012369, 0.000799, 0.023939
    )


def test_z_test_is_null_for_empty_arm_or_zero_variance(frame):
    counts_df = frame(
        "n1 long, x1 long, n2 long, x2 long", [(0, 0, 5, 2), (5, 0, 5, 0), (5, 5, 5, 5)]
    )
    assert_same_rows(
        proportions.z_test(counts_df).select("z_stat", "p_value"), [(None, None)] * 3
    )


def test_chi_square_applies_yates_correction_to_2x2_tables(frame):
    df = frame("v string, outcome int", expand_contingency_table([[10, 20], [30, 15]]))
    corrected = contingency.chi_square_tests(df, ["v"], "outcome").first()
    uncorrected = contingency.chi_square_tests(
        df, ["v"], "outcome", yates=False
    ).first()
    assert (corrected.chi2, corrected.p_value, uncorrected.chi2) == approx(
        6.752232, 0.009363, 8.035714
    )
    counts_df = frame("n1 long, x1 long, n2 long, x2 long", [(30, 20, 45, 15)])
    assert proportions.z_test(counts_df).first().z_stat ** 2 == pytest.approx(
        uncorrected.chi2
    )


@pytest.mark.parametrize(
    "table",
    [[[5, 0], [0, 7]], [[1, 1], [1, 2]], [[4, 0, 1], [0, 9, 2], [3, 3, 0]], [[3, 4]]],
)
def test_chi_square_includes_empty_cells(frame, table):
    observed = np.array(table)
    expected = np.outer(observed.sum(1), observed.sum(0)) / observed.sum()
    residuals = np.maximum(
        0, abs(observed - expected) - (0.5 if observed.shape == (2, 2) else 0)
    )
    df = frame(
        "v string, outcome int",
        expand_contingency_table(table) + [(None, 0), ("v0", None)],
    )
    result = contingency.chi_square_tests(df, ["v"], "outcome").first()
    assert result.chi2 == pytest.approx((residuals**2 / expected).sum())
    assert result.dof == (len(table) - 1) * (len(table[0]) - 1)


def test_welch_test(frame):
    rows = [(True, x) for x in (1, 2, 3, 4, None)] + [
        (False, x) for x in (2, 4, 6, 8, 10)
    ]
    df = frame("first boolean, x int", rows + [(None, 99)])
    result = means.welch_tests(df, ["x"], F.col("first")).first()
    assert (result.t_stat, result.dof, result.p_value) == approx(
        -2.251436, 5.520788, 0.069134
    )


def test_constant_column_has_zero_variance_across_partitions(spark):
    df = spark.range(0, 1003, 1, 7).selectExpr("id", "0.1D AS x")
    assert means.welch_tests(df, ["x"], df.id % 3 == 0).first().t_stat is None
    assert (
        means.correlation_matrix(df, ["id", "x"]).where("corr IS NOT NULL").count() == 1
    )
    assert scaling.standardize(df, ["x"]).where("x = 0").count() == 1003


def test_correlation_uses_pairwise_complete_rows(frame):
    df = frame("x int, y int", [(1, 1), (2, None), (4, 3), (None, 9), (5, 2)])
    r = float(np.corrcoef([1, 4, 5], [1, 3, 2])[0, 1])
    assert_same_rows(
        means.correlation_matrix(df, ["x", "y"]),
        [("x", "x", 4, 1.0), ("x", "y", 3, r), ("y", "x", 3, r), ("y", "y", 4, 1.0)],
    )


def test_rank_bins_match_pandas_qcut(frame):
    expected = [(1, 1, 1)] + [
        (n, rank, int(quartile) + 1)
        for n in range(2, 60)
        for rank, quartile in enumerate(
            pd.qcut(range(1, n + 1), 4, labels=False), start=1
        )
    ]
    df = frame("n long, rank long", [row[:2] for row in expected])
    assert_same_rows(df.select("*", scoring.rank_bin(df.rank, df.n, 4)), expected)


def test_equal_point_totals_produce_identical_scores(frame):
    df = frame("a boolean", [(True,), (False,), (None,)])
    points = scoring.scorecard([(df.a, 0.1), (df.a, 0.2), (~df.a, 0.3)])
    assert [score for (score,) in df.select(points).collect()] == [0.3, 0.3, 0.0]
    tied_df = df.dropna().select(points.alias("points"))
    assert_same_rows(
        scaling.min_max_scale(tied_df, "points", "scaled"), [(0.3, None)] * 2
    )


def test_auc_matches_brute_force_pairwise_comparison(frame):
    rng = random.Random(1)
    rows = [
        (rng.randrange(2), rng.choice([-800.0, 0.0, 1.0, rng.gauss()]))
        for _ in range(200)
    ]
    positives, negatives = (
        [score for y, score in rows if y == label] for label in (1, 0)
    )
    concordance = [
        (p > n) + (p == n) / 2 for p, n in itertools.product(positives, negatives)
    ]
    log_losses = [np.logaddexp(0, score) - y * score for y, score in rows]
    assert_same_rows(
        classification_metrics(frame("y int, s double", rows + [(0, None)]), "y", "s"),
        [
            (
                201,
                len(positives),
                float(np.mean(log_losses)),
                float(np.mean(concordance)),
            )
        ],
    )


@pytest.mark.parametrize(("block_size", "repeats"), [(1, 10), (1000, 10), (1000, 0)])
def test_bootstrap_means_follow_exact_distribution(
    frame, monkeypatch, block_size, repeats
):
    monkeypatch.setattr(bootstrap, "VALUES_PER_BLOCK", block_size)
    monkeypatch.setattr(bootstrap, "REPEATS_WORTH_COUNTING", repeats)
    values = [0.0, 5.0, 5.0, 50.0, 500.0]
    num_resamples = 20_000
    exact_counts = Counter(
        sum(sample) / 5 for sample in itertools.product(values, repeat=5)
    )
    rows = [(1, value, count) for value, count in Counter(values).items()]
    counts_df = frame("k int, value double, occurrences long", rows)
    resamples = bootstrap.resampled_means(
        counts_df, ["k"], num_resamples, seed=1
    ).collect()
    observed_counts = Counter(round(row.mean, 6) for row in resamples)
    assert len(resamples) == num_resamples and set(observed_counts) <= set(exact_counts)
    for mean, frequency in exact_counts.items():
        expected = num_resamples * frequency / 5**5
        assert abs(observed_counts[mean] - expected) < 4.5 * math.sqrt(expected)
