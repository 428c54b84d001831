"""Test joins, windows and quantiles against brute-force results and on skewed keys."""

import hashlib
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywright.operators import sampling
from tallywright.operators.distinct_counts import aggregate_with_distinct_count
from tallywright.operators.joins import Lookup, broadcast_limit
from tallywright.operators.outliers import box_summary, upper_fences
from tallywright.operators.quantiles import Distribution, column_quantiles, quantile
from tallywright.operators.windows import MAX_WINDOW_ROWS_CONF_KEY, Windowed, with_rank
from tests.support import LARGE_INPUT_CONF, assert_same_rows, rows_shuffled, settings


def get_largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_matches_plain_join(frame, either_size, how):
    facts_df = frame(
        "n int, k string", [(1, "hot")] * 50 + [(2, "cold"), (3, None), (4, "unknown")]
    )
    lookup_df = frame(
        "k string, v int", [("hot", 1), ("cold", None), ("unused", 3), (None, 4)]
    )
    expected = facts_df.join(lookup_df, "k", how).select("n", "k", "v").collect()
    assert_same_rows(Lookup(lookup_df, ["k"]).attach_to(facts_df, how), expected)


def test_lookup_broadcast_check_accounts_for_string_length(spark):
    short_df, long_df = (
        spark.range(100).selectExpr(f"repeat(string(id), {n}) AS k") for n in (1, 5000)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64kb"}):
        assert broadcast_limit(spark) == 65536
        assert Lookup(short_df, ["k"]).fits_broadcast
        assert not Lookup(long_df, ["k"]).fits_broadcast


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_large_lookup_spreads_identical_hot_key_rows_across_partitions(spark, hot_key):
    facts_df = spark.range(0, 8000, 1, 8).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id) AS k"
    )
    lookup_df = spark.range(8000).selectExpr("id AS k", "id AS v")
    with settings(spark, LARGE_INPUT_CONF):
        assert (
            get_largest_partition_fraction(Lookup(lookup_df, ["k"]).attach_to(facts_df))
            < 0.3
        )


@pytest.mark.parametrize("rows", [0, 40_000])
def test_large_lookup_works_without_hot_keys(spark, rows):
    facts_df = spark.range(0, rows, 1, 2).selectExpr("id AS k")
    lookup_df = spark.range(0, 40_000, 2).selectExpr("id AS k", "id AS v")
    with settings(spark, LARGE_INPUT_CONF):
        joined_df = Lookup(lookup_df, ["k"]).attach_to(facts_df)
        assert joined_df.agg(F.count("*"), F.count("v")).first() == (rows, rows // 2)


def test_large_batch_with_few_keys_prunes_lookup_to_broadcast_size(spark):
    facts_df = spark.range(8000).selectExpr("nullif(id % 5, 0) AS k")
    lookup_df = spark.range(8000).selectExpr("id AS k", "id AS v")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        pruned_lookup = Lookup(lookup_df, ["k"]).narrowed_to(facts_df)
    assert pruned_lookup.fits_broadcast
    assert_same_rows(pruned_lookup.table, [(k, k) for k in range(1, 5)])


@pytest.mark.parametrize("frequent", [[], ["hot"], ["hot", None]])
def test_distinct_counts_match_builtin_count_distinct(frame, frequent):
    values = [["a", "a", "A", "a ", "", None, None], [None], ["a"]]
    keys = [None, "", *map(str, range(30))]
    rows = [(key, value, 1) for n, key in enumerate(keys) for value in values[n % 3]]
    rows += [
        (key, str(n % 7), n) for key in [*frequent, *"stuvwxyz"] for n in range(20)
    ]
    for df in (frame("k string, v string, x int", data) for data in (rows, [])):
        assert_same_rows(
            aggregate_with_distinct_count(df, ["k"], "v", "values", x=F.sum("x")),
            df.groupBy("k").agg(F.count_distinct("v"), F.sum("x")).collect(),
        )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_distinct_count_deduplicates_hot_key_rows_before_shuffle(spark, hot_key):
    df = spark.range(0, 8000, 1, 8).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id) AS k", "1 AS v"
    )
    with rows_shuffled(spark) as shuffle_counts:
        aggregate_with_distinct_count(df, ["k"], "v", "values").collect()
    assert 4000 <= sum(shuffle_counts) < 4100


def test_running_totals_match_python_reference(frame, either_size):
    rng = random.Random(3)
    rows = [
        (rng.choice("aaab"), rng.randrange(5), n, rng.randrange(-9, 9))
        for n in range(400)
    ]
    expected = []
    for key in "ab":
        group = sorted(
            (row for row in rows if row[0] == key), key=lambda row: (-row[1], row[2])
        )
        totals = list(accumulate(row[3] for row in group))
        expected += [
            (*row, cumsum, totals[-1], len(rows)) for row, cumsum in zip(group, totals)
        ]
    per_group = (
        Windowed.over(frame("k string, tie int, n int, x int", rows), ["k"])
        .with_running_totals([F.desc("tie"), "n"], so_far=F.col("x"))
        .with_group_values(total=F.sum("x"))
    )
    overall = Windowed.over(per_group.frame).with_group_values(rows=F.count("*"))
    assert_same_rows(overall.frame, expected)


def test_largest_group_size_determines_window_strategy(spark):
    df = spark.range(90).selectExpr("id % 9 AS even", "least(id, 60) AS skewed")
    with settings(spark, {MAX_WINDOW_ROWS_CONF_KEY: "10"}):
        assert Windowed.over(df, ["even"]).groups_are_small
        assert not Windowed.over(df, ["skewed"]).groups_are_small
        assert not Windowed.over(df).groups_are_small


def test_rank_avoids_skew_when_leading_sort_column_ties(spark):
    df = spark.range(8000).selectExpr("1 AS frequency", "id")
    with settings(spark, LARGE_INPUT_CONF):
        ranked_df = with_rank(df, "rank", ["frequency", "id"]).where("rank = id + 1")
        assert ranked_df.count() == 8000
        assert get_largest_partition_fraction(ranked_df) < 0.3


def test_quartiles_interpolate(frame):
    df = frame("x int, none int", [(x, None) for x in (1, 2, 3, 10, None)])
    quartiles = column_quantiles(df, ["x", "none"], [0.25, 0.5, 0.75])
    assert quartiles == {"x": [1.75, 2.5, 4.75], "none": [None] * 3}


def test_quantiles_match_numpy_across_group_sizes(frame, either_size):
    rng = random.Random(5)
    groups = defaultdict(list)
    for size in [*range(1, 20), 3000]:
        groups[size] = [
            rng.choice([0.1, -0.0, 0.0, rng.gauss(0, 1e6)]) for _ in range(size)
        ]
    rows = [(key, x) for key, values in groups.items() for x in values] + [
        (1, None),
        (None, 1.0),
    ]
    probabilities = [0, 0.1, 0.25, 0.5, 0.75, 1]
    quantiles_df = Distribution.of(
        frame("k int, x double", rows), "x", ["k"]
    ).summarize(**{f"q{index}": quantile(p) for index, p in enumerate(probabilities)})
    expected = [
        (key, *np.quantile(groups[key], probabilities).tolist()) for key in groups
    ]
    assert_same_rows(quantiles_df, expected)


def test_outlier_replacement_is_median_of_values_at_or_below_upper_fence(
    frame, either_size
):
    prices = {
        "far": [10, 11, 12, 13, 1000],
        "on fence": [10, 11, 12, 13, 19],
        "low": [-99, 5, 5, 5, 5],
    }
    rows = [(key, price) for key, values in prices.items() for price in values]
    assert_same_rows(
        upper_fences(frame("k string, price int", rows), "price", ["k"], iqrs=3),
        [("far", 19.0, 11.5), ("on fence", 19.0, 12.0), ("low", 5.0, 5.0)],
    )


def test_box_plot_whiskers_are_clamped_to_quartiles(frame):
    df = frame("k int, x int", [(1, x) for x in (0, 0, 0, 100)])
    assert_same_rows(
        box_summary(df, ["x"], ["k"]), [("x", 1, 4, 0.0, 0.0, 25.0, 0.0, 25.0, 1)]
    )


def test_fixed_size_sample_raises_hash_threshold_when_too_few_keys_qualify(frame):
    def hash_key(key):
        return hashlib.md5(f"7:{key}".encode()).hexdigest()

    keys = sorted((str(n) for n in range(6000) if hash_key(n) > "8"), key=hash_key)
    sample_df = sampling.sample_fixed_size(
        frame("k string", [(key,) for key in keys]), "k", 20, seed=7
    )
    assert_same_rows(sample_df, zip(keys, range(1, 21)))
