"""Test deduplication, imputation, calendar and reshape operators on small tables."""

from datetime import date

import numpy as np
import pytest

from tallywright.operators import calendar, duplicates, imputation, reshape, scaling
from tests.support import assert_same_rows


def test_deduplicate_profiles_keeps_lowest_id_or_first_arrival(frame):
    df = frame(
        "id string, x int, line int", [("b", None, 1), ("a", None, 2), ("c", 7, 3)]
    )
    by_id_df = duplicates.deduplicate_profiles(df.drop("line"), "id")
    by_arrival_df = duplicates.deduplicate_profiles(df, "id", arrival="line")
    assert_same_rows(by_id_df, [("a", None, 2), ("c", 7, 1)])
    assert_same_rows(by_arrival_df, [("b", None, 2), ("c", 7, 1)])


def test_hash_collisions_do_not_merge_distinct_profiles(frame, either_size):
    # Spark's hash functions skip nulls, so all three profiles have the same hash.
    df = frame(
        "id string, x int, y int", [("a", 1, None), ("b", None, 1), ("c", None, 1)]
    )
    assert_same_rows(
        duplicates.deduplicate_profiles(df, "id"),
        [("a", 1, None, 1), ("b", None, 1, 2)],
    )
    assert_same_rows(duplicates.duplicate_id_mapping(df, "id"), [("c", "b", 1)])


def test_conflicting_keys_uses_null_safe_comparison(frame):
    rows = [("same", None, 1)] * 2 + [
        ("mixed", None, 1),
        ("mixed", None, None),
        ("mixed", None, 1),
    ]
    conflicts_df = duplicates.conflicting_keys(
        frame("k string, x int, y int", rows), "k"
    )
    assert_same_rows(conflicts_df, [("mixed", 3, 2, "y")])


def test_median_imputation_skips_null_keys_and_all_null_groups(frame, either_size):
    rows = [("a", 2), ("a", 3), ("a", None), ("empty", None), (None, None), (None, 9)]
    assert_same_rows(
        imputation.fill_with_group_median(frame("k string, x int", rows), "x", ["k"]),
        [
            ("a", 2.0),
            ("a", 3.0),
            ("a", 2.5),
            ("empty", None),
            (None, None),
            (None, 9.0),
        ],
    )


def test_fill_calendar_uses_same_date_range_for_all_groups(frame):
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    totals_df = frame(
        "k string, month date, n long", [("a", january, 1), ("b", march, 2)]
    )

    def fill_months(end_date):
        return calendar.fill_calendar(totals_df, "month", "month", ["k"], end_date)

    expected = [
        ("a", january, 1),
        ("a", february, 0),
        ("b", january, 0),
        ("b", february, 0),
    ]
    assert_same_rows(fill_months(date(2024, 2, 29)), expected)
    assert_same_rows(fill_months(date(2023, 12, 31)), [])


@pytest.mark.parametrize("parts", [1, 3, 4])
def test_time_splits_cover_every_row_once_in_order(frame, parts):
    days = [(date(2024, 3, day),) for day in range(1, 11)]
    splits = calendar.split_by_time(frame("day date", days), "day", parts)
    assert len(splits) == parts
    assert [
        tuple(row) for split_df in splits for row in sorted(split_df.collect())
    ] == days


def test_merging_empty_frame_yields_null_columns(frame):
    merged_df = reshape.merge_single_row_frames(
        frame("a int", [(1,)]), frame("b string", [])
    )
    assert_same_rows(merged_df, [(1, None)])


def test_merged_group_moments_match_overall_moments(frame):
    values = [1e9 + 1, 1e9 + 2, 1e9 + 6]
    df = frame(
        "k int, x double", [(0, None), (1, values[0]), (2, values[1]), (2, values[2])]
    )
    group_moments = scaling.collect_moments_by_group(df, "k", ["x"])
    merged = group_moments[0] + group_moments[1] + group_moments[2]
    assert (*merged.means, *merged.deviations) == pytest.approx(
        (np.mean(values), np.std(values))
    )
