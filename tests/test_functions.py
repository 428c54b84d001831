"""Test column expressions against known expected values."""

import csv
import hashlib
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType, StringType

from tallywright.functions import (
    csv_fields,
    dates,
    formatting,
    hashing,
    labels,
    numbers,
    tails,
)


@pytest.fixture(scope="module")
def value(spark):
    return lambda column: spark.range(1).select(column).first()[0]


def test_months_apart_counts_boundaries_not_days(value):
    january_31 = F.lit(date(2024, 1, 31))
    february_1 = F.lit(date(2024, 2, 1))
    assert value(dates.months_apart(january_31, february_1)) == 1
    assert value(dates.months_apart(february_1, january_31)) == -1
    assert value(dates.months_apart(february_1, F.lit(date(2024, 2, 29)))) == 0


def test_week_starts_on_monday(value):
    assert value(dates.week_start(F.lit(date(2024, 3, 3)))) == date(2024, 2, 26)
    assert value(dates.week_start(F.lit(date(2024, 3, 4)))) == date(2024, 3, 4)


def test_sum_money_is_exact_regardless_of_partitioning(frame):
    amounts_df = frame(
        "amount double", [(0.1,), (0.2,), (None,), (1e6 + 0.07,), (-1e6,)] * 10
    )
    for num_partitions in (1, 7):
        assert (
            amounts_df.repartition(num_partitions)
            .agg(numbers.sum_money("amount"))
            .first()[0]
            == 3.7
        )
    assert (
        amounts_df.where("amount IS NULL").agg(numbers.sum_money("amount")).first()[0]
        == 0
    )


def test_clamp_preserves_null(frame):
    df = frame("x double", [(-1.0,), (0.5,), (9.0,), (None,)])
    clamped_df = df.select(numbers.clamp(df.x, 0, 1))
    assert [x for (x,) in clamped_df.collect()] == [0, 0.5, 1, None]


def test_aliases_match_exactly_and_unmatched_lookups_return_null(frame):
    mapping = {"UK": "United Kingdom"}
    result_df = frame("c string", [("UK",), ("uk",), ("UK ",), (None,)]).select(
        labels.resolve_aliases("c", mapping), labels.map_values("c", mapping)
    )
    assert list(map(tuple, result_df.collect())) == [
        ("United Kingdom", "United Kingdom"),
        ("uk", None),
        ("UK ", None),
        (None, None),
    ]


def test_formatting_rounds_half_to_even(value):
    assert value(formatting.format_gbp(F.lit(12480.5))) == "£12,480"
    assert value(formatting.format_gbp(F.lit(12481.5))) == "£12,482"
    assert value(formatting.format_gbp(F.lit(1202.675), 2)) == "£1,202.68"
    assert value(formatting.format_percent(F.lit(0.3125))) == "31.2%"
    assert value(formatting.format_percent(F.lit(None))) is None
    assert (
        value(formatting.format_title(F.lit("top_category_share")))
        == "Top Category Share"
    )


def test_hash_draws_and_folds_match_hashlib(frame):
    hashed_df = frame("k string", [("é1",)]).select(
        hashing.draw("k", 42), hashing.assign_fold("k", 5)
    )
    assert tuple(hashed_df.first()) == (
        int(hashlib.md5("42:é1".encode()).hexdigest()[:8], 16),
        int(hashlib.md5("é1".encode()).hexdigest()[:8], 16) % 5,
    )


def test_p_values_match_statistical_tables(value):
    assert value(tails.normal_two_sided_p_value(F.lit(-1.959964))) == pytest.approx(
        0.05, abs=1e-7
    )
    assert value(tails.chi_square_p_value(F.lit(7.04), F.lit(1))) == pytest.approx(
        0.00797, abs=5e-6
    )
    assert value(tails.chi_square_p_value(F.lit(20.82), F.lit(4))) == pytest.approx(
        0.00034, abs=5e-6
    )
    assert value(
        tails.student_t_two_sided_p_value(F.lit(2.228139), F.lit(10.0))
    ) == pytest.approx(0.05)


@pytest.mark.parametrize("dof", [1e7, 9.9e7, 1e12])
def test_p_values_are_accurate_for_large_samples(value, dof):
    assert value(
        tails.student_t_two_sided_p_value(F.lit(1.959964), F.lit(dof))
    ) == pytest.approx(0.05, 1e-5)
    assert value(tails.student_t_two_sided_p_value(F.lit(1e6), F.lit(dof))) == 0
    assert value(tails.chi_square_p_value(F.lit(dof), F.lit(9))) == 0


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text('a ,"\\é', min_size=1, max_size=12), min_size=30, max_size=60))
def test_split_fields_matches_csv_reader(frame, lines):
    df = frame("line string", [(line,) for line in lines])
    split_df = df.select(
        csv_fields.split_fields(df.line), csv_fields.field_count(df.line)
    )
    expected = [next(csv.reader([line])) for line in lines]
    assert list(map(tuple, split_df.collect())) == [
        (fields, len(fields)) for fields in expected
    ]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            LongType(),
            {"2.00": 2, "+7": 7, str(-(2**63)): -(2**63)},
            ["1.5", "2.", str(2**63), "٣"],
        ),
        (
            DoubleType(),
            {"-0.5": -0.5, "3": 3.0},
            ["1e3", "5d", "NaN", ".5", " 1", "1\n"],
        ),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "0000-01-01"],
        ),
        (BooleanType(), {"True": True, "False": False}, ["true", "1"]),
        (StringType(), {" a ": " a "}, []),
    ],
)
def test_fields_are_parsed_strictly(frame, data_type, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, ""])
    raw_df = frame("text string", [(text,) for text in expected])
    parsed_df = raw_df.select("text", csv_fields.parse_field(raw_df.text, data_type))
    assert dict(parsed_df.collect()) == expected
