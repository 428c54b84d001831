import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywright.llm.mixing import (
    Margin,
    Mixture,
    with_mixture_sampling,
    sample_mixture,
    vocabulary_topic,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    create_df_with_conflicting_columns,
)

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"


def test_probabilities_match_reference_raking_and_sample_meets_targets(
    frame, either_size
):
    rng = random.Random(0)
    rows = []
    for doc_id in range(20_000):
        source = rng.choices(range(3), [6, 2, 2])[0]
        lang = int(rng.random() < 0.3 + 0.15 * source)
        rows.append((doc_id, "w " * rng.randint(1, 9), source, lang, rng.randrange(2)))
    token_counts = np.zeros((3, 2, 2))
    for _, text, *cell in rows:
        token_counts[tuple(cell)] += len(text) // 2
    weights = [np.ones(3), token_counts.sum(axis=(0, 2)) ** 0.5, np.array([2.0, 3.0])]
    raked_counts = token_counts.copy()
    for axis in [0, 1, 2] * 50:
        axis_view = np.moveaxis(raked_counts, axis, -1)
        axis_view *= (
            0.3
            * token_counts.sum()
            * weights[axis]
            / weights[axis].sum()
            / axis_view.sum((0, 1))
        )

    margins = [
        Margin(F.col("source"), exponent=0),
        Margin(F.col("lang"), exponent=0.5),
        Margin(F.col("topic"), shares={0: 2, 1: 3, 9: 100}),
    ]
    docs_df = frame(f"{DOCS_SCHEMA}, source int, lang int, topic int", rows)
    result_pdf = (
        with_mixture_sampling(docs_df, Mixture(margins, keep_share=0.3))
        .toArrow()
        .to_pandas()
    )
    expected = (raked_counts / token_counts)[
        result_pdf.source, result_pdf.lang, result_pdf.topic
    ]
    assert len(result_pdf) == len(rows) and np.allclose(
        result_pdf.probability, expected, rtol=0.005
    )
    sampled_tokens = result_pdf[result_pdf.sampled].groupby("source").n_tokens.sum()
    assert np.allclose(sampled_tokens, 0.1 * token_counts.sum(), rtol=0.06)


def test_edge_case_rows_use_stratum_sampling_probability(frame):
    rows = [(n, "a b", None) for n in range(50)] + [
        (60, None, None),
        (61, "", "only empty"),
    ]
    rows += [(None, "a b", None)] * 10 + [
        (62, "w " * 99_880, None),
        (63, "w " * 50_000, "other"),
    ]
    margin = Margin(F.col("source"), shares={None: 1, "only empty": 1})
    result_rows = with_mixture_sampling(
        create_df_with_conflicting_columns(frame, DOCS_WITH_SOURCE_SCHEMA, rows),
        Mixture([margin]),
    ).collect()
    outcome_counts = Counter(
        (row.source, row.n_tokens, row.probability) for row in result_rows
    )
    assert outcome_counts == {
        (None, 2, 0.75): 60,
        (None, 0, 0.75): 1,
        (None, 99_880, 0.75): 1,
        ("only empty", 0, 0.5): 1,
        ("other", 50_000, 0): 1,
    }
    assert len({row.sampled for row in result_rows if row.doc_id is None}) == 1
    assert_conflicting_columns_preserved(result_rows)


def test_source_smaller_than_target_is_fully_sampled(frame):
    rows = [(n, "a b", "small" if n < 10 else "large", "own") for n in range(1000)]
    docs_df = frame(f"{DOCS_WITH_SOURCE_SCHEMA}, probability string", rows)
    sampled_rows = sample_mixture(
        docs_df, Mixture([Margin(F.col("source"), exponent=0)])
    ).collect()
    assert (
        set(rows[:10]) < set(map(tuple, sampled_rows)) < set(rows)
        and 450 < len(sampled_rows) < 550
    )


def test_warns_on_conflicting_margins(frame):
    docs_df = frame(DOCS_WITH_SOURCE_SCHEMA, [(1, "a b", "x"), (2, "c d", "y")])
    margins = [
        Margin(F.col("source"), shares={"x": 1, "y": weight}) for weight in (1, 3)
    ]
    with pytest.warns(UserWarning, match="cannot all be met"):
        result_rows = (
            with_mixture_sampling(docs_df, Mixture(margins))
            .select("source", "probability")
            .collect()
        )
    assert dict(result_rows) == pytest.approx({"x": 0.25, "y": 0.75})


def test_empty_input(frame):
    assert (
        with_mixture_sampling(
            frame(DOCS_WITH_SOURCE_SCHEMA, []), Mixture([Margin(F.col("source"))])
        ).collect()
        == []
    )


def test_assigns_topic_by_dominant_vocabulary(frame):
    texts = [
        "telescope",
        "a telescope, telescope and saxophone",
        "saxophone",
        "too short",
        None,
    ]
    result_rows = (
        frame(DOCS_SCHEMA, enumerate(texts))
        .select(vocabulary_topic(F.col("text"), 64))
        .collect()
    )
    topics = [row[0] for row in result_rows]
    assert topics[0] == topics[1] != topics[2] and topics[3:] == [None, None]
