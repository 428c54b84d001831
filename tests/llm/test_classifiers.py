import zlib

import numpy as np
import pytest

from tallywright.llm import jobs
from tallywright.llm.additive_model import CyclicBoosting
from tallywright.llm.examples import sample_labelled_examples
from tallywright.llm.quality import (
    FEATURES,
    fit_quality_model,
    quality_score,
    text_features,
)
from tallywright.llm.toxicity import FtrlProximal, fit_toxicity_model, toxicity_score
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_text,
    read_rows,
    create_df_with_conflicting_columns,
    write_rows,
)
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
SCORERS = {
    "quality": lambda docs, labels: quality_score(fit_quality_model(docs, labels)),
    "toxic": lambda docs, labels: toxicity_score(
        docs.sparkSession, fit_toxicity_model(docs, labels)
    ),
}


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize(
    "job, label, threshold, accuracy",
    [
        (jobs.quality_scores, "quality", 0.7, 0.98),
        (jobs.toxicity_scores, "toxic", 0.3, 0.92),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, job, label, threshold, accuracy
):
    scored = {row.doc_id: row for row in job(spark, medium_dir).collect()}
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored.values())
    assert all(row.predicted == (row.score >= threshold) for row in scored.values())
    labels = read_rows(medium_dir, "labels")
    held_out = [row for row in labels if is_held_out(row["doc_id"])]
    assert (
        np.mean([scored[row["doc_id"]].predicted == row[label] for row in held_out])
        >= accuracy
    )

    for row in held_out:
        row[label] = 1 - row[label]
    write_rows(tmp_path, "labels", labels)
    write_rows(tmp_path, "documents", read_rows(medium_dir, "documents")[::-1])
    assert_same_rows(job(spark, str(tmp_path)), scored.values())


@pytest.mark.parametrize("label", SCORERS)
def test_scores_edge_case_rows(frame, label):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 200_000)]),
        (None, "One"),
        (3, "One"),
    ]
    label_rows = [(n, n % 2, n % 2) for n in range(8)] + [
        (None, 1, 1),
        (1, None, None),
        (2, 1, 1),
    ]
    docs = create_df_with_conflicting_columns(frame, DOCS_SCHEMA, rows)
    actual = docs.withColumn(
        "score", SCORERS[label](docs, frame(LABELS_SCHEMA, label_rows))
    ).collect()
    assert all(0 <= row.score <= 1 for row in actual)
    assert (
        actual[0].score == actual[1].score
        and actual[3].score == actual[-1].score == actual[-2].score
    )
    assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize("label", SCORERS)
def test_score_defaults_to_half_without_training_data(frame, label):
    score = SCORERS[label](frame(DOCS_SCHEMA, []), frame(LABELS_SCHEMA, []))
    assert frame(DOCS_SCHEMA, []).select(score).collect() == []
    assert frame(DOCS_SCHEMA, [(1, "any text")]).select(score).first()[0] == 0.5


def test_sample_is_capped_and_deduplicated_by_id(frame):
    docs = frame(DOCS_SCHEMA, [(n, text) for n in range(50) for text in "ba"])
    labels = frame(
        LABELS_SCHEMA, [(n, label, 0) for n in range(50) for label in (0, 1)]
    )
    sample = sample_labelled_examples(docs, labels, "quality", max_examples=7)
    assert_same_rows(sample.select("text", "target"), [("a", 0.5)] * 7)


def test_text_features_match_hand_computed_values():
    empty_features, features = (
        dict(zip(FEATURES, row)) for row in text_features([b"", b"Go go go go stop!"])
    )
    assert not any(empty_features.values())
    assert {name: value for name, value in features.items() if value} == {
        "upper_case": 1 / 17,
        "exclamations": 1 / 17,
        "words": 5,
        "word_length": 13 / 5,
        "short_words": 4 / 5,
        "distinct_words": 2 / 5,
        "doubled_words": 3 / 5,
        "repeated_trigrams": 1 / 5,
    }


@pytest.mark.parametrize("pairs, low, high", [(0, 0.4, 0.6), (1, 0.95, 1)])
def test_learning_interaction_requires_pairwise_term(pairs, low, high):
    features = np.random.default_rng(0).standard_normal((4000, 4))
    targets = (features[:, 1] * features[:, 3] > 0).astype(float)
    model = CyclicBoosting(pairs=pairs).fit(features[:3000], targets[:3000])
    assert [term.features for term in model.terms[4:]] == [(1, 3)] * pairs
    assert (
        low <= np.mean(model.predict(features[3000:]).round() == targets[3000:]) <= high
    )


def test_l1_penalty_keeps_signal_and_drops_noise_features():
    rng = np.random.default_rng(0)
    examples = [
        (
            np.unique([*rng.integers(10, 20_000, 30), *[7] * (n % 5 == 0)]),
            float(n % 5 == 0),
        )
        for n in range(3000)
    ]
    model = FtrlProximal().fit(
        (indices, np.ones(len(indices)), target) for indices, target in examples
    )
    assert model.features.tolist() == [7] and model.weights[0] > -model.intercept > 2


def test_adaptive_l1_penalty_drops_most_frequent_noise_features():
    rng = np.random.default_rng(0)
    examples = [
        (rng.choice(500, 10, replace=False), np.ones(10), float(rng.random() < 0.2))
        for _ in range(10_000)
    ]
    fixed, adaptive = (
        FtrlProximal(alpha=0.1, l1_per_norm=penalty).fit(examples) for penalty in (0, 2)
    )
    assert len(adaptive.features) < 25 < 200 < len(fixed.features)
    assert adaptive.intercept == pytest.approx(np.log(0.2 / 0.8), abs=0.1)


def test_toxicity_distinguishes_repeated_word_from_single_occurrence(frame):
    # "zorp" is a made-up word that is toxic only when repeated.
    def make_text(seed, is_toxic):
        return generate_text(seed, 20) + " zorp" * (4 if is_toxic else 1)

    docs = frame(DOCS_SCHEMA, [(n, make_text(n, n % 4 == 0)) for n in range(400)])
    labels = frame(LABELS_SCHEMA, [(n, 1, int(n % 4 == 0)) for n in range(400)])
    test_docs = frame(
        DOCS_SCHEMA, [(1, make_text(901, True)), (2, make_text(902, False))]
    )
    toxic, clean = (
        row[0] for row in test_docs.select(SCORERS["toxic"](docs, labels)).collect()
    )
    assert toxic > 0.8 and clean < 0.1


def test_skip_grams_detect_phrase_near_end_of_long_text(frame):
    # "zorp ... blat" is a made-up toxic phrase. Neither word is toxic on its own.
    def make_text(seed, is_toxic, num_words=20):
        phrase = f"zorp gap{seed} blat" if is_toxic else f"blat gap{seed} zorp"
        return f"{generate_text(seed, num_words)} {phrase}, {generate_text(-seed, 5)}"

    docs = frame(DOCS_SCHEMA, [(n, make_text(n, n % 4 == 0)) for n in range(400)])
    labels = frame(LABELS_SCHEMA, [(n, 1, int(n % 4 == 0)) for n in range(400)])
    test_docs = frame(
        DOCS_SCHEMA,
        [(1, make_text(901, True, 50_000)), (2, make_text(902, False, 50_000))],
    )
    toxic, clean = (
        row[0] for row in test_docs.select(SCORERS["toxic"](docs, labels)).collect()
    )
    assert toxic > 0.8 and clean < 0.1
