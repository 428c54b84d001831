"""Text quality classifier using an additive model over surface and repetition features."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tallywright.llm.additive_model import AdditiveModel, CyclicBoosting
from tallywright.llm.examples import sample_labelled_examples
from tallywright.llm.words import Words, make_text_udf

# Each class yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+=@^_~",
    "markup": b"/<>[\\]{|}",
    "line_breaks": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [
        [byte in byte_class for byte_class in _BYTE_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)

FEATURES = (
    *_BYTE_CLASSES,
    "words",
    "word_length",
    "short_words",
    "long_words",
    "distinct_words",
    "doubled_words",
    "repeated_trigrams",
)


def text_features(texts: Sequence[bytes]) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. Empty texts get all zeros."""
    byte_counts = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts
    ]
    histograms = np.reshape(byte_counts, (-1, 256))
    byte_ratios = (
        histograms
        @ _BYTE_CLASS_MATRIX
        / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    )

    tokenized = Words(texts)
    words = tokenized.hashes()
    lengths = tokenized.lengths.values
    trigrams = words.grams(range(3))
    counts = [
        words.sums(lengths),
        words.sums(lengths <= 3),
        words.sums(lengths > 20),
        words.distinct().sizes,
        words.sums((words.values == np.roll(words.values, -1)) & (words.remaining > 1)),
        trigrams.sizes - trigrams.distinct().sizes,
    ]
    word_ratios = np.column_stack(counts) / np.maximum(words.sizes, 1)[:, None]
    return np.column_stack([byte_ratios, words.sizes, word_ratios])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    boosting: CyclicBoosting = CyclicBoosting(),
) -> AdditiveModel:
    """Train a model to predict ``labels.quality`` on up to ``max_examples`` labelled documents.

    Features are computed on the executors, so texts are never collected. Null ids and labels are
    excluded, and duplicate ids count once. With no examples, the model scores every text 0.5.
    """
    features_udf = make_text_udf(
        lambda texts: pa.array(list(text_features(texts)), pa.list_(pa.float64())),
        "array<double>",
    )
    sample = sample_labelled_examples(docs, labels, "quality", max_examples)
    examples = sample.select(
        "draw", "target", features_udf("text").alias("features")
    ).toArrow()
    ordered = examples.sort_by("draw")
    features = (
        ordered["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return boosting.fit(features, ordered["target"].to_numpy())


def quality_score(model: AdditiveModel, text: Column | str = "text") -> Column:
    """Return the predicted probability, from 0 to 1, that a text is high quality.

    The score depends only on the full text, so duplicate rows get the same score and other columns
    have no effect. Null text is scored as an empty string.
    """
    return make_text_udf(
        lambda texts: pa.array(model.predict(text_features(texts))), "double"
    )(text)
