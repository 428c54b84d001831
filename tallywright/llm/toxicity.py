"""A toxicity classifier: sparse logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., 2013), whose L1 penalty leaves only a few
hundred of the four million weights non-zero. Scoring needs only those weights.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywright.llm.additive_model import logistic
from tallywright.llm.examples import sample_labelled_examples
from tallywright.llm.steps import checkpoint_to_parquet
from tallywright.llm.words import (
    WHITE_SPACE,
    Sequences,
    Words,
    make_text_udf,
    iter_text_batches,
)

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
# Word stems are features too, so the model generalizes across inflections of an insult.
_STEM_BYTES = 5
# Unigrams, bigrams and skip-grams that skip one word.
_NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))
# Each feature type is hashed into its own index range.
_BITS_PER_FEATURE_TYPE = 20
FEATURE_COUNT = (len(_NGRAM_OFFSETS) + 1) << _BITS_PER_FEATURE_TYPE


def hashed_features(texts: Sequence[bytes]) -> Iterator[Sequences]:
    """Yield each text's feature indices, including duplicates, one feature type at a time."""
    words = Words(texts, _SEPARATORS)
    word_hashes = words.hashes()
    for feature_type, hashes in enumerate(
        [*map(word_hashes.grams, _NGRAM_OFFSETS), words.hashes(_STEM_BYTES)]
    ):
        indices = (hashes.values >> (64 - _BITS_PER_FEATURE_TYPE)).astype("<i4")
        yield Sequences(
            indices + (feature_type << _BITS_PER_FEATURE_TYPE), hashes.offsets
        )


def feature_values(counts: np.ndarray) -> np.ndarray:
    """Apply sublinear term-frequency scaling to feature counts."""
    return 1 + np.log(counts)


@dataclass(frozen=True)
class SparseModel:
    """A model's intercept and non-zero weights, of which there are at most ``FEATURE_COUNT``."""

    intercept: float
    features: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class FtrlProximal:
    """Online logistic regression on feature counts.

    Let ``norm`` be the L2 norm of a feature's past gradients. Its learning rate is
    ``alpha / (beta + norm)``, and its weight stays exactly zero until its summed gradients exceed
    ``l1 + l1_per_norm * norm``. The gradients of an uninformative feature sum to about ``norm`` by
    chance, so a fixed penalty alone would give the most common words non-zero weights.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l1_per_norm: float = 1.0
    l2: float = 0.0

    def fit(
        self, examples: Iterable[tuple[np.ndarray, np.ndarray, float]]
    ) -> SparseModel:
        """Train on (distinct feature indices, counts, target) tuples in constant memory."""
        # The last coordinate is the intercept, which is active in every example.
        z_accumulators, gradient_norms = np.zeros((2, FEATURE_COUNT + 1))
        for features, counts, target in examples:
            active = np.append(features, FEATURE_COUNT)
            values = np.append(feature_values(counts), 1)
            z = z_accumulators[active]
            norm = gradient_norms[active]
            weights = self._weights(z, norm)
            gradient = (logistic((weights * values).sum()) - target) * values
            new_norm = np.sqrt(norm**2 + gradient**2)
            z_accumulators[active] = (
                z + gradient - (new_norm - norm) / self.alpha * weights
            )
            gradient_norms[active] = new_norm
        candidates = np.append(
            np.flatnonzero(np.abs(z_accumulators[:-1]) > self.l1), FEATURE_COUNT
        )
        weights = self._weights(z_accumulators[candidates], gradient_norms[candidates])
        nonzero = np.flatnonzero(weights[:-1])
        return SparseModel(float(weights[-1]), candidates[nonzero], weights[nonzero])

    def _weights(self, z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """Compute weights from FTRL state. The last is the intercept, which has no L1 penalty."""
        penalty = np.append(self.l1 + self.l1_per_norm * norm[:-1], 0)
        soft_thresholded = z - np.clip(z, -penalty, penalty)
        return -soft_thresholded / ((self.beta + norm) / self.alpha + self.l2)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    epochs: int = 3,
    learner: FtrlProximal = FtrlProximal(),
) -> SparseModel:
    """Fit a model of ``labels.toxic`` on the full text of up to ``max_examples`` labelled docs.

    Executors hash the features, which are streamed to the learner one partition at a time. Null ids
    and labels are dropped, and ids are deduplicated. With no examples, every score is 0.5.
    """

    def count_features(feature_indices: Sequences) -> Sequences:
        distinct, counts = feature_indices.counted()
        return Sequences(
            np.column_stack([distinct.values, counts.astype("<i4")]), distinct.offsets
        )

    def encode_features(texts: list[bytes]) -> pa.Array:
        counts_by_type = map(count_features, hashed_features(texts))
        return pa.array(map(b"".join, zip(*counts_by_type)), pa.binary())

    sample = sample_labelled_examples(docs, labels, "toxic", max_examples)
    examples = checkpoint_to_parquet(
        sample.select(
            "draw",
            "target",
            make_text_udf(encode_features, "binary")("text").alias("x"),
        )
    )
    ordered = examples.orderBy("draw")
    return learner.fit(
        (*np.frombuffer(row.x, "<i4").reshape(-1, 2).T, row.target)
        for _ in range(epochs)
        for row in ordered.toLocalIterator(prefetchPartitions=True)
    )


def toxicity_score(
    spark: SparkSession, model: SparseModel, text: Column | str = "text"
) -> Column:
    """Return the probability, from 0 to 1, that a text is toxic.

    Counts are not normalized by length, so a long text cannot dilute an insult, and a repeated
    insult weighs more than a single one. The score depends only on the full text, so duplicate
    rows get the same score and other columns are ignored. A null text is scored as an empty one.
    """
    broadcast_model = spark.sparkContext.broadcast(
        (model.intercept, model.features, model.weights)
    )

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        intercept, features, weights = broadcast_model.value
        has_weight = np.zeros(FEATURE_COUNT, np.bool_)
        has_weight[features] = True

        def weighted_sum(feature_indices: Sequences) -> np.ndarray:
            matched, counts = feature_indices.where(
                has_weight[feature_indices.values]
            ).counted()
            return matched.sums(
                weights[features.searchsorted(matched.values)] * feature_values(counts)
            )

        def log_odds(texts: list[bytes]) -> np.ndarray:
            return intercept + sum(map(weighted_sum, hashed_features(texts)))

        for texts in batches:
            yield pa.array(
                logistic(
                    np.concatenate(
                        [log_odds(batch) for batch in iter_text_batches(texts)]
                    )
                )
            )

    return score(text)
