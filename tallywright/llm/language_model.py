"""Train a probabilistic suffix tree on a full corpus and score texts with it.

Training counts all words, then successively longer n-grams whose parts are frequent. The vocabulary
and tree share one table of unbounded size. The most frequent n-grams are broadcast and the rest are
looked up through a shuffle, so the broadcast size does not affect scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywright.llm.columns import unique_column_name
from tallywright.llm.grams import (
    NgramCursor,
    count_next_order_ngrams,
    count_words,
    build_bloom_filter,
    tokenize,
)
from tallywright.llm.lookups import sum_matches
from tallywright.llm.steps import (
    interim_steps,
    release_finished_steps,
    checkpoint_to_parquet,
)
from tallywright.llm.suffix_tree import build_suffix_tree
from tallywright.llm.words import Sequences, iter_text_batches

# Additive smoothing at the root, applied to every word and to one out-of-vocabulary token.
_PSEUDO_COUNT = 0.5
# Terms that each n-gram occurrence contributes to its text's totals.
_AMOUNTS = ["known", "over_unknown", "lift"]
_PARTIAL_SCORE = (
    "struct<n_tokens: bigint, known: double, over_unknown: double, lift: double,"
    " rare: array<bigint>>"
)
# An n-gram is several times the size of a stored token, and larger corpora have more frequent
# n-grams per token. Work is split into passes that each shuffle about this many per corpus token.
_COUNTED_PER_TOKEN = 0.5
_LOOKED_UP_PER_TOKEN = 0.25
_MIN_TOKENS_PER_PASS = 1 << 23
_MIN_BYTES_PER_PASS = 1 << 26


@dataclass(frozen=True)
class SuffixTreeModel:
    """A trained model, backed by a table of all words and the tree's higher-order n-grams."""

    grams: DataFrame
    train_tokens: int
    smoothed_tokens: float
    max_context: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_context: int = 3,
        min_count: int = 8,
        discount: float = 0.75,
        min_divergence: float = 2.0,
    ) -> SuffixTreeModel:
        """Train on all texts, untruncated. Tokens are ASCII-lowercased words plus an end token.

        A context of up to ``max_context`` words, and a word following it, must occur ``min_count``
        times to get its own estimate, regardless of corpus size.
        Null text is treated as empty, duplicate rows are all counted, and other columns are ignored.
        Empty input gives an empty vocabulary and a log probability of 0 for every text.
        """
        if not 0 < discount < min_count:
            raise ValueError("The discount must lie between 0 and min_count")
        texts = docs.select("text")
        with interim_steps(docs.sparkSession) as checkpoint:
            vocabulary = checkpoint(count_words(texts))
            num_tokens, vocab_size = vocabulary.selectExpr(
                "zeroifnull(sum(n))", "count(*)"
            ).first()

            levels = [vocabulary.where(F.col("n") >= min_count)]
            filters = []
            for _ in range(max_context):
                filters.append(build_bloom_filter(levels[-1]))
                num_passes = _num_counting_passes(levels[-1], num_tokens)
                pass_counts = [
                    checkpoint(
                        count_next_order_ngrams(
                            texts, filters, num_tokens, min_count, pass_idx, num_passes
                        )
                    )
                    for pass_idx in range(num_passes)
                ]
                levels.append(reduce(DataFrame.union, pass_counts))

            smoothed_tokens = num_tokens + _PSEUDO_COUNT * (vocab_size + 1)
            probability = (F.col("n") + _PSEUDO_COUNT) / smoothed_tokens
            root = vocabulary.withColumn("probability", probability)
            ngrams = build_suffix_tree(root, levels[1:], discount, min_divergence)
        return cls(ngrams, num_tokens, smoothed_tokens, max_context)

    def score(self, docs: DataFrame, max_broadcast_grams: int = 1_000_000) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        ``score`` is the log10 probability of the full text under the tree; ``base_score`` uses only
        the root (unigram) model. ``n_known`` counts in-vocabulary tokens. Null or empty text is a
        single end token. Rows are scored independently, regardless of id, and empty input gives
        empty output. ``max_broadcast_grams`` trades memory for shuffle size without affecting
        results. A large corpus is scanned several times, so ``docs`` must be deterministic.
        """
        head = _most_frequent_ngrams(self.grams, max_broadcast_grams)
        bloom_filter = build_bloom_filter(self.grams.where("NOT is_word"))
        partial_score = self._partial_score(F.col("text"), head, bloom_filter)
        num_passes = self._scoring_passes(docs, head, bloom_filter)
        pass_idx = F.pmod(F.xxhash64("text"), F.lit(num_passes))
        splits = (
            [docs.where(pass_idx == i) for i in range(num_passes)]
            if num_passes > 1
            else [docs]
        )
        return reduce(
            DataFrame.union, [self._scored(split, partial_score) for split in splits]
        )

    def _scoring_passes(
        self, docs: DataFrame, head: DataFrame, bloom_filter: np.ndarray
    ) -> int:
        """Estimate the number of scoring passes, assuming the training corpus's lookup rate."""
        rare_rate = _occurrences_per_token(
            self.grams, self.train_tokens
        ) - _occurrences_per_token(head, self.train_tokens)
        false_positive_rate = (
            np.unpackbits(bloom_filter[:4096].view(np.uint8)).mean() ** 2
        )
        lookup_rate = min(
            rare_rate + self.max_context * false_positive_rate, self.max_context + 1
        )
        if lookup_rate <= _LOOKED_UP_PER_TOKEN:
            return 1
        num_bytes = docs.selectExpr("zeroifnull(sum(octet_length(text)))").first()[0]
        return min(
            math.ceil(lookup_rate / _LOOKED_UP_PER_TOKEN),
            num_bytes // _MIN_BYTES_PER_PASS + 1,
        )

    def _scored(self, docs: DataFrame, partial_score: Column) -> DataFrame:
        """Add the non-broadcast n-gram terms to the partial scores and checkpoint the result."""
        row_col, partial_col, lookup_col = (
            unique_column_name(docs, name) for name in ("row", "partial", "looked_up")
        )
        partial = F.col(partial_col)
        lookup = F.col(lookup_col)
        known, over_unknown, lift = (
            partial[name] + F.zeroifnull(lookup[name]) for name in _AMOUNTS
        )
        oov_baseline = partial["n_tokens"] * math.log10(
            _PSEUDO_COUNT / self.smoothed_tokens
        )
        scores = {
            "n_tokens": partial["n_tokens"],
            "n_known": known.cast("bigint"),
            "base_score": oov_baseline + over_unknown,
            "score": oov_baseline + over_unknown + lift,
        }

        release_finished_steps(docs.sparkSession)
        with interim_steps(docs.sparkSession) as checkpoint:
            partially_scored = docs.withColumn(partial_col, partial_score).drop("text")
            staged = checkpoint(
                partially_scored.withColumn(row_col, F.monotonically_increasing_id())
            )
            rare_keys = staged.select(
                F.col(row_col).alias("row"), partial["rare"].alias("keys")
            )
            rare_sums = sum_matches(rare_keys, _ngram_score_terms(self.grams)).select(
                F.col("row").alias(row_col), F.struct(*_AMOUNTS).alias(lookup_col)
            )
            scored = staged.join(rare_sums, row_col, "left").withColumns(scores)
            return checkpoint_to_parquet(scored.drop(row_col, partial_col, lookup_col))

    def _partial_score(
        self, text: Column, head: DataFrame, bloom_filter: np.ndarray
    ) -> Column:
        """Score a text's broadcast n-grams and collect the remaining candidate keys for lookup."""
        head_terms = _ngram_score_terms(head).toArrow()
        # Append a zero sentinel to each column, so a missing key (index -1) contributes nothing.
        columns = {name: np.append(head_terms[name].to_numpy(), 0) for name in _AMOUNTS}
        tables = head_terms["key"].to_numpy(), columns, bloom_filter
        broadcast_tables = self.grams.sparkSession.sparkContext.broadcast(tables)
        max_order = self.max_context + 1

        @F.arrow_udf(_PARTIAL_SCORE)
        def walk_tree(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            head_keys, terms, ngram_filter = broadcast_tables.value
            index = pd.Index(head_keys, copy=False)

            def score_batch(texts: list[bytes]) -> pa.Array:
                tokens = tokenize(texts)
                cursor = NgramCursor(tokens)
                rare_positions = []
                rare_keys = []
                totals = {name: np.zeros(len(texts)) for name in _AMOUNTS}
                for context_length in range(max_order):
                    if context_length:
                        # Pruning keeps an n-gram's suffix, but not always its context.
                        cursor.extend(any_context=True)
                        cursor.narrow(ngram_filter)
                    positions = cursor.places
                    candidates = Sequences(
                        cursor.keys[positions],
                        np.searchsorted(positions, tokens.offsets),
                    )
                    head_indices = index.get_indexer(candidates.values)
                    for name in ["lift"] if context_length else _AMOUNTS:
                        totals[name] += candidates.sums(terms[name][head_indices])
                    missing = np.flatnonzero(head_indices < 0)
                    rare_positions.append(positions[missing])
                    rare_keys.append(candidates.values[missing])
                positions = np.concatenate(rare_positions)
                keys = np.concatenate(rare_keys)
                order = np.argsort(positions, kind="stable")
                rare = Sequences(
                    keys[order], np.searchsorted(positions[order], tokens.offsets)
                )
                sums = map(pa.array, [tokens.sizes, *totals.values()])
                field_names = ["n_tokens", *_AMOUNTS, "rare"]
                return pa.StructArray.from_arrays([*sums, rare.to_arrow()], field_names)

            for texts in batches:
                yield pa.concat_arrays(
                    [score_batch(chunk) for chunk in iter_text_batches(texts)]
                )

        return walk_tree(text)


def _num_counting_passes(lower_order_ngrams: DataFrame, tokens: int) -> int:
    """Return the number of passes needed to count extensions of the given frequent n-grams."""
    if tokens < _MIN_TOKENS_PER_PASS:
        return 1
    return max(
        math.ceil(
            _occurrences_per_token(lower_order_ngrams, tokens) / _COUNTED_PER_TOKEN
        ),
        1,
    )


def _occurrences_per_token(ngrams: DataFrame, tokens: int) -> float:
    """Return the total n-gram occurrences divided by the number of training tokens."""
    return ngrams.selectExpr("zeroifnull(sum(n))").first()[0] / max(tokens, 1)


def _ngram_score_terms(ngrams: DataFrame) -> DataFrame:
    """Return ``key`` and the ``_AMOUNTS`` score terms for each n-gram."""
    known = F.col("is_word").cast("double")
    over_unknown = known * F.log10(F.col("n") / _PSEUDO_COUNT + 1)
    return ngrams.select(
        "key", known.alias("known"), over_unknown.alias("over_unknown"), "lift"
    )


def _most_frequent_ngrams(ngrams: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent n-grams, excluding ties that span the cutoff."""
    for frequency, num_ngrams in sorted(
        ngrams.groupBy("n").count().collect(), reverse=True
    ):
        limit -= num_ngrams
        if limit < 0:
            return ngrams.where(F.col("n") > frequency)
    return ngrams
