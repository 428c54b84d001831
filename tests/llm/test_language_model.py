import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tallywright.llm import grams, jobs, language_model
from tallywright.llm.language_model import SuffixTreeModel
from tallywright.sources.workspace import get_shared_dir
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_text,
    read_rows,
    create_df_with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows

END_TOKEN = b" "


def tokenize(text):
    return [*split_words(text), END_TOKEN]


class ReferenceTreeModel:
    """Reference model with a full distribution per node. ``None`` is the out-of-vocabulary token."""

    def __init__(self, texts, depth=3, min_count=8, discount=0.75, min_divergence=2.0):
        self.depth = depth
        self.after = defaultdict(Counter)
        for text in texts:
            for contexts, token in self.steps(text):
                for context in contexts:
                    self.after[context][token] += 1
        unigrams = self.after[()]
        smoothed_total = unigrams.total() + 0.5 * (len(unigrams) + 1)
        self.nodes = {
            (): {
                word: (unigrams[word] + 0.5) / smoothed_total
                for word in [*unigrams, None]
            }
        }
        self.retained = {()}
        for context in sorted(self.after, key=len)[1:]:
            counts = self.after[context]
            probs = {
                w: (n - discount) / counts.total()
                for w, n in counts.items()
                if n >= min_count
            }
            if probs:
                parent = self.nodes[context[1:]]
                backoff = (1 - sum(probs.values())) / (
                    1 - sum(parent[word] for word in probs)
                )
                node = self.nodes[context] = {
                    w: probs.get(w, backoff * p) for w, p in parent.items()
                }
                assert sum(node.values()) == pytest.approx(1)
                divergence = sum(
                    p * math.log(p / parent[word]) for word, p in node.items()
                )
                if counts.total() * divergence > min_divergence * len(probs):
                    self.retained |= {context[start:] for start in range(len(context))}

    def steps(self, text):
        history = (END_TOKEN,)
        for token in tokenize(text):
            yield [
                history[len(history) - n :]
                for n in range(min(len(history), self.depth), -1, -1)
            ], token
            history = (*history, token)[-3:]

    def scores(self, text):
        n_known = base_score = score = 0
        for contexts, token in self.steps(text):
            word = token if token in self.after[()] else None
            n_known += word is not None
            base_score += math.log10(self.nodes[()][word])
            score += math.log10(
                self.nodes[next(c for c in contexts if c in self.retained)][word]
            )
        return len(tokenize(text)), n_known, base_score, score


def test_scores_match_reference_model(frame):
    rng = random.Random(0)
    phrases = ["a b c d", "e b c f", "A g", "b", "c", "h"]
    texts = [" ".join(rng.choices(phrases, k=rng.randint(1, 9))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 300)]
    reference = ReferenceTreeModel(texts)
    assert (
        b"a",
        b"b",
        b"c",
    ) in reference.retained and reference.retained < reference.nodes.keys()

    model = SuffixTreeModel.fit(
        create_df_with_conflicting_columns(
            frame, DOCS_SCHEMA, [(None, t) for t in texts]
        )
    )
    eval_texts = [*texts, "a b unseen c d", "e b c d", generate_text(1, 100_000)]
    rows = [(i % 50 or None, text) for i, text in enumerate(eval_texts)]
    scored_rows = model.score(
        create_df_with_conflicting_columns(frame, DOCS_SCHEMA, rows)
    ).collect()
    actual = [
        (r.doc_id, r.n_tokens, r.n_known, r.base_score, r.score) for r in scored_rows
    ]
    assert_same_rows(
        actual, [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    )
    assert_conflicting_columns_preserved(scored_rows)


def test_learns_phrase_at_min_count_in_large_corpus(spark, frame):
    filler = spark.range(90).selectExpr("id AS doc_id", "repeat('a ', 100000) AS text")
    phrases = [(1, "p q r s"), (2, "w x y z")]
    model = SuffixTreeModel.fit(
        filler.union(frame(DOCS_SCHEMA, phrases * 7 + phrases[:1]))
    )
    at_min_count, below_min_count = sorted(
        model.score(frame(DOCS_SCHEMA, phrases)).collect()
    )
    assert at_min_count.score == pytest.approx(math.log10(7.25 / 105 * (7.25 / 8) ** 4))
    assert below_min_count.score < -20


@pytest.mark.parametrize("filter_slots", [1, 1 << 22])
def test_scores_are_independent_of_broadcast_limits(frame, monkeypatch, filter_slots):
    monkeypatch.setattr(grams, "_MAX_FILTER_SLOTS", filter_slots)
    texts = [generate_text(seed % 40, 30, vocabulary=12) for seed in range(300)] + [
        generate_text(0, 900)
    ]
    texts += EDGE_CASE_TEXTS * 8
    reference = ReferenceTreeModel(texts)
    model = SuffixTreeModel.fit(frame(DOCS_SCHEMA, [*enumerate(texts)]))
    rows = [*enumerate([*texts, generate_text(99, 500, vocabulary=14)])]
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    for limit in (0, 100):
        assert_same_rows(
            model.score(frame(DOCS_SCHEMA, rows), max_broadcast_grams=limit), expected
        )


def test_rare_ngram_lookup_runs_in_passes_and_retains_only_scores(
    spark, frame, monkeypatch
):
    texts = [
        generate_text(seed % 40, 30, vocabulary=12) for seed in range(320)
    ] + EDGE_CASE_TEXTS
    rows = [*enumerate(texts)]
    keys_per_pass = []
    sum_matches = language_model.sum_matches

    def spy_sum_matches(keys_df, lookup_df):
        keys_per_pass.append(keys_df.selectExpr("sum(size(keys))").first()[0])
        return sum_matches(keys_df, lookup_df)

    monkeypatch.setattr(language_model, "sum_matches", spy_sum_matches)
    total_bytes = sum(len((text or "").encode()) for text in texts)
    monkeypatch.setattr(language_model, "_MIN_BYTES_PER_PASS", total_bytes // 2)
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    existing_dirs = set(shared_dir.glob("scratch-*"))
    scores = SuffixTreeModel.fit(frame(DOCS_SCHEMA, rows)).score(
        frame(DOCS_SCHEMA, rows), max_broadcast_grams=0
    )

    reference = ReferenceTreeModel(texts)
    assert_same_rows(
        scores, [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    )
    assert len(keys_per_pass) == 3 and max(keys_per_pass) < 0.6 * sum(keys_per_pass)
    assert len(set(shared_dir.glob("scratch-*")) - existing_dirs) == 1 + len(
        keys_per_pass
    )


def test_sharded_ngram_counts_are_balanced_and_match_unsharded_counts(frame):
    docs = frame(
        DOCS_SCHEMA,
        [(seed, generate_text(seed, 200, vocabulary=20)) for seed in range(40)],
    )
    filters = [grams.build_bloom_filter(grams.count_words(docs))]
    unsharded = grams.count_next_order_ngrams(docs, filters, 8040, 8).collect()
    shard_0, shard_1 = (
        grams.count_next_order_ngrams(docs, filters, 8040, 8, n, 2).collect()
        for n in (0, 1)
    )
    assert sorted(shard_0 + shard_1) == sorted(unsharded)
    assert max(len(shard_0), len(shard_1)) < 0.6 * len(unsharded)


def test_job_fits_on_training_split_and_beats_unigram_baseline_on_holdout(
    spark, medium_dir
):
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium_dir, "documents")}
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    baseline = ReferenceTreeModel(
        [texts[doc_id] for doc_id in texts.keys() - held_out], depth=0
    )
    actual = jobs.language_model_scores(spark, medium_dir).collect()
    expected = []
    for doc_id, text in texts.items():
        n_tokens, n_known, base_score, _ = baseline.scores(text)
        expected.append(
            (
                doc_id,
                doc_id in held_out,
                n_tokens,
                n_known,
                baseline.after[()].total(),
                base_score,
            )
        )
    assert_same_rows([row[:-1] for row in actual], expected)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_model_handles_empty_training_data(frame):
    model = SuffixTreeModel.fit(frame(DOCS_SCHEMA, []))
    assert model.score(frame(DOCS_SCHEMA, [])).collect() == []
    assert_same_rows(
        model.score(frame(DOCS_SCHEMA, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0)]
    )
