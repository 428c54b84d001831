from itertools import combinations

import numpy as np
import pytest

from tallywright.llm import jobs, sql
from tallywright.llm.minhash import MinHash
from tallywright.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    replace_random_words,
    generate_text,
    find_connected_components,
    create_df_with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, run_sql

TRIGRAM_MINHASH = MinHash(shingle_words=3, threshold=0.85)


def extract_trigrams(text):
    words = split_words(text)
    return {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words}


def make_numbered_text(start, stop):
    return " ".join(f"n{number}" for number in range(start, stop))


def test_groups_match_brute_force_on_skewed_buckets_and_edge_cases(frame):
    base_text = generate_text(0, 120)
    long_text = generate_text(1, 30_000)
    edit_chain = [generate_text(2, 100)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    # The lowest-ID documents are too dissimilar to connect the rest, forcing tiled comparisons.
    texts = [replace_random_words(base_text, seed, 5) for seed in range(40)]
    texts += [
        replace_random_words(base_text, seed, seed % 4) for seed in range(100, 160)
    ]
    texts += [
        *edit_chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "É",
        "é",
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 0, 200),
        long_text[:50_000] + generate_text(3, 20_000),
    ]
    # A Jaccard similarity of 17/20 is exactly at the threshold; 16/19 is just below it.
    texts += [
        make_numbered_text(0, 22),
        make_numbered_text(0, 19),
        make_numbered_text(100, 121),
        make_numbered_text(100, 118),
    ]
    rows = [
        *enumerate(texts, -5),
        (None, base_text),
        (900, generate_text(4, 30)),
        (900, generate_text(4, 30)),
    ]
    rows += [
        (901, generate_text(5, 30)),
        (902, generate_text(5, 30)),
        (902, generate_text(6, 30)),
        (903, generate_text(6, 30)),
    ]

    shingle_sets = [(doc_id, extract_trigrams(text)) for doc_id, text in rows]
    sets_with_id = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None
    ]
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(sets_with_id, 2)
        if a and 100 * (n_shared := len(a & b)) >= 85 * (len(a) + len(b) - n_shared)
    ]
    components = find_connected_components(
        [doc_id for doc_id, _ in sets_with_id], edges
    ) | {None: None}
    result_df = near_duplicate_groups(
        create_df_with_conflicting_columns(frame, DOCS_SCHEMA, rows),
        TRIGRAM_MINHASH,
        block_size=8,
    )
    assert_same_rows(
        result_df,
        [
            (i, len(shingles), components[i], components[i] == i)
            for i, shingles in shingle_sets
        ],
    )


def test_job_matches_sql(spark, medium_dir):
    result_rows = jobs.near_duplicate_documents(spark, medium_dir).collect()
    edges = run_sql(medium_dir, sql.SIMILAR_DOCUMENT_PAIRS).fetchall()
    components = {row.doc_id: row.component_id for row in result_rows}
    assert edges and components == find_connected_components(components, edges)


def test_keeps_one_document_per_group(frame):
    text = generate_text(0, 300)
    rows = [
        (3, text),
        (1, replace_random_words(text, 0, 1)),
        (2, "b"),
        (2, "a"),
        (2, "a"),
    ]
    rows += [(4, None), (None, text)]
    deduped_rows = drop_near_duplicates(
        create_df_with_conflicting_columns(frame, DOCS_SCHEMA, rows)
    ).collect()
    assert_same_rows(
        [row[:2] for row in deduped_rows], [rows[1], (2, "a"), (4, None), (None, text)]
    )
    assert_conflicting_columns_preserved(deduped_rows)


def test_empty_input(frame):
    assert drop_near_duplicates(frame(DOCS_SCHEMA, [])).collect() == []


@pytest.mark.parametrize("shift, survivors", [(15, 300), (60, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shift, survivors):
    starts = [
        1000 * pair_index + offset for pair_index in range(300) for offset in (0, shift)
    ]
    sketches = TRIGRAM_MINHASH.sketch(
        [make_numbered_text(start, start + 187).encode() for start in starts]
    )
    signatures = TRIGRAM_MINHASH.unpack(sketches.field("signature").to_pylist())
    pairs = np.arange(600).reshape(-1, 2)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    jaccard = (185 - shift) / (185 + shift)
    assert estimates.mean() == pytest.approx(jaccard, abs=0.01)
    assert estimates.var() == pytest.approx(jaccard * (1 - jaccard) / 256, rel=0.25)
    assert len(TRIGRAM_MINHASH.prune(signatures, np.full(600, 185), pairs)) == survivors


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    likelihood = grid**25 * (1 - grid) ** 7
    expected = likelihood[grid >= 0.85].sum() / likelihood.sum()
    assert TRIGRAM_MINHASH.posterior(32)[25] == pytest.approx(expected, rel=1e-3)


@pytest.mark.parametrize(
    "setting", [{"threshold": 0}, {"threshold": 0.01}, {"shingle_words": 0}]
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        MinHash(**setting)
