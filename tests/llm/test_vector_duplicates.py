import math

import numpy as np
import pytest

from tallywright.llm.binary_codes import BinaryCodes
from tallywright.llm.vector_duplicates import vector_duplicate_groups
from tests.llm.corpora import (
    find_connected_components,
    create_df_with_conflicting_columns,
)
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_vector_duplicates(rows, threshold):
    def normalize_if_valid(vec_id, vector, label):
        if (
            None in (vec_id, vector, label)
            or None in vector
            or not np.isfinite(vector).all()
        ):
            return None
        return np.array(vector) / math.hypot(*vector) if any(vector) else None

    valid_vectors = [
        (i, row[2], u)
        for i, row in enumerate(rows)
        if (u := normalize_if_valid(*row)) is not None
    ]
    edges = [
        (i, j)
        for i, label, a in valid_vectors
        for j, other_label, b in valid_vectors
        if i != j and label == other_label and len(a) == len(b) and a @ b >= threshold
    ]
    ids = [row[0] for row in rows]
    components = find_connected_components(
        set(ids) - {None}, [(ids[i], ids[j]) for i, j in edges]
    )
    degrees = np.bincount([i for i, _ in edges], minlength=len(rows)).tolist()
    return [
        (i, n, components.get(i), components.get(i) == i) for i, n in zip(ids, degrees)
    ]


def test_groups_match_brute_force_across_buckets_tiles_and_edge_cases(frame):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((60, 24))
    # One cluster holds a third of label 1, with cosine similarities on both sides of the threshold.
    skewed_vectors = centroids[[0] * 100 + [*rng.integers(1, 60, 200)]]
    noisy_vectors = skewed_vectors + 0.15 * rng.standard_normal(skewed_vectors.shape)
    labelled_vectors = [(vector, 1) for vector in noisy_vectors.tolist()] + [
        (v, 2) for v in noisy_vectors[90:130].tolist()
    ]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [3.0, 4.0],
    ]
    labelled_vectors += [(vector, 3) for vector in edge_cases * 2] + [
        ([3.0, 4.0], None)
    ] * 2
    labelled_vectors += [
        (v, 3)
        for v in ([3e200, 4e200], [3e-200, 4e-200], [-3.0, -4.0], [3.0, 4.0, 0.0])
    ]
    rows = [(vec_id, *row) for vec_id, row in enumerate(labelled_vectors)]
    rows += [rows[0], rows[0], (None, *labelled_vectors[0])]

    quantizer = BinaryCodes(threshold=0.97)
    assert quantizer.bucket_keys(noisy_vectors, bits=5).shape[1] > 1
    embeddings_df = create_df_with_conflicting_columns(frame, VECTORS_SCHEMA, rows)
    assert_same_rows(
        vector_duplicate_groups(embeddings_df, quantizer, 9),
        brute_force_vector_duplicates(rows, 0.97),
    )


def test_empty_input(frame):
    assert vector_duplicate_groups(frame(VECTORS_SCHEMA, [])).collect() == []


def test_estimates_are_unbiased_and_within_error_bound():
    vector = np.eye(64)[:1]
    query = np.eye(64)[:1] * 0.93 + np.eye(64)[1] * math.sqrt(1 - 0.93**2)
    errors = []
    for seed in range(300):
        quantizer = BinaryCodes(seed=seed)
        encoded = quantizer.encode(vector)
        errors.append(quantizer.estimate(*encoded, query).item() - 0.93)
        assert abs(errors[-1]) < quantizer.margin(*encoded).item()
    assert np.mean(errors) == pytest.approx(0, abs=0.006)


def test_upper_bounds_prune_almost_all_unrelated_pairs():
    vectors = np.random.default_rng(0).standard_normal((1000, 64))
    base_vectors, queries = np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 2
    )
    quantizer = BinaryCodes()
    encoded = quantizer.encode(base_vectors)
    upper_bounds = (
        quantizer.estimate(*encoded, queries) + quantizer.margin(*encoded)[:, None]
    )
    assert (upper_bounds >= quantizer.threshold).mean() < 1e-4
