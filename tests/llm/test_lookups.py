import random

import pytest

from tallywright.llm import lookups
from tests.support import assert_same_rows

KEY_LISTS_SCHEMA = "row bigint, keys array<bigint>"
LOOKUP_SCHEMA = "key bigint, one double, weight double"


@pytest.mark.parametrize("at_once", [7, 500_000])
def test_sums_match_dict_lookup(frame, monkeypatch, at_once):
    monkeypatch.setattr(lookups, "_KEYS_AT_ONCE", at_once)
    monkeypatch.setattr(lookups, "_ENTRIES_PER_BUCKET", 5)
    rng = random.Random(0)
    keys = [
        0,
        -1,
        -(2**63),
        2**63 - 1,
        *(rng.getrandbits(64) - 2**63 for _ in range(96)),
    ]
    weights = {key: rng.random() for key in keys[:50]}
    row_ids = [*range(2000, 2100), *range(1 << 33, (1 << 33) + 100)]
    key_lists = [
        (row_id, rng.choices(keys, k=rng.choice([0, 1, 40]))) for row_id in row_ids
    ]
    matched_weights = {
        row_id: [weights[key] for key in row_keys if key in weights]
        for row_id, row_keys in key_lists
    }

    lookup_df = frame(
        LOOKUP_SCHEMA, [(key, 1.0, weight) for key, weight in weights.items()]
    )
    expected = [
        (row_id, float(len(values)), sum(values))
        for row_id, values in matched_weights.items()
        if values
    ]
    assert_same_rows(
        lookups.sum_matches(frame(KEY_LISTS_SCHEMA, key_lists), lookup_df), expected
    )


def test_returns_no_rows_when_no_keys_match(frame):
    key_lists_df = frame(KEY_LISTS_SCHEMA, [(0, [1, 2]), (1, [])])
    lookup_df = frame(LOOKUP_SCHEMA, [(3, 1.0, 1.0)])
    for left_df, right_df in [
        (key_lists_df, lookup_df),
        (frame(KEY_LISTS_SCHEMA, []), lookup_df),
        (key_lists_df, frame(LOOKUP_SCHEMA, [])),
    ]:
        assert lookups.sum_matches(left_df, right_df).collect() == []
