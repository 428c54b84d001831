import hashlib
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallywright.llm import jobs
from tallywright.llm.byte_pairs import (
    SPLIT_PATTERN,
    Tokenizer,
    split_at_safe_boundaries,
)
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

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    "\u0085",
    "\x1c",
    "'",
    "s",
    "ll",
    "a",
    "7",
    ".",
    "語",
    "。",
    "😀",
]


@pytest.fixture(scope="module")
def codec(spark):
    return jobs.load_codec(spark)


@pytest.fixture(scope="module")
def library(codec):
    ranks = codec.ranks.value
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=500)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    st.integers(1, 5),
)
def test_split_at_safe_boundaries_preserves_token_ids(library, text, chunk_chars):
    chunks = list(split_at_safe_boundaries(text, chunk_chars))
    assert "".join(chunks) == text
    assert sum(map(library.encode_ordinary, chunks), []) == library.encode_ordinary(
        text
    )


def test_encode_matches_tiktoken_without_safe_boundaries(codec, library):
    text = "a" + " " * 500 + "\x1c\u0085ж7" * 200 + "\n" * 300 + "end"
    token_ids = Tokenizer(codec.ranks.value, chunk_chars=50).encode(text)
    assert token_ids.tolist() == library.encode_ordinary(text)


def test_round_trip_job_digests_match_tiktoken(spark, library, small_dir, tmp_path):
    texts = [row["text"] for row in read_rows(small_dir, "documents")]
    texts += [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        generate_text(0, 60_000),
        "漢字。" * 40_000,
    ]
    rows = [*enumerate(texts), (None, "a"), (None, "a")]
    write_rows(tmp_path, "documents", [{"doc_id": i, "text": text} for i, text in rows])
    expected = []
    for doc_id, text in rows:
        ids = library.encode_ordinary(text or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(x).hexdigest() for x in payloads))
        )
    assert_same_rows(jobs.token_round_trip(spark, str(tmp_path)), expected)


def test_decode_returns_raw_bytes_for_split_character_and_long_whitespace(frame, codec):
    texts = ["𓀀", " " * 1_200_000 + "a"]
    docs = create_df_with_conflicting_columns(frame, DOCS_SCHEMA, enumerate(texts))
    encoded = docs.withColumn("ids", codec.encode("text"))
    slices = {"head": F.slice("ids", 1, 1), "tail": F.slice("ids", 2, F.size("ids"))}
    actual = encoded.withColumns(
        {name: codec.decode(ids) for name, ids in slices.items()}
    ).collect()
    assert [(row.head + row.tail).decode() for row in actual] == texts
    assert 0 < len(actual[0].head) < 4
    assert_conflicting_columns_preserved(actual)


def test_codec_handles_empty_input_and_null_token_ids(frame, codec):
    assert frame(DOCS_SCHEMA, []).select(codec.encode("text")).collect() == []
    assert (
        frame("ids array<int>", [(None,)]).select(codec.decode("ids")).first()[0] == b""
    )
