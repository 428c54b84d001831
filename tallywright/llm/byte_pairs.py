"""Byte-level BPE encoding and decoding with tiktoken and a local merge ranks file."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.udf import UserDefinedFunction

from tallywright.llm.words import iter_text_batches

# Pre-tokenization pattern for the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Boundaries that no SPLIT_PATTERN match can span: non-whitespace followed by whitespace, and a
# letter or digit followed by punctuation. Letters are limited to Latin, kana and common Han, which
# are classified consistently across Unicode versions.
_SAFE_BOUNDARY = regex.compile(
    r"(?<=\P{White_Space})(?=[ \t\r\n])|(?<=[0-9A-Za-zぁ-ゖ一-龥])(?=\p{P})"
)
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class BytePairCodec:
    """Column functions for BPE encoding and decoding. Special tokens are treated as plain text.

    Rows are processed independently, so duplicates get the same result regardless of other columns.
    """

    ranks: Broadcast[dict[bytes, int]]
    chunk_chars: int = 50_000

    @classmethod
    def from_rank_file(
        cls, spark: SparkSession, path: str | PathLike, **options
    ) -> BytePairCodec:
        """Load a codec from a file with one base64 token and its rank per line.

        The ranks are broadcast, so executors do not need the file. Token ids use more memory than
        their text, so this also caps Arrow batches at 4 MB unless the session already sets a limit.
        """
        if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
            spark.conf.set(_BATCH_BYTES_CONF_KEY, "4m")
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, entries)
        }
        return cls(spark.sparkContext.broadcast(ranks), **options)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as ``array<int>`` token ids. Null or empty text gives an empty array.

        Long texts are chunked only at boundaries that cannot affect tokenization. Invalid UTF-8
        bytes are encoded as the replacement character.
        """
        # Mark the UDF nondeterministic so that Spark does not re-evaluate it for every reference.
        return self._in_tasks(Tokenizer.encode_all, "array<int>").asNondeterministic()(
            text
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to raw bytes, which preserves partial multi-byte characters.

        Null ids produce no bytes. An out-of-vocabulary id fails the job.
        """
        return self._in_tasks(Tokenizer.decode_all, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and ``decoded`` bytes, using a single Python worker."""

        def encode_and_decode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
            ids = tokenizer.encode_all(texts)
            return pa.StructArray.from_arrays(
                [ids, tokenizer.decode_all(ids)], ["ids", "decoded"]
            )

        return self._in_tasks(
            encode_and_decode, "struct<ids: array<int>, decoded: binary>"
        )(text)

    def _in_tasks(
        self, convert: Callable[[Tokenizer, pa.Array], pa.Array], return_type: str
    ) -> UserDefinedFunction:
        def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = Tokenizer(self.ranks.value, self.chunk_chars)
            for batch in batches:
                yield convert(tokenizer, batch)

        return F.arrow_udf(convert_batches, return_type)


class Tokenizer:
    """Executor-side tiktoken wrapper that encodes and decodes texts of any length."""

    def __init__(self, ranks: dict[bytes, int], chunk_chars: int):
        self._ranks = ranks
        self._chunk_chars = chunk_chars
        self._splitting = _build_encoding(ranks, SPLIT_PATTERN)

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids."""
        chunks = split_at_safe_boundaries(text, self._chunk_chars)
        return np.concatenate(
            [np.array(self._ids(chunk), np.int32) for chunk in chunks]
        )

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        strings = (
            raw.decode(errors="replace")
            for batch in iter_text_batches(texts)
            for raw in batch
        )
        return pa.array(map(self.encode, strings), pa.list_(pa.int32()))

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        rows = (
            row.values.drop_null().to_numpy().tolist() for row in id_lists.fill_null([])
        )
        return pa.array(map(self._splitting.decode_bytes, rows), pa.binary())

    def _ids(self, chunk: str) -> list[int]:
        if len(chunk) <= 2 * self._chunk_chars:
            return self._splitting.encode_ordinary(chunk)
        # Pre-tokenize in Python, as a very long match overflows tiktoken's regex engine stack.
        pieces = regex.findall(SPLIT_PATTERN, chunk)
        return [
            token
            for piece in pieces
            for token in self._not_splitting.encode_ordinary(piece)
        ]

    @cached_property
    def _not_splitting(self) -> tiktoken.Encoding:
        return _build_encoding(self._ranks, r"(?s).+")


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split a text at the first safe boundary after every ``chunk_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _build_encoding(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
