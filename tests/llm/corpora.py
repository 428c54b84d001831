"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "record",
    "runs",
    "place",
    "outcome",
    "node",
    "root",
    "key",
    "_salt",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "a b   É é 😀\x00",
    "x" * 5000,
    "\n\na\n",
]


def create_df_with_conflicting_columns(frame, schema: str, rows: Iterable[tuple]):
    """Create a DataFrame with ``CONFLICTING_COLUMNS`` appended, each holding its own name."""
    extra_fields = "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    return frame(schema + extra_fields, [(*row, *CONFLICTING_COLUMNS) for row in rows])


def assert_conflicting_columns_preserved(rows) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate sentences of random words."""
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(vocabulary)}" + "." * (i % 9 == 8 or i == num_words - 1)
        for i in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[bytes]:
    """Split the text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table without Spark."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def write_rows(data_dir: Path, table: str, rows: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{table}.parquet")
