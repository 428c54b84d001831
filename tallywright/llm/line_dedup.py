"""Deduplicate runs of lines using a suffix array. No Python runs on executors.

A unique line cannot be part of a duplicate run, so the suffix array indexes only the spans of
repeated lines between unique ones. Identical spans are deduplicated before indexing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywright.llm.columns import WORD_PATTERN, let, unique_column_name
from tallywright.llm.groups import SaltedGroups
from tallywright.llm.steps import checkpoint_to_parquet
from tallywright.llm.suffix_array import SuffixArray, with_sparse_rank
from tallywright.operators.reshape import aggregate

_DOCUMENT_KEY = ["document", "version"]
_MAX_ID = 2**63 - 1
_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
_MIN_WORDLESS_CHARS = 40


def remove_repeated_runs(docs: DataFrame, min_chars: int | None = None) -> DataFrame:
    """Remove from ``text`` each run of lines that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id`` and then line number, so the first is always kept and
    duplicates within a document are removed too. Runs are maximal and never cross documents.
    A duplicate run is removed if it contains a letter or digit, or has at least 40 characters, so
    a closing brace or blank line is removed only as part of a longer run. If ``min_chars`` is set,
    that minimum length is the only criterion. Lines are split on ``\\n`` and compared exactly.

    Adds ``n_lines``, ``n_removed_lines`` and ``removed_runs``, which lists each run's zero-based
    ``start`` (inclusive) and ``stop`` (exclusive). All rows are kept, even if their text is emptied.

    Null text stays null and has no lines; empty text is one blank line. Texts are never truncated.
    Rows with the same id and text are treated as one document and get the same result. Null ids
    sort last, and ties on id are broken by a hash of the text. Empty input gives empty output.
    """
    runs_col = unique_column_name(docs, "runs")
    output_cols = {
        "text": _text_without_runs(F.col(runs_col)),
        "n_lines": F.zeroifnull(F.regexp_count("text", F.lit("\n")) + 1).cast("bigint"),
        "n_removed_lines": _count_covered_lines(F.col(runs_col)).cast("bigint"),
        "removed_runs": F.col(runs_col),
    }
    return (
        _with_duplicate_runs(docs, runs_col, min_chars)
        .withColumns(output_cols)
        .drop(runs_col)
    )


def drop_repeated_runs(docs: DataFrame, min_chars: int | None = None) -> DataFrame:
    """Like ``remove_repeated_runs``, but adds no columns and drops texts that lose every word."""
    runs_col = unique_column_name(docs, "runs")
    deduplicated = _with_duplicate_runs(docs, runs_col, min_chars).withColumn(
        "text", _text_without_runs(F.col(runs_col))
    )
    return deduplicated.where(
        (F.size(runs_col) == 0) | F.col("text").rlike(WORD_PATTERN)
    ).drop(runs_col)


def _with_duplicate_runs(
    docs: DataFrame, runs_col: str, min_chars: int | None
) -> DataFrame:
    """Add ``runs_col``, a sorted array of the runs to remove from each document."""
    spans = F.sort_array(F.collect_list(F.struct("start", "stop")))
    runs_by_doc = checkpoint_to_parquet(
        aggregate(_find_duplicate_runs(docs, min_chars), _DOCUMENT_KEY, spans=spans)
    )
    join_condition = [
        F.col(runs_col)[key] == value for key, value in _document_key_columns().items()
    ]
    joined = docs.join(
        runs_by_doc.select(F.struct("*").alias(runs_col)), join_condition, "left"
    )
    return joined.withColumn(runs_col, F.coalesce(F.col(runs_col)["spans"], F.array()))


def _document_key_columns() -> dict[str, Column]:
    """Return key columns that identify and order documents, even with null or duplicate ids."""
    document = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID))
    return {"document": document, "version": F.xxhash64("text")}


def _find_duplicate_runs(docs: DataFrame, min_chars: int | None) -> DataFrame:
    """Return the maximal runs to remove, as ``[start, stop)`` line ranges within each document."""
    min_weight = _MIN_WORDLESS_CHARS if min_chars is None else min_chars
    spans = checkpoint_to_parquet(
        _find_repeated_spans(docs, worded_chars=min_weight if min_chars is None else 0)
    )
    span_groups = SaltedGroups(spans, ["lines"], spread_by=["place"])
    first_occurrences = checkpoint_to_parquet(
        span_groups.agg(first_place=F.min("place"))
    )
    full_duplicates = (
        span_groups.attach(first_occurrences)
        .where("place <> first_place")
        .selectExpr(
            "place.*",
            "place.start + size(lines) AS stop",
            "aggregate(lines.chars, 0L, (total, chars) -> total + chars) AS weight",
        )
    )

    ordered_lines = first_occurrences.orderBy("first_place").select(
        "first_place", "lines", F.posexplode("lines")
    )
    symbols = checkpoint_to_parquet(
        ordered_lines.selectExpr(
            "monotonically_increasing_id() AS position",
            "size(lines) - pos AS remaining",
            "col.line_id AS rank",
            "bigint(col.chars) AS weight",
            "first_place.document",
            "first_place.version",
            "first_place.start + pos AS start",
        )
    )
    suffix_array = SuffixArray.build(
        symbols.select("position", "remaining", "rank", "weight")
    )
    partial_duplicates = (
        suffix_array.longest_earlier_matches()
        .join(symbols.select("position", *_DOCUMENT_KEY, "start"), "position")
        .selectExpr(*_DOCUMENT_KEY, "start", "start + matched AS stop", "weight")
    )
    # Keep only the longest match per end line, since the shorter ones are its suffixes.
    duplicates = full_duplicates.unionByName(partial_duplicates).where(
        F.col("weight") >= min_weight
    )
    return aggregate(duplicates, [*_DOCUMENT_KEY, "stop"], start=F.min("start"))


def _find_repeated_spans(docs: DataFrame, worded_chars: int) -> DataFrame:
    """Return the location (``place``) and ``lines`` of each contiguous span of non-unique lines.

    Lines are identified by a 128-bit hash, so their text is never shuffled. A line containing a
    letter or digit counts as at least ``worded_chars`` characters.
    """
    keyed_docs = docs.select("doc_id", "text").withColumns(_document_key_columns())
    lines = keyed_docs.select(*_DOCUMENT_KEY, F.posexplode(F.split("text", "\n")))
    is_short_text = (F.length("col") < worded_chars) & F.col("col").rlike(
        _LETTER_OR_DIGIT
    )
    chars = F.when(is_short_text, worded_chars).otherwise(F.length("col"))
    occurrences = lines.withColumn("chars", chars).selectExpr(
        *_DOCUMENT_KEY,
        "pos AS line",
        "chars",
        "xxhash64(1, col) AS high",
        "xxhash64(2, col) AS low",
    )
    line_groups = SaltedGroups(
        occurrences, ["high", "low"], spread_by=[*_DOCUMENT_KEY, "line"]
    )
    repeated = line_groups.agg(copies=F.count("*")).where("copies > 1")
    lines_with_ids = line_groups.attach(
        with_sparse_rank(repeated, ["high", "low"], "line_id")
    )

    entries = F.sort_array(F.collect_set(F.struct("line", "line_id", "chars")))
    by_document = aggregate(lines_with_ids, _DOCUMENT_KEY, entries=entries)
    # Gaps and islands: line number minus array index is constant within a contiguous span.
    exploded = by_document.select(*_DOCUMENT_KEY, F.posexplode("entries"))
    span_key = [*_DOCUMENT_KEY, F.col("col.line") - F.col("pos")]
    return aggregate(
        exploded, span_key, entries=F.sort_array(F.collect_list("col"))
    ).selectExpr(
        "struct(document, version, entries[0].line AS start) AS place",
        "transform(entries, e -> struct(e.line_id AS line_id, e.chars AS chars)) AS lines",
    )


def _text_without_runs(runs: Column) -> Column:
    """Remove the lines covered by ``runs``. Runs may overlap, but starts and stops must ascend."""

    def join_remaining_lines(lines: Column) -> Column:
        def get_gap_before(run_idx: Column) -> Column:
            start = F.coalesce(F.get(runs, run_idx - 1)["stop"], F.lit(0))
            stop = F.coalesce(F.get(runs, run_idx)["start"], F.size(lines))
            return F.when(stop > start, F.sequence(start, stop - 1)).otherwise(
                F.array()
            )

        line_indices = F.flatten(
            F.transform(F.sequence(F.lit(0), F.size(runs)), get_gap_before)
        )
        return F.array_join(F.transform(line_indices, lambda idx: lines[idx]), "\n")

    return F.when(
        F.size(runs) > 0, let(F.split("text", "\n"), join_remaining_lines)
    ).otherwise(F.col("text"))


def _count_covered_lines(runs: Column) -> Column:
    def count_non_overlapping(run: Column, idx: Column) -> Column:
        return run["stop"] - F.greatest(run["start"], F.get(runs, idx - 1)["stop"])

    return F.aggregate(
        F.transform(runs, count_non_overlapping), F.lit(0), lambda acc, n: acc + n
    )
