"""Line-level cleaning: remove lines that violate a rule, then flag documents that lost too much.

All logic uses built-in Spark expressions on a single row, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywright.llm.columns import (
    WORD_PATTERN,
    count_matches,
    let,
    extract_matches,
    with_struct_fields,
)

RULES = ("navigation", "boilerplate", "punctuation")

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW_WORDS = 5
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？؟।]"""
_PUNCTUATION_RUN_PATTERN = r"[!?#*$%&|<>=~^+@]{2,}"
_MENU_SEPARATOR_PATTERN = r"[|>»›·•/](?<=\s.)(?=\s|$)"
# Link and button labels that make up an entire line.
_MENU_LABEL_PATTERN = (
    r"(?i)^\W*+(?:home|menu|search|log ?in|sign (?:in|up)|next|previous|read more|share"
    r"|back to top|skip to (?:main )?content)\W*$"
)
# Phrases found in legal, consent and promotional notices.
_BOILERPLATE_PATTERN = (
    r"all rights reserved|copyright (?:©|\(c\)|\d{4})|© ?\d{4}|licensed under|spdx-license"
    r"|privacy policy|terms of (?:use|service)|cookie (?:policy|settings)|uses? cookies"
    r"|enable javascript|subscribe to our|lorem ipsum"
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds for line-level and document-level filtering."""

    # Longer lines are treated as prose, even if they contain a boilerplate phrase.
    max_notice_chars: int = 200
    # Per-word limits on punctuation runs (``!!``, ``###``) and separators (the pipe in ``a | b``).
    max_mark_runs: float = 0.2
    max_menu_separators: float = 0.15
    # Maximum fraction of characters a document can lose and still be kept.
    max_lost_share: float = 0.5
    min_words: int = 10
    max_repeated_percent: int = 20

    def broken_rule(self, line: Column) -> Column:
        """Return the first of ``RULES`` that the line violates, or null. Blank lines pass."""

        def exceeds_rate(pattern: str, max_per_word: float) -> Column:
            n_matches = count_matches(line, pattern)
            return (n_matches > 1) & (
                n_matches > max_per_word * count_matches(line, WORD_PATTERN)
            )

        is_short = F.length(line) <= self.max_notice_chars
        is_menu = line.rlike(_MENU_LABEL_PATTERN) | exceeds_rate(
            _MENU_SEPARATOR_PATTERN, self.max_menu_separators
        )
        has_bad_punctuation = ~line.rlike(_SENTENCE_END_PATTERN) | exceeds_rate(
            _PUNCTUATION_RUN_PATTERN, self.max_mark_runs
        )
        return (
            F.when(~line.rlike(WORD_PATTERN), F.lit(None))
            .when(is_menu, "navigation")
            .when(is_short & F.lower(line).rlike(_BOILERPLATE_PATTERN), "boilerplate")
            .when(has_bad_punctuation, "punctuation")
        )


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add ``clean_text``, the ``kept`` flag and its supporting metrics to every row.

    Input metrics: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain
    a word and duplicate an earlier line) and ``n_repeat_words`` (words in five-word windows that
    occur more than once). ``base_failed`` flags text that is too short or too repetitive.
    Cleaning metrics: ``n_RULE_lines`` for each of ``RULES``, and ``lost_share``.
    A document is kept unless it fails the base checks or exceeds ``max_lost_share``.

    Null text is treated as empty: its metrics are 0 and it is not kept. A metric equal to its
    threshold passes. Texts are never truncated. Rows are evaluated independently, so duplicates get
    the same result and nulls in other columns have no effect. Empty input gives empty output.
    """
    text = F.coalesce("text", F.lit(""))

    def classify_line(line: Column) -> Column:
        return F.struct(line.alias("text"), rules.broken_rule(line).alias("rule"))

    lines = F.transform(F.split(text, "\n"), classify_line)
    metrics_struct = F.struct(
        let(extract_matches(text, WORD_PATTERN), _word_metrics).alias("words"),
        let(lines, _line_metrics).alias("lines"),
    )

    def apply_thresholds(metrics: Column) -> Column:
        n_words = metrics["words"]["n_words"]
        n_repeat_words = metrics["words"]["n_repeat_words"]
        is_repetitive = 100 * n_repeat_words > rules.max_repeated_percent * n_words
        base_failed = (n_words < rules.min_words) | is_repetitive
        cleaning_fields = [
            *(f"n_{rule}_lines" for rule in RULES),
            "lost_share",
            "clean_text",
        ]
        return F.struct(
            n_words.alias("n_words"),
            metrics["words"]["word_chars"].alias("word_chars"),
            count_matches(text, _SYMBOL_PATTERN).alias("n_symbols"),
            metrics["lines"]["n_dup_lines"].alias("n_dup_lines"),
            n_repeat_words.alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (
                ~base_failed & (metrics["lines"]["lost_share"] <= rules.max_lost_share)
            ).alias("kept"),
            *(metrics["lines"][name].alias(name) for name in cleaning_fields),
        )

    return with_struct_fields(docs, let(metrics_struct, apply_thresholds))


def _word_metrics(words: Column) -> Column:
    n_repeat_words = F.when(
        F.size(words) > _REPEAT_WINDOW_WORDS,
        let(_hash_word_windows(words), _count_repeated_window_words),
    )
    return F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        _total_chars(words).alias("word_chars"),
        F.zeroifnull(n_repeat_words).cast("bigint").alias("n_repeat_words"),
    )


def _hash_word_windows(words: Column) -> Column:
    """Return a 64-bit hash of each five-word sliding window."""
    return F.transform(
        F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW_WORDS),
        lambda start: F.xxhash64(
            *(words[start + offset] for offset in range(_REPEAT_WINDOW_WORDS))
        ),
    )


def _count_repeated_window_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows. Sorting keeps the cost near linear."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def equals_neighbour(window: Column, idx: Column) -> Column:
            return window["key"].isin(
                *(F.get(sorted_windows, idx + offset)["key"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_windows, equals_neighbour)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping(start: Column, idx: Column) -> Column:
            return F.least(F.get(starts, idx + 1) - start, F.lit(_REPEAT_WINDOW_WORDS))

        return F.aggregate(
            F.transform(starts, count_non_overlapping), F.lit(0), lambda acc, n: acc + n
        )

    indexed = F.transform(
        windows, lambda key, idx: F.struct(key.alias("key"), idx.alias("start"))
    )
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_duplicates,
        let(let(F.sort_array(indexed), find_duplicate_starts), count_covered_words),
    )


def _line_metrics(lines: Column) -> Column:
    def filter_by_violation(rule: str | None) -> Column:
        return F.filter(lines, lambda line: line["rule"].eqNullSafe(rule))["text"]

    def count_duplicates(values: Column) -> Column:
        return F.size(values) - F.size(F.array_distinct(values))

    lines_with_words = F.filter(lines["text"], lambda line: line.rlike(WORD_PATTERN))
    removed_chars = _total_chars(
        F.filter(lines, lambda line: line["rule"].isNotNull())["text"]
    )
    return F.struct(
        let(lines_with_words, count_duplicates).cast("bigint").alias("n_dup_lines"),
        *(
            F.size(filter_by_violation(rule)).cast("bigint").alias(f"n_{rule}_lines")
            for rule in RULES
        ),
        (removed_chars / F.greatest(_total_chars(lines["text"]), F.lit(1))).alias(
            "lost_share"
        ),
        F.array_join(filter_by_violation(None), "\n").alias("clean_text"),
    )


def _total_chars(texts: Column) -> Column:
    return F.length(F.array_join(texts, "")).cast("bigint")
