import random
from os.path import commonprefix

from tallywright.llm.line_dedup import drop_repeated_runs, remove_repeated_runs
from tallywright.llm.suffix_array import SuffixArray
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import assert_same_rows


def longest_common_prefix_length(suffix, earlier_suffixes):
    return max(
        (len(commonprefix([suffix, other])) for other in earlier_suffixes), default=0
    )


def brute_force_substring_dedup(texts, min_chars):
    """Remove repeated runs of lines by comparing each suffix with all earlier suffixes."""
    earlier_suffixes = []
    for text in texts:
        lines, runs = [] if text is None else text.split("\n"), {}
        for start in range(len(lines)):
            stop = start + longest_common_prefix_length(lines[start:], earlier_suffixes)
            if sum(map(len, lines[start:stop])) >= min_chars:
                runs.setdefault(stop, start)
            earlier_suffixes.append(lines[start:])
        removed_indices = {
            index for stop, start in runs.items() for index in range(start, stop)
        }
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        yield text and deduped_text, len(lines), len(removed_indices), [
            (start, stop) for stop, start in runs.items()
        ]


def test_line_dedup_matches_brute_force(frame):
    rng = random.Random(0)
    lines = ["", "}", "ab", "é😀é", "a longer line"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 13))) for _ in range(60)]
    texts += [f"only {n}\n{texts[n]}\nonce {n}\n}}" for n in range(10)] + texts[:5]
    texts += [
        "ha\n" * 12,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
        f"new\n{generate_text(0, 50_000)}",
    ]
    rows = [*enumerate(texts, -3), (None, f"{texts[0]}\nlast")]
    expected = [
        (doc_id, *result)
        for (doc_id, _), result in zip(
            rows, brute_force_substring_dedup([text for _, text in rows], min_chars=6)
        )
    ]
    docs_df = create_df_with_conflicting_columns(
        frame, DOCS_SCHEMA, rows[::-1] + rows[:3]
    )
    result_rows = remove_repeated_runs(docs_df, min_chars=6).collect()
    actual = [
        (*r[:2], r.n_lines, r.n_removed_lines, [*map(tuple, r.removed_runs)])
        for r in result_rows
    ]
    assert_same_rows(actual, expected + expected[:3])
    assert_conflicting_columns_preserved(result_rows)


def test_removes_short_repeats_unless_formatting_only(frame):
    # The texts and copyright notice are synthetic test data.
    notice = "All rights reserved."
    separator = "-" * 40
    first_text = f"one\n{notice}\n\n}}\n完\n7\n{separator}"
    cases = [
        (first_text, first_text),
        (f"two\n{notice}", "two"),
        (f"{notice}\nthree", "three"),
        (f"four\n{notice}\n\n}}", "four"),
        ("five\n\n}\nsix\n}", "five\n\n}\nsix\n}"),
        (f"完\nseven\n7\neight\n{separator}", "seven\neight"),
        ("again\nnine\nagain", "again\nnine"),
        (notice, ""),
    ]
    input_texts, expected_texts = zip(*cases)
    docs_df = frame(DOCS_SCHEMA, [*enumerate(input_texts)])
    assert_same_rows(
        remove_repeated_runs(docs_df).select("doc_id", "text"),
        [*enumerate(expected_texts)],
    )
    assert_same_rows(drop_repeated_runs(docs_df), [*enumerate(expected_texts[:-1])])


def test_suffix_array_sorts_lexicographically_and_finds_longest_earlier_matches(frame):
    rng, suffixes = random.Random(1), []
    for _ in range(30):
        sequence = rng.choices(range(3), k=rng.randint(1, 7))
        suffixes += [sequence[start:] for start in range(len(sequence))]
    symbols = [(pos, len(suffix), suffix[0], 10) for pos, suffix in enumerate(suffixes)]
    suffix_array = SuffixArray.build(
        frame("position bigint, remaining int, rank bigint, weight bigint", symbols)
    )
    sorted_rows = suffix_array.sort_keys().orderBy("ranks").collect()
    assert [suffixes[row.position] for row in sorted_rows] == sorted(suffixes)
    matches = [
        (pos, longest_common_prefix_length(suffix, suffixes[:pos]))
        for pos, suffix in enumerate(suffixes)
    ]
    assert_same_rows(
        suffix_array.longest_earlier_matches(),
        [(pos, n, 10 * n) for pos, n in matches if n],
    )


def test_drops_only_documents_emptied_by_dedup(frame):
    line = generate_text(0, 20)
    rows = [
        (1, line),
        (2, line),
        (3, f"own\n{line}"),
        (4, None),
        (5, ""),
        (6, f"{line}\n  "),
    ]
    assert_same_rows(
        drop_repeated_runs(frame(DOCS_SCHEMA, rows)), [rows[0], (3, "own"), *rows[3:5]]
    )


def test_empty_input(frame):
    assert remove_repeated_runs(frame(DOCS_SCHEMA, [])).collect() == []
