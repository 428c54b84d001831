import random

from tallywright.llm import jobs, sql
from tallywright.llm.line_rules import clean_lines
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_text,
    read_rows,
    create_df_with_conflicting_columns,
    write_rows,
)
from tests.support import assert_matches_sql


def test_metrics_match_sql_on_sample_and_edge_case_texts(spark, small_dir, tmp_path):
    rng = random.Random(0)
    texts = [row["text"] for row in read_rows(small_dir, "documents")] + EDGE_CASE_TEXTS
    texts += ["".join(rng.choices(["a ", "b ", "\n", "# "], k=n)) for n in range(60)]
    texts += [
        "a " * 5,
        "a " * 6,
        "😀é\n😀é\n \n \n😀é\r",
        "go " * 5000,
        generate_text(0, 5000) * 2,
    ]
    write_rows(
        tmp_path, "documents", [{"doc_id": i, "text": t} for i, t in enumerate(texts)]
    )
    result_df = jobs.line_cleaning(spark, str(tmp_path))
    assert_matches_sql(
        result_df.select(result_df.columns[:7]), tmp_path, sql.TEXT_METRICS
    )


def test_removes_bad_lines_and_rejects_documents_losing_too_much_text(frame):
    good_line = generate_text(1, 60)
    cookie_line = f"{generate_text(2, 50)} The site uses cookies."
    bad_lines = [
        "Home | Shop | Help",
        "Log in",
        "All rights reserved.",
        "no end",
        "BUY!! NOW!! $$$",
    ]
    valid_half = generate_text(3, 20)
    texts = [
        "\n".join([*bad_lines[:2], good_line, "", *bad_lines[2:], cookie_line]),
        f"{valid_half}\n{'x' * len(valid_half)}",
        f"{valid_half}\n{'x' * (len(valid_half) + 1)}",
        "Too short to keep.",
        None,
        f"{generate_text(4, 100_000)}\nno end",
    ]
    rows = [*enumerate(texts), (None, good_line), (None, good_line)]
    result_rows = clean_lines(
        create_df_with_conflicting_columns(frame, DOCS_SCHEMA, rows)
    ).collect()
    assert [row.kept for row in result_rows] == [
        True,
        True,
        False,
        False,
        False,
        True,
        True,
        True,
    ]
    assert result_rows[0].clean_text == f"{good_line}\n\n{cookie_line}"
    violation_counts = [
        result_rows[0][f"n_{rule}_lines"]
        for rule in ("navigation", "boilerplate", "punctuation")
    ]
    assert violation_counts == [2, 1, 2]
    assert (
        result_rows[4].clean_text,
        result_rows[4].n_words,
        result_rows[4].lost_share,
    ) == ("", 0, 0)
    assert result_rows[5].clean_text == generate_text(4, 100_000)
    assert_conflicting_columns_preserved(result_rows)


def test_kept_flag_matches_quality_labels_without_python_udfs_or_shuffles(
    spark, medium_dir
):
    result_df = jobs.line_cleaning(spark, medium_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    kept_by_id = {
        row.doc_id: row.kept for row in result_df.collect() if row.n_words >= 10
    }
    labels = [
        row for row in read_rows(medium_dir, "labels") if row["doc_id"] in kept_by_id
    ]
    assert sum(
        kept_by_id[row["doc_id"]] == row["quality"] for row in labels
    ) > 0.95 * len(labels)


def test_overwrites_existing_output_column_on_empty_input(frame):
    result_df = clean_lines(frame(f"{DOCS_SCHEMA}, kept string", []))
    assert result_df.collect() == [] and dict(result_df.dtypes)["kept"] == "boolean"
