from collections import Counter

import pytest

import corpus_pipeline
from tallywright.llm import jobs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    replace_random_words,
    generate_text,
    read_rows,
    create_df_with_conflicting_columns,
    write_rows,
)

OUTPUT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "probability"]
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

PASSAGE, NAMELESS, TWICE = (generate_text(seed, 60) for seed in range(3))
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (10, PASSAGE),
    (11, PASSAGE),
    (12, generate_text(3, 150_000)),
    *[(13, TWICE), (None, NAMELESS)] * 2,
    (None, None),
]


@pytest.fixture
def apply_to_odd_rows(spark, frame):
    """Return a function that runs one stage on ``EDGE_CASE_ROWS``.

    The input has null metadata and conflicting columns, which the stage must preserve.
    """

    def run_stage(stage, data_dir=None):
        rows = [(*row, None, None, None) for row in EDGE_CASE_ROWS]
        result_rows = stage(
            spark,
            create_df_with_conflicting_columns(frame, DOCUMENTS_SCHEMA, rows),
            data_dir,
        ).collect()
        assert_conflicting_columns_preserved(result_rows)
        return result_rows

    return run_stage


def count_id_text_pairs(rows):
    return Counter((row.doc_id, row.text) for row in rows)


@pytest.mark.filterwarnings("ignore:The targets cannot all be met")
def test_each_stage_receives_previous_stage_output(
    spark, small_dir, tmp_path, monkeypatch
):
    labels = read_rows(small_dir, "labels")
    quality_by_id = {row["doc_id"]: row["quality"] for row in labels}
    rows = [
        row for row in read_rows(small_dir, "documents") if row["text"].count("\n") < 8
    ]
    base_doc = next(
        row
        for row in rows
        if quality_by_id.get(row["doc_id"]) and row["n_chars"] > 1500
    )
    reversed_text = " ".join(reversed(base_doc["text"].split()))
    injected_texts = {
        1000: base_doc["text"],
        1001: reversed_text,
        1002: replace_random_words(reversed_text, 0, 1),
        1003: None,
    }
    rows += [
        base_doc | {"doc_id": doc_id, "text": text}
        for doc_id, text in injected_texts.items()
    ]
    rows += [base_doc, dict.fromkeys(base_doc)]
    write_rows(tmp_path, "documents", [row | {"probability": "own"} for row in rows])
    write_rows(tmp_path, "labels", labels)

    stage_inputs = []

    def capture_input(stage):
        def wrapper(session, docs_df, data_dir):
            assert docs_df.columns == OUTPUT_COLUMNS
            stage_inputs.append(docs_df.collect())
            return stage(session, docs_df, data_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))

    raw_ids, filtered_ids, line_deduped_ids, near_deduped_ids, sampled_ids = (
        {row.doc_id for row in docs} for docs in stage_inputs
    )
    assert all(
        (doc_id in filtered_ids) == quality_by_id[doc_id]
        for doc_id in raw_ids & quality_by_id.keys()
    )
    assert (
        1000 in filtered_ids - line_deduped_ids
        and 1002 in line_deduped_ids - near_deduped_ids
        and 1001 in near_deduped_ids
    )
    assert (
        len(stage_inputs[3]) == len(near_deduped_ids)
        and sampled_ids < near_deduped_ids < line_deduped_ids < filtered_ids
    )
    assert all(row.n_chars == len(row.text) for row in stage_inputs[2] if row.text)
    decoded_col = jobs.load_codec(spark).decode("token_ids").cast("string")
    assert dict(encoded_df.select("doc_id", decoded_col).collect()) == {
        row.doc_id: row.text or ""
        for row in stage_inputs[4]
        if row.probability == "own"
    }


def test_quality_stage_filters_edge_case_rows_by_text(apply_to_odd_rows, tmp_path):
    labels = [{"doc_id": n, "quality": int(n >= 10)} for n in range(14)]
    write_rows(tmp_path, "labels", [*labels, {"doc_id": None, "quality": None}])
    result_rows = apply_to_odd_rows(corpus_pipeline.keep_good_quality, str(tmp_path))
    assert count_id_text_pairs(result_rows) == Counter(
        EDGE_CASE_ROWS[len(EDGE_CASE_TEXTS) : -1]
    )


def test_line_dedup_stage_drops_only_duplicate_passage_from_edge_case_rows(
    apply_to_odd_rows,
):
    result_rows = apply_to_odd_rows(corpus_pipeline.delete_repeated_lines)
    assert count_id_text_pairs(result_rows) == Counter(EDGE_CASE_ROWS) - Counter(
        [(11, PASSAGE)]
    )
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in result_rows
    )


def test_near_duplicate_stage_keeps_edge_case_rows_once_per_id(apply_to_odd_rows):
    result_rows = apply_to_odd_rows(corpus_pipeline.keep_one_of_each)
    assert count_id_text_pairs(result_rows) == Counter(EDGE_CASE_ROWS) - Counter(
        [(11, PASSAGE), (13, TWICE)]
    )


@pytest.mark.filterwarnings("ignore:The targets cannot all be met")
def test_mixing_stage_samples_duplicate_edge_case_rows_together(apply_to_odd_rows):
    pair_counts = count_id_text_pairs(apply_to_odd_rows(corpus_pipeline.mix_sources))
    assert pair_counts.items() < Counter(EDGE_CASE_ROWS).items()


def test_encoding_stage_tokenizes_every_edge_case_row_with_text(apply_to_odd_rows):
    result_rows = apply_to_odd_rows(corpus_pipeline.encode_texts)
    assert all(row.n_tokens == len(row.token_ids) for row in result_rows)
    has_tokens = Counter((row.doc_id, row.n_tokens > 0) for row in result_rows)
    assert has_tokens == Counter(
        (doc_id, bool(text)) for doc_id, text in EDGE_CASE_ROWS
    )


def test_empty_input(spark, small_dir, tmp_path):
    for table in ("documents", "labels"):
        empty_df = jobs.read_corpus_table(spark, small_dir, table).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
