"""Corpus preprocessing pipeline: quality filtering, deduplication, mixing and tokenization.

Each stage takes a session, the previous stage's output and the input directory. All but the last
return the same columns as their input. Every stage processes texts without truncation, passes extra
columns through regardless of their names and values, and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywright.llm.jobs import (
    MIN_QUALITY,
    load_codec,
    read_corpus_table,
    temperature_mixture,
)
from tallywright.llm.line_dedup import drop_repeated_runs
from tallywright.llm.mixing import sample_mixture
from tallywright.llm.near_duplicates import drop_near_duplicates
from tallywright.llm.quality import fit_quality_model, quality_score
from tallywright.llm.steps import checkpoint_to_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table.

    The score depends only on the text, so duplicate rows get the same result. Null text is treated
    as empty. The threshold is inclusive. If no document is labelled, the classifier rejects all
    rows.
    """
    model = fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(model) >= MIN_QUALITY)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents left with no words.

    Null and empty texts are unchanged. Rows with a null id are ordered last. Rows with the same id
    and text count as one document and are kept or dropped together. ``n_chars`` is recomputed.
    """
    deduplicated = drop_repeated_runs(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping each cluster's first document.

    The threshold is inclusive. Rows with a null id or no words are not clustered and are kept.
    For duplicate ids, one row with the lexicographically smallest text is kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing so that no source, language or topic dominates.

    A null source or language is treated as its own category. Null and empty texts contribute no
    tokens and are sampled like other rows. Sampling is deterministic given the id and text, so
    duplicate rows are kept or dropped together.
    """
    return sample_mixture(docs, temperature_mixture())


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. The encoding is reversible.

    All rows are kept, including duplicates. Null and empty texts produce no tokens. Existing
    ``token_ids`` and ``n_tokens`` columns are overwritten.
    """
    encoded = docs.withColumn("token_ids", load_codec(spark).encode("text")).drop(
        "text"
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_of_each),
    ("source_mixing", mix_sources),
    ("byte_pair_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
