"""Jobs that run each operator on a full table from an input directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding, label), each stored as ``NAME.parquet``.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywright.llm.binary_codes import BinaryCodes
from tallywright.llm.byte_pairs import BytePairCodec
from tallywright.llm.columns import with_struct_fields
from tallywright.llm.language_model import SuffixTreeModel
from tallywright.llm.line_dedup import remove_repeated_runs
from tallywright.llm.line_rules import clean_lines
from tallywright.llm.minhash import MinHash
from tallywright.llm.mixing import (
    Margin,
    Mixture,
    with_mixture_sampling,
    vocabulary_topic,
)
from tallywright.llm.near_duplicates import near_duplicate_groups
from tallywright.llm.quality import fit_quality_model, quality_score
from tallywright.llm.sharding import assign_shards
from tallywright.llm.toxicity import fit_toxicity_model, toxicity_score
from tallywright.llm.vector_duplicates import vector_duplicate_groups
from tallywright.sources import filesystem

MIN_QUALITY = 0.7
MIN_TOXICITY = 0.3
DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(filesystem.join(data_dir, f"{name}.parquet"))


def load_codec(spark: SparkSession, rank_file: str | None = None) -> BytePairCodec:
    """Load a BPE codec from a rank file, defaulting to the multilingual one in TOKENIZER_DIR."""
    if not rank_file and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Name a rank file, or set TOKENIZER_DIR to the folder of tokenizers"
        )
    path = rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    return BytePairCodec.from_rank_file(spark, path)


def temperature_mixture(exponent: float = 0.7) -> Mixture:
    """Build a mixture that downweights the largest sources, languages and topics."""
    dimensions = F.col("source"), F.col("lang"), vocabulary_topic(F.col("text"))
    return Mixture([Margin(dimension, exponent=exponent) for dimension in dimensions])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    minhash = MinHash(shingle_words=3, threshold=0.85)
    return near_duplicate_groups(read_corpus_table(spark, data_dir), minhash)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors that share a label and have a cosine similarity of at least 0.93."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return vector_duplicate_groups(embeddings, BinaryCodes(threshold=0.93))


def line_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cleaned text, ``kept`` flag and supporting metrics."""
    return clean_lines(_read_texts(spark, data_dir)).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, with a quarter of the labels held out for evaluation."""
    docs = _read_texts(spark, data_dir)
    model = fit_quality_model(docs, _read_training_labels(spark, data_dir))
    return _predict(docs, quality_score(model), MIN_QUALITY)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sampling probabilities and draws for a rebalanced corpus with half the tokens."""
    return with_mixture_sampling(
        read_corpus_table(spark, data_dir), temperature_mixture()
    ).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, with a quarter of the labels held out for evaluation."""
    docs = _read_texts(spark, data_dir)
    model = fit_toxicity_model(docs, _read_training_labels(spark, data_dir))
    return _predict(docs, toxicity_score(spark, model), MIN_TOXICITY)


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, returning each remaining text and its removed runs."""
    return remove_repeated_runs(_read_texts(spark, data_dir))


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode every text, returning SHA-256 digests for auditing both results."""

    def digest_row(row: pa.StructScalar) -> dict[str, object]:
        token_ids = row["ids"].values.to_numpy().astype("<u4")
        return {
            "n_tokens": len(token_ids),
            "ids_sha256": hashlib.sha256(token_ids).hexdigest(),
            "decoded_sha256": hashlib.sha256(row["decoded"].as_buffer()).hexdigest(),
        }

    # Spark runs this in the same worker as the round-trip UDF, since both take batch iterators.
    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digest_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([digest_row(row) for row in batch])

    digests = digest_batches(load_codec(spark, rank_file).round_trip("text"))
    return with_struct_fields(_read_texts(spark, data_dir), digests).drop("text")


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Build a manifest assigning documents to equal-sized shards, with a checksum of each text.

    ``law`` names the balancing metric. Changing the shard count requires a full reshard, so
    ``grown_shard`` (where a document would move) is always null.
    """
    return assign_shards(_read_texts(spark, data_dir), shards).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under a model trained on 80% of the corpus."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", _is_in_fold(1, folds=5))
    model = SuffixTreeModel.fit(docs.where("NOT held_out"))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")


def _is_in_fold(fold: int, folds: int) -> Column:
    """Test fold membership by the id's CRC32, reproducible in any tool. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _is_label_holdout() -> Column:
    return _is_in_fold(2, folds=4)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").where(~_is_label_holdout())


def _predict(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", _is_label_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
