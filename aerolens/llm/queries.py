"""The text operators applied to a folder of tables, with production parameters.

Each function takes ``(spark, folder)`` and covers the whole ``documents``
table.  Where a model learns from labels, one document in five, chosen by a
checksum of its id, is held out of training, so that the result can be
measured on it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.fingerprints import fingerprints_with_neighbours
from aerolens.llm.language import identify_languages
from aerolens.llm.mixing import mix_sources
from aerolens.llm.near_duplicates import near_duplicates
from aerolens.llm.packing import pack_documents
from aerolens.llm.quality_rules import judge_quality, text_statistics
from aerolens.llm.repeated_spans import remove_repeated_spans
from aerolens.llm.sharding import assign_shards
from aerolens.llm.similar_sets import similar_sets
from aerolens.llm.tables import stored
from aerolens.llm.token_counts import count_tokens
from aerolens.llm.toxicity import score_toxicity
from aerolens.llm.vector_codes import encode_vectors

SHARDS = 8


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """One document in five, by a checksum of its id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one to keep."""
    return near_duplicates(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score."""
    labels = _table(spark, folder, "labels").where(~held_out())
    scored = score_toxicity(_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint; near ones are counted for every fiftieth id."""
    return fingerprints_with_neighbours(_table(spark, folder, "documents"), F.col("doc_id") % 50 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language."""
    docs = _table(spark, folder, "documents")
    found = identify_languages(docs, docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mixture takes when sources weigh 5, 2, 1 in turn."""
    docs = _table(spark, folder, "documents")
    mixed = mix_sources(docs.select("doc_id", "text", F.array("source").alias("sources")))
    share = F.col("shares")[0]
    return mixed.select("doc_id", "size", share["source_size"].alias("source_size"),
                        share["target"].alias("target"), "taken", share["source"].alias("source"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, and whether it exceeds 4,096."""
    return count_tokens(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that also occur earlier."""
    space = r"[\x20\x09-\x0D]+"
    words = F.regexp_replace(F.regexp_replace(F.coalesce("text", F.lit("")), space, " "), "^ | $", "")
    return remove_repeated_spans(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard by its id, and its shard once there is one more."""
    return assign_shards(_table(spark, folder, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text statistics and the learned rules' verdict."""
    statistics = stored(text_statistics(_table(spark, folder, "documents")), "statistics")
    labels = _table(spark, folder, "labels").where(~held_out())
    return judge_quality(statistics, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "rule")


def nearly_equal_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of documents that share nine tenths of their three-word shingles."""
    return similar_sets(_table(spark, folder, "documents"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code and error, its label's total error, and a digest of the codebooks."""
    coded, books = encode_vectors(_table(spark, folder, "embeddings"))
    coded = stored(coded, "codes")
    # Null labels count as one, so the join compares a text that only they have.
    label = F.coalesce(F.col("label").cast("string"), F.lit("none"))
    errors = coded.groupBy(label.alias("same")).agg(F.sum("error").alias("label_error"))
    return (coded.withColumn("same", label).join(errors, "same")
            .select("vec_id", "code", "error", "label_error", F.lit(books.sha256() if books else "").alias("codebooks_sha256")))
