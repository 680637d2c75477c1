"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go
on, with the columns of ``documents``; the last returns packed pieces.  A stage
reads its predecessor's output as Parquet, so a failed run can go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolens.llm.language import UNDETERMINED, identify_languages
from aerolens.llm.mixing import mix_sources
from aerolens.llm.near_duplicates import near_duplicates
from aerolens.llm.packing import pack_documents
from aerolens.llm.queries import tokenizer_file
from aerolens.llm.repeated_spans import remove_repeated_spans
from aerolens.llm.tables import settled, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without any language: null, blank, or without a letter.

    This is a test for letters only.  The classifier's score takes no part, as it
    ranks languages: symbols with a few letters often score higher than short clean texts.
    """
    found = identify_languages(docs, docs).where(F.col("lang_pred") != UNDETERMINED)
    return docs.join(found.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates.

    Of several rows with one id, one stays, chosen by a hash of its columns.
    """
    kept = settled(lambda: near_duplicates(docs).where("kept").select("doc_id"), "kept")
    same_id = Window.partitionBy("doc_id").orderBy(F.xxhash64(*docs.columns))
    return (docs.join(kept, "doc_id", "left_semi").withColumn("_nth", F.row_number().over(same_id))
            .where("_nth = 1").select(docs.columns))


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur earlier; documents of which nothing is left go."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    left = remove_repeated_spans(docs, others).where("n_words > n_removed")
    return (left.select("doc_id", "text", F.length("text").cast("long").alias("n_chars"), "others.*")
            .select(docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    mixed = mix_sources(docs.select("doc_id", "text", F.array("source").alias("sources")))
    copies = (mixed.groupBy("doc_id").agg(F.max(F.col("shares")[0]["copies"]).cast("int").alias("_copies"))
              .where("_copies > 0"))
    return (docs.join(copies, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
            .select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated spans", cut_repeated_spans),
    ("mixture", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
    return STAGES[-1][1](spark, docs, folder)
