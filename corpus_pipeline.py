"""A training corpus from raw documents, stage by stage.

Toxic documents go, one document of each group of near copies stays, documents
with benchmark passages go, credentials are masked, and what is left is packed
into batches. Every stage works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.credentials import redact, with_ownership
from marketlens.llm.decontamination import leaks
from marketlens.llm.frames import stored, without
from marketlens.llm.near_copies import without_near_copies
from marketlens.llm.packing import pack, with_word_counts
from marketlens.llm.toxicity import held_out, learn_lexicon, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity grammar doesn't reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    return without_toxic(docs, learn_lexicon(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item, also not with other values in it."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return without(docs, "doc_id", stored(leaks(docs, benchmark).select("doc_id").distinct()))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials masked and n_chars counted anew."""
    masked = redact(with_ownership(docs))
    return masked.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Parts of the documents assigned to padded batches."""
    return pack(with_word_counts(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is stored before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
