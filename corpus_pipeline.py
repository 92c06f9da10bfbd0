"""From a web corpus to token ids: filter, de-duplicate, mix and encode.

``run(spark, folder)`` reads ``documents`` and ``labels`` from ``folder``. Each
stage works on all that the one before it kept, written as Parquet to the shared
work folder. All stages but the last return the columns of ``documents``; the mix
adds ``first_word``, as it may take parts of a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import byte_bpe, exact_dedup, jobs, mixing, quality, simhash
from postpulse.llm.tables import stored, table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, table(spark, folder, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take of each source what its weight asks for, up to twice over; a row for each unbroken part of a document."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every part; returns ``doc_id, first_word, ids, n_tokens``."""
    parts = docs.withColumn("doc_id", F.struct("doc_id", "first_word"))
    return byte_bpe.encode_documents(parts, jobs.vocabulary(spark)).select("doc_id.*", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality", good_documents),
    ("exact_dedup", distinct_documents),
    ("near_dedup", dissimilar_documents),
    ("source_mix", mixed_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
