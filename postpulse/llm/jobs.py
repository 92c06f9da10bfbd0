"""Corpus jobs over a folder of tables, each returning one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postpulse.llm import byte_bpe, embeddings, exact_dedup, licenses, mixing, page_text, quality, resampling, simhash
from postpulse.llm.tables import table


def vocabulary(spark: SparkSession, rank_file: str | None = None) -> bytes:
    """A rank file; by default the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    return byte_bpe.read_ranks(spark, rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the positive labels."""
    return quality.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def bpe_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    return byte_bpe.round_trip_digests(table(spark, folder, "documents"), vocabulary(spark))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every document's text."""
    return exact_dedup.exact_copies(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with target weights takes of every document."""
    return mixing.mix(table(spark, folder, "documents"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in every document."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_pages(table(spark, folder, "pages"))


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embeddings.near_duplicate_vectors(table(spark, folder, "embeddings"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Importance score of every document for the benchmark's texts, and its rank if drawn."""
    sample = resampling.importance_sample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return sample.select("doc_id", "n_features", "weight", "score", "rank")
