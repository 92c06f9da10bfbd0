"""Exact de-duplication with a two-pass Bloom filter.

Two texts are equal when they are identical after every run of white space
becomes one space. The first pass sets two filter bits for each text digest
and keeps the bits that were set at least twice: a digest that occurs twice has
set both of its bits twice. The second pass looks each digest up in that small
filter. Digests that miss it occur once, and their rows pass straight through;
only the others are shuffled and compared exactly.

A filter has a fixed size (``FILTER_BITS``, at most 32 MB when broadcast) and serves
so many rows that about one unique row in 20 is compared exactly. A corpus with more
rows is dealt into parts by digest, each with a filter of its own, and the parts are
done one after the other. Equal texts share a part. No part is shuffled to be made.

Null texts count as empty. Rows without a ``doc_id`` are ordered last, so they
stay only where no copy has one. Rows that repeat a ``doc_id`` are copies like
any other. An empty table gives an empty result. Other columns are ignored or,
in ``drop_exact_copies``, returned unchanged whatever their names.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import WHITE_SPACE, stored, whole_text

#: Bits in the repeat filter.
FILTER_BITS = 2**28
#: Bits of a filter for each row that it serves.
BITS_PER_ROW = 8
#: Bits in one of Spark's bitmap values; the filter is a table of these.
BITMAP_BITS = 32768


def text_digest(text: Column) -> Column:
    """SHA-256, as hex, of the text with each white space run as one space."""
    return F.sha2(F.regexp_replace(text, f"{WHITE_SPACE}+", " "), 256)


def _bitmap_number(digest: Column, filter_bits: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(max(1, filter_bits // BITMAP_BITS)))


def _bits(digest: Column) -> list[Column]:
    h = F.xxhash64(digest, F.lit("bits"))
    return [F.pmod(F.shiftright(h, k), F.lit(BITMAP_BITS)) for k in (0, 20)]


def repeat_filter(digests: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """First pass over a ``digest`` column: the filter bits set at least twice,
    as bitmaps by number."""
    digest = F.col("digest")
    return (
        digests.select(_bitmap_number(digest, filter_bits).alias("number"), F.explode(F.array(*_bits(digest))).alias("bit"))
        .groupBy("number", "bit").count()
        .filter("count > 1")
        .groupBy("number").agg(F.bitmap_construct_agg(F.col("bit")).alias("bitmap"))
    )


def with_maybe_repeated(rows: DataFrame, repeats: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Second pass: ``maybe_repeated`` is false only for digests that occur once."""
    digest = F.col("digest")

    def is_set(bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring(F.col("bitmap"), (bit / 8).cast("int") + 1, F.lit(1))), 16, 10)
        return F.getbit(byte.cast("int"), (bit % 8).cast("int")) == 1

    first, second = _bits(digest)
    return (
        rows.withColumn("number", _bitmap_number(digest, filter_bits))
        .join(F.broadcast(repeats), "number", "left")
        .withColumn("maybe_repeated", F.coalesce(is_set(first) & is_set(second), F.lit(False)))
        .drop("number", "bitmap")
    )


def in_parts(rows: DataFrame, n_rows: int, filter_bits: int, done: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``done`` of ``rows``, in as many parts by ``digest`` as the filter's size asks for."""
    parts = math.ceil(n_rows * BITS_PER_ROW / filter_bits)
    if parts <= 1:
        return done(rows)
    part = F.pmod(F.xxhash64("digest", F.lit("part")), F.lit(parts)).cast("int")
    dealt = stored(rows.withColumn("part", part), "digest-parts", by="part")
    return reduce(DataFrame.unionByName, (stored(done(dealt.filter(F.col("part") == k).drop("part")), "digest-part") for k in range(parts)))


def exact_copies(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row per document: the document of its text that stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Of equal texts
    the row with the smallest ``doc_id`` stays.
    """
    rows = stored(
        docs.select("doc_id", text_digest(whole_text()).alias("digest"), F.monotonically_increasing_id().alias("row")),
        "text-digests",
    )
    return in_parts(rows, rows.count(), filter_bits, lambda part: _copies(part, filter_bits))


def _copies(rows: DataFrame, filter_bits: int) -> DataFrame:
    """``exact_copies`` of stored ``doc_id, digest, row``."""
    rows = with_maybe_repeated(rows, repeat_filter(rows, filter_bits), filter_bits)
    once = rows.filter(~F.col("maybe_repeated"))
    repeated = rows.filter("maybe_repeated")
    groups = stored(
        repeated.groupBy("digest").agg(
            F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("keep"), F.count("*").alias("group_size")
        ).select("digest", F.col("keep.doc_id").alias("keep_id"), F.col("keep.row").alias("keep_row"), "group_size"),
        "text-groups",
    )
    return (
        repeated.join(groups, "digest")
        .select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), F.col("digest").alias("text_sha256"))
        .unionByName(
            once.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                        F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"))
        )
    )


def drop_exact_copies(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """The documents without exact copies, all columns as they were.

    Unique rows are not shuffled. Copies are reduced to one row per text within
    each task before they are.
    """
    rows = docs.select(
        F.struct("*").alias("document"),
        text_digest(whole_text()).alias("digest"),
        F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text")).alias("place"),
    )
    return in_parts(rows, docs.count(), filter_bits, lambda part: _first_of_each(part, filter_bits)).select("document.*")


def _first_of_each(rows: DataFrame, filter_bits: int) -> DataFrame:
    """The first ``document`` by ``place`` of each ``digest``."""
    rows = with_maybe_repeated(rows, repeat_filter(rows.select("digest"), filter_bits), filter_bits)
    first = rows.filter("maybe_repeated").groupBy("digest").agg(F.min_by("document", "place").alias("document"))
    return rows.filter(~F.col("maybe_repeated")).select("document").unionByName(first.select("document"))
