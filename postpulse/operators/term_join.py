"""Exact hits of terms from a table too large to compile into a plan.

Small term lists become literal ``contains`` tests in one projection (see
``flags``). A list with thousands of terms would put thousands of tests on
every row. A table of up to ``BROADCAST_BYTES``, counted beforehand, is sent to the
tasks instead, which look all terms up at once in a batch of rows
(``functions.term_finder``). This too is a projection: no join, no shuffle.

A larger table is matched with joins, with the same result:

1. the distinct lower-cased texts and, separately, the distinct lower-cased
   hashtags are collected (partial aggregation per executor first, so a text
   repeated on many rows is shuffled once per executor, not once per row);
2. each distinct string emits the substrings that are as long as the starts of
   terms, and these are looked up among the starts; a pair found this way
   counts if the string contains the whole term;
3. each post picks up the labels hit by its text and by its hashtags with two
   left joins on the string value; AQE splits a skewed hot string's partition.

A start is the first characters of a term, as many as the largest of
``START_CHARS`` that it has, or a shorter term itself. So the work per distinct
string is its length times a dozen at most instead of its length times the number
of terms. Terms may have any length, and long ones that begin alike, such as
links, still differ in their starts. A substring travels with an 8-byte key in
place of its string, and the substrings themselves are never broadcast.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.term_finder import TermFinder

# Lengths of the starts that are looked up before whole terms are compared.
START_CHARS = (32, 20, 14, 10, 8, 6)
# Largest term table that is sent to the tasks.
BROADCAST_BYTES = 32 << 20
# Most labels (topics, keywords) that every row can be reported for.
MAX_LABELS = 1_000_000

LABELS = 50_000

LABELS = "__labels"


def literal_array(values: Iterable[str]) -> Column:
    """An array of strings as one literal, however long it is."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


@dataclass(frozen=True)
class TermTable:
    """A (label, term) table of distinct non-null pairs, matched by joins.

    ``labels`` lists every label once, in order, so that rows can be
    reported for labels that nothing hits.
    """

    table: DataFrame
    labels: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, label: str, term: str) -> TermTable:
        from .flags import bounded_rows

        pairs = (
            df.where(F.col(label).isNotNull() & F.col(term).isNotNull())
            .select(F.col(label).alias("label"), F.col(term).alias("term"))
            .distinct()
        )
        names = bounded_rows(pairs.select("label").distinct(), MAX_LABELS, "label list")
        return cls(pairs, tuple(sorted(r.label for r in names)))

    def for_label(self, label: str) -> TermTable:
        """The terms of one label; no labels when it is absent."""
        table = self.table.where(F.col("label") == F.lit(label))
        return TermTable(table, (label,) if label in self.labels else ())


def term_start(term: str = "term") -> Column:
    """The part of a term that is looked up: a term shorter than every start is its own."""
    length = F.length(term)
    chars = F.coalesce(*(F.when(length >= n, n) for n in START_CHARS), length)
    return F.substring(term, F.lit(1), chars)


# Start positions per window when cutting a string into substrings.
WINDOW = 64


def substring_rows(strings: DataFrame, lengths: list[int], window: int = WINDOW) -> DataFrame:
    """(key, term): every substring of each string ``s`` whose length is one of
    ``lengths``, each at least once (length 0 gives the empty string, which
    every non-null string contains), with the string's ``key``.

    ``substring`` finds a character position by walking from the start of
    the string, so cutting a long string directly would cost its length
    squared. It is first cut into windows of ``window`` start positions,
    each extended by the longest length minus one, and substrings are taken
    inside the short windows. All steps are generators and built-in string
    functions, so they stay in generated code; lengths count characters.
    """
    if not lengths:
        return strings.select("key", F.lit(None).cast("string").alias("term")).where(F.lit(False))
    reach = max(lengths) - 1
    chunks = strings.select(
        "key", "s",
        F.explode(F.sequence(F.lit(0), F.floor(F.length("s") / window).cast("int"))).alias("__c"),
    ).select("key", F.substring("s", F.col("__c") * window + 1, window + reach).alias("__w"))
    starts = chunks.select("key", "__w", F.explode(F.sequence(F.lit(1), F.least(F.lit(window), F.length("__w") + 1)))
                           .alias("__i"))
    pieces = F.array(*[
        F.struct(F.lit(k).alias("k"), F.substring("__w", F.col("__i"), F.lit(k)).alias("term"))
        for k in lengths
    ])
    cut = starts.select("key", F.explode(pieces).alias("__p"))
    return cut.where(F.length("__p.term") == F.col("__p.k")).select("key", F.col("__p.term").alias("term"))


def fits_into_tasks(table: DataFrame, *columns: str, broadcast_bytes: int = BROADCAST_BYTES) -> bool:
    """Whether the string columns of a table are short enough in all to be sent to every task."""
    size = table.agg(F.sum(sum((F.octet_length(c) for c in columns), F.lit(64)))).head()[0]
    return (size or 0) <= broadcast_bytes


def term_finder(terms: TermTable, broadcast_bytes: int = BROADCAST_BYTES) -> TermFinder | None:
    """The terms in the form that tasks look them up in; none if there are too many."""
    if not fits_into_tasks(terms.table, "label", "term", "term", broadcast_bytes=broadcast_bytes):
        return None
    return TermFinder(terms.table.select(F.col("term").cast("binary"), F.col("label").cast("binary")).collect())


def found_labels(finder: TermFinder, *columns: str) -> Column:
    """The labels of all terms that stand in any of the string columns, each tested on its own."""

    @F.arrow_udf("array<binary>")
    def labels(*texts: pa.Array) -> pa.Array:
        found: list[set[bytes]] = [set() for _ in range(len(texts[0]))]
        for column in texts:
            finder.add_labels(column.to_pylist(), found)
        return pa.array([sorted(row) for row in found], pa.list_(pa.binary()))

    # Spark repeats deterministic functions in the filters that it infers, which would search every row twice.
    once = labels.asNondeterministic()
    return once(*[F.col(c).cast("binary") for c in columns]).cast("array<string>")


def string_labels(strings: DataFrame, terms: TermTable, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """(s, labels): for each distinct string that hits, the labels it hits.

    Strings that share a key only share the terms they are tested for.
    """
    finder = term_finder(terms, broadcast_bytes)
    if finder:
        return strings.select("s", found_labels(finder, "s").alias(LABELS)).where(F.size(LABELS) > 0)
    table = terms.table.withColumn("start", term_start())
    lengths = table.agg(F.collect_set(F.length("start"))).head()[0]
    keyed = strings.select(F.xxhash64("s").alias("key"), "s")
    found = substring_rows(keyed, sorted(lengths)).withColumnRenamed("term", "start").join(table.hint("merge"), "start")
    found = found.groupBy("key").agg(F.collect_set(F.struct("term", "label")).alias("found"))
    contained = F.filter("found", lambda x: F.contains(F.col("s"), x["term"]))
    hits = found.join(keyed.hint("merge"), "key").select("s", F.array_distinct(F.transform(contained, lambda x: x["label"])).alias(LABELS))
    return hits.where(F.size(LABELS) > 0)


def with_hit_labels(df: DataFrame, terms: TermTable, text: str = "text", hashtags: str = "hashtags",
                    broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` with an array column of the labels whose terms its lower-cased
    text or lower-cased hashtags contain (each column tested on its own, as
    the literal tests do). Null columns hit nothing; every row is kept."""
    staged = df.withColumn("__lt", F.lower(F.col(text))).withColumn("__lh", F.lower(F.col(hashtags)))
    finder = term_finder(terms, broadcast_bytes)
    if finder:
        return staged.select(*[F.col(c) for c in df.columns], found_labels(finder, "__lt", "__lh").alias(LABELS))

    def labels_of(column: str, name: str) -> DataFrame:
        # Each join gets the labels of its own column's distinct strings, so
        # every text and every hashtag string is cut into substrings once.
        strings = staged.select(F.col(column).alias("s")).where(F.col("s").isNotNull()).distinct()
        return string_labels(strings, terms, broadcast_bytes).select(F.col("s").alias(column), F.col(LABELS).alias(name))

    by_text = labels_of("__lt", "__text_labels")
    by_tags = labels_of("__lh", "__tag_labels")
    empty = F.array().cast("array<string>")
    joined = staged.join(by_text, "__lt", "left").join(by_tags, "__lh", "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.array_union(F.coalesce("__text_labels", empty), F.coalesce("__tag_labels", empty)).alias(LABELS),
    )


def with_any_hit(df: DataFrame, terms: TermTable, name: str, text: str = "text",
                 hashtags: str = "hashtags") -> DataFrame:
    """``df`` with boolean column ``name``: true when any term hits."""
    hits = with_hit_labels(df, terms, text, hashtags)
    return hits.select(*df.columns, (F.size(LABELS) > 0).alias(name))


def with_label_rows(df: DataFrame, terms: TermTable, label_name: str, hit_name: str) -> DataFrame:
    """Each row of ``df`` once per label, with the label and its boolean hit."""
    hits = with_hit_labels(df, terms)
    exploded = hits.withColumn(label_name, F.explode(literal_array(terms.labels)))
    return exploded.select(
        *df.columns, label_name, F.array_contains(F.col(LABELS), F.col(label_name)).alias(hit_name)
    )
