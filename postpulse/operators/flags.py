"""Keyword and topic flags.

A post is a *keyword hit* when its lower-cased text or lower-cased hashtags
contain the keyword as a substring, and a *topic hit* when either contains
any of the topic's terms. Keywords and terms are used exactly as stored (not
lower-cased or trimmed). Null columns never hit. Flags are 'SI' or 'NO'.

Term and keyword lists are small dimension tables. They are fetched with a
checked row bound and compiled into substring tests, so flagging is a
per-row projection: no join, no shuffle. A list beyond the bound is kept as a
``TermTable`` and looked up as a whole instead (``term_join``), with the same
flags; the operators here accept either form.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import flag_value, text_or_tags_hit
from .term_join import LABELS, TermTable, fits_into_tasks, literal_array, with_any_hit, with_hit_labels, with_label_rows

# Largest term or keyword list compiled into a plan.
MAX_TERMS = 5_000


class TooManyRows(ValueError):
    """A list meant to be fetched to the driver is longer than its bound."""


def bounded_rows(df: DataFrame, bound: int, what: str) -> list:
    """Fetch at most ``bound`` rows of a small table, failing loudly beyond.

    Repeats are merged by the caller, so the fetch is a plain bounded scan.
    """
    rows = df.limit(bound + 1).collect()
    if len(rows) > bound:
        raise TooManyRows(f"{what} has more than {bound} rows; it is expected to be a small list")
    return rows


def terms_by_topic(topic_terms: DataFrame, bound: int = MAX_TERMS) -> dict[str, tuple[str, ...]]:
    """All topics of a (topic, term) table with their distinct terms.

    Topics compare exactly, so 'Weather' and 'weather' are two topics.
    """
    rows = bounded_rows(
        topic_terms.where(F.col("topic").isNotNull() & F.col("term").isNotNull()).select("topic", "term"),
        bound,
        "topic term table",
    )
    out: dict[str, set[str]] = {}
    for r in rows:
        out.setdefault(r.topic, set()).add(r.term)
    return {t: tuple(sorted(terms)) for t, terms in sorted(out.items())}


def topic_terms(topic_terms_df: DataFrame, topic: str, bound: int = MAX_TERMS) -> tuple[str, ...]:
    """Terms of one topic (exact topic match); empty when the topic is absent."""
    rows = bounded_rows(
        topic_terms_df.where((F.col("topic") == F.lit(topic)) & F.col("term").isNotNull()).select("term"),
        bound,
        f"term list of topic {topic!r}",
    )
    return tuple(sorted({r.term for r in rows}))


def watch_keywords(keywords: DataFrame, bound: int = MAX_TERMS) -> tuple[str, ...]:
    """Distinct non-null keywords of a watch list, as stored."""
    rows = bounded_rows(
        keywords.where(F.col("keyword").isNotNull()).select("keyword"), bound, "watch keyword list"
    )
    return tuple(sorted({r.keyword for r in rows}))


def keyword_hit(keyword: str, text: str = "text", hashtags: str = "hashtags") -> Column:
    return text_or_tags_hit(text, hashtags, [keyword])


def topic_hit(terms: Iterable[str], text: str = "text", hashtags: str = "hashtags",
              fold_terms: bool = False) -> Column:
    """Topic hit test. Terms match as stored; ``fold_terms`` lower-cases them
    first so that capitalised terms can hit too."""
    if isinstance(terms, TermTable):
        raise TypeError(f"this job compiles its terms into the plan and takes at most {MAX_TERMS} of them")
    terms = [t.lower() for t in terms] if fold_terms else list(terms)
    return text_or_tags_hit(text, hashtags, terms)


def with_topic_hit(df: DataFrame, terms: Iterable[str] | TermTable, name: str = "__topic_hit") -> DataFrame:
    """``df`` with boolean column ``name`` from either form of term list."""
    if isinstance(terms, TermTable):
        return with_any_hit(df, terms, name)
    return df.withColumn(name, topic_hit(terms))


def keyword_flag(posts: DataFrame, keyword: str) -> DataFrame:
    """(id, keyword_flag) for every posts row, repeats kept."""
    return posts.select("id", flag_value(keyword_hit(keyword)).alias("keyword_flag"))


def topic_flag(posts: DataFrame, terms: Iterable[str] | TermTable, fold_terms: bool = False) -> DataFrame:
    """(id, topic_flag) for every posts row, repeats kept."""
    if isinstance(terms, TermTable):
        if fold_terms:
            terms = TermTable(terms.table.withColumn("term", F.lower("term")).distinct(), terms.labels)
        hits = with_any_hit(posts.select("id", "text", "hashtags"), terms, "__hit")
        return hits.select("id", flag_value(F.col("__hit")).alias("topic_flag"))
    return posts.select("id", flag_value(topic_hit(terms, fold_terms=fold_terms)).alias("topic_flag"))


def keyword_labels(keywords: Iterable[str] | TermTable) -> dict[str, tuple[str, ...]] | TermTable:
    """Watched keywords in the form of topics: each is its own label and term."""
    return keywords if isinstance(keywords, TermTable) else {k: (k,) for k in keywords}


def label_names(labels: Mapping[str, Iterable[str]] | TermTable) -> Column:
    """All labels (topics or keywords) as one array."""
    return literal_array(labels.labels if isinstance(labels, TermTable) else labels)


def with_labels_hit(df: DataFrame, labels: Mapping[str, Iterable[str]] | TermTable, name: str) -> DataFrame:
    """``df`` with an array column ``name`` of the labels that each row hits.

    Counting by label then explodes only the hits, instead of copying every
    row once per label.
    """
    if isinstance(labels, TermTable):
        return with_hit_labels(df, labels).withColumnRenamed(LABELS, name)
    hits = F.array(*(F.when(topic_hit(terms), F.lit(label)) for label, terms in labels.items()))
    return df.withColumn(name, F.array_except(hits.cast("array<string>"), F.array(F.lit(None).cast("string"))))


def _explode_labels(df: DataFrame, hits: Mapping[str, Column], label_name: str, hit_name: str) -> DataFrame:
    """Each row once per label, with the label and its boolean hit.

    The hit tests are evaluated in a projection first, where Spark shares
    common subexpressions (each column is lower-cased once per row); the
    explode then only picks up the precomputed booleans.
    """
    labels = list(hits)
    staged = df.select("*", *[hits[k].alias(f"__hit{i}") for i, k in enumerate(labels)])
    pairs = F.array(*[
        F.struct(F.lit(k).alias(label_name), F.col(f"__hit{i}").alias(hit_name)) for i, k in enumerate(labels)
    ])
    exploded = staged.withColumn("__pair", F.explode(pairs))
    return exploded.select(
        *df.columns, F.col(f"__pair.{label_name}").alias(label_name), F.col(f"__pair.{hit_name}").alias(hit_name)
    )


def with_topic_hits(posts: DataFrame, topics: Mapping[str, Iterable[str]] | TermTable) -> DataFrame:
    """Each posts row once per topic, with ``topic`` and boolean ``topic_hit``.

    The topics are few and fixed, so this is a per-row explode of a small
    array, not a join: it keeps the input partitioning and adds no shuffle.
    A ``TermTable`` is matched with joins first.
    """
    if isinstance(topics, TermTable):
        return with_label_rows(posts, topics, "topic", "topic_hit")
    if not topics:
        return posts.withColumn("topic", F.lit(None).cast("string")).withColumn("topic_hit", F.lit(False)).where(
            F.lit(False))
    return _explode_labels(posts, {t: topic_hit(terms) for t, terms in topics.items()}, "topic", "topic_hit")


def with_keyword_hits(posts: DataFrame, keywords: Iterable[str] | TermTable) -> DataFrame:
    """Each posts row once per watched keyword, with ``keyword`` and ``keyword_hit``."""
    if isinstance(keywords, TermTable):
        return with_label_rows(posts, keywords, "keyword", "keyword_hit")
    keywords = list(keywords)
    if not keywords:
        return posts.withColumn("keyword", F.lit(None).cast("string")).withColumn("keyword_hit", F.lit(False)).where(
            F.lit(False))
    return _explode_labels(posts, {k: keyword_hit(k) for k in keywords}, "keyword", "keyword_hit")


def multi_topic_flags(posts: DataFrame, topics: Mapping[str, Iterable[str]]) -> DataFrame:
    """(id, topic, topic_flag) for every posts row and every topic."""
    return with_topic_hits(posts.select("id", "text", "hashtags"), topics).select(
        "id", "topic", flag_value(F.col("topic_hit")).alias("topic_flag")
    )


def watch_keyword_flags(posts: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """(id, keyword, keyword_flag) for every posts row and every watched keyword."""
    return with_keyword_hits(posts.select("id", "text", "hashtags"), keywords).select(
        "id", "keyword", flag_value(F.col("keyword_hit")).alias("keyword_flag")
    )


def subscriber_matches(posts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """(subscriber, id, terms): the posts that mention a term a subscriber
    tracks, with how many of their terms do.

    Posts are matched once with the distinct terms of all subscribers, however
    many track a term, and the hits are then handed to the subscribers. The rows
    of an id are brought together once, as lists of hits, and stay so.
    """
    tracked = subscriptions.where(F.col("subscriber").isNotNull() & F.col("term").isNotNull()).select("subscriber", "term").distinct()
    terms = TermTable(tracked.select(F.col("term").alias("label"), "term").distinct(), ())
    found = with_hit_labels(posts.select("id", "text", "hashtags"), terms).select("id", LABELS).repartition("id")
    hits = found.select("id", F.explode(LABELS).alias("term")).distinct()
    if fits_into_tasks(tracked, "subscriber", "term"):
        tracked = F.broadcast(tracked)
    return hits.join(tracked, "term").groupBy("subscriber", "id").agg(F.count(F.lit(1)).alias("terms"))
