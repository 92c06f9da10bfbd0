"""The per-post report and its keyed-join form.

``post_report`` builds the whole report in one projection over one scan: the
details, both flags and the score all derive from the same row, so no join is
needed. ``joined_report_by_id`` and the two partial joins reproduce the
report as keyed joins by id, where an id on k rows pools its score and
multiplies its rows; they are built from per-id flag counts so no join ever
pairs up the rows of a group.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import format_date_utc
from ..functions.sentiment import Scorer, ratio
from ..functions.text import clean_field, flag_value, has_tokens
from .flags import keyword_hit, topic_hit, with_topic_hit
from .scoring import _NTOK, _POLSUM, with_score, with_token_stats
from .term_join import TermTable

DETAIL_COLUMNS = ("id", "date", "text", "name", "country", "hashtags")
REPORT_COLUMNS = (*DETAIL_COLUMNS, "topic_flag", "keyword_flag", "score")


def _details() -> list[Column]:
    return [
        F.col("id"),
        format_date_utc("date").alias("date"),
        clean_field("text").alias("text"),
        clean_field("name").alias("name"),
        F.col("country"),
        F.col("hashtags"),
    ]


def post_details(posts: DataFrame) -> DataFrame:
    """Printable details: UTC date text, cleaned text and name, country and
    hashtags unchanged; retweets dropped."""
    return posts.select(*_details())


def post_report(posts: DataFrame, scorer: Scorer, keyword: str, terms: Iterable[str] | TermTable) -> DataFrame:
    """One row per posts row that has at least one token.

    Columns: the details, the topic flag, the keyword flag and the score.
    Flags and score read the raw text, never the cleaned one. Repeated ids
    are not merged: each row is scored from its own text. Rows are selected
    by testing the raw text, not the score, so the score is computed once.
    """
    kept = posts.where(has_tokens("text"))
    if isinstance(terms, TermTable):
        kept, topic = with_topic_hit(kept, terms), F.col("__topic_hit")
    else:
        topic = topic_hit(list(terms))
    scored = with_score(kept, scorer)
    return scored.select(
        *_details(),
        flag_value(topic).alias("topic_flag"),
        flag_value(keyword_hit(keyword)).alias("keyword_flag"),
        F.col("score"),
    )


def _null_as_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def report_lines(report: DataFrame) -> DataFrame:
    """Render report rows as the original comma-joined export lines.

    Layout: id ',(((' date ', ' text ', ' name ', ' country ', ' hashtags ','
    topic ',' keyword ',' score, nulls printed as 'null', then every '[', ']'
    and ')' deleted. The score prints as the shortest decimal that reads back
    to the same double, with exponent form below 0.001. Not CSV: no quoting.
    """
    details = F.concat_ws(", ", *[_null_as_text(F.col(c)) for c in DETAIL_COLUMNS[1:]])
    line = F.concat(
        _null_as_text(F.col("id")),
        F.lit(",((("),
        details,
        F.lit(","),
        _null_as_text(F.col("topic_flag")),
        F.lit(","),
        _null_as_text(F.col("keyword_flag")),
        F.lit(","),
        _null_as_text(F.col("score")),
    )
    return report.select(F.translate(line, "[])", "").alias("value"))


def _term_list(terms: Iterable[str] | TermTable) -> list[str] | TermTable:
    return terms if isinstance(terms, TermTable) else list(terms)


def _flag_counts_by_id(posts: DataFrame, scorer: Scorer | None, keyword: str | None,
                       terms: list[str] | TermTable) -> DataFrame:
    """Per id: how many of its rows are topic hits / misses, keyword hits /
    misses and, with a scorer, the pooled polarity sum and token count.
    Hits are computed in a projection first, then counted."""
    cols = [F.col("id"), F.col("text"), F.col("__t")]
    if keyword is not None:
        cols.append(keyword_hit(keyword).alias("__k"))
    base = with_topic_hit(posts.select("id", "text", "hashtags"), terms, "__t").select(*cols)
    aggs = [F.count_if(F.col("__t")).alias("__t_si"), F.count_if(~F.col("__t")).alias("__t_no")]
    if keyword is not None:
        aggs += [F.count_if(F.col("__k")).alias("__k_si"), F.count_if(~F.col("__k")).alias("__k_no")]
    if scorer is not None:
        base = with_token_stats(base, scorer)
        aggs += [F.sum(_POLSUM).alias(_POLSUM), F.sum(_NTOK).alias(_NTOK)]
    return base.groupBy("id").agg(*aggs)


def _by_flags(joined: DataFrame, keyword: bool) -> DataFrame:
    """Each row once per flag combination that its id has, with how often the
    combination occurs: ``__topic_rows`` times ``__keyword_rows``."""
    def rows(flag: str, si: str, no: str) -> Column:
        both = F.array(*(F.struct(F.lit(v).alias(flag), F.col(n).alias("rows")) for v, n in (("SI", si), ("NO", no))))
        return F.explode(F.filter(both, lambda f: f["rows"] > 0))

    out = joined.withColumn("__t", rows("topic_flag", "__t_si", "__t_no"))
    out = out.withColumn("topic_flag", F.col("__t.topic_flag")).withColumn("__topic_rows", F.col("__t.rows"))
    if not keyword:
        return out.withColumn("__keyword_rows", F.lit(1).cast("long"))
    out = out.withColumn("__k", rows("keyword_flag", "__k_si", "__k_no"))
    return out.withColumn("keyword_flag", F.col("__k.keyword_flag")).withColumn("__keyword_rows", F.col("__k.rows"))


def _repeated(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Each row as often as its flag combination occurs."""
    for times in ("__topic_rows", "__keyword_rows"):
        rows = rows.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col(times))))
    return rows.select(*columns)


def details_topic_join(posts: DataFrame, terms: Iterable[str] | TermTable) -> DataFrame:
    """Details joined by id to the topic flags: an id on k rows gives k*k rows."""
    counts = _flag_counts_by_id(posts, None, None, _term_list(terms))
    return _repeated(_by_flags(post_details(posts).join(counts, "id"), keyword=False), [*DETAIL_COLUMNS, "topic_flag"])


def details_topic_keyword_join(posts: DataFrame, terms: Iterable[str] | TermTable, keyword: str) -> DataFrame:
    """Details joined by id to topic and keyword flags: k*k*k rows per id."""
    counts = _flag_counts_by_id(posts, None, keyword, _term_list(terms))
    joined = _by_flags(post_details(posts).join(counts, "id"), keyword=True)
    return _repeated(joined, [*DETAIL_COLUMNS, "topic_flag", "keyword_flag"])


def _pooled(posts: DataFrame, scorer: Scorer, keyword: str, terms: Iterable[str] | TermTable) -> DataFrame:
    counts = _flag_counts_by_id(posts, scorer, keyword, _term_list(terms)).where(F.col(_NTOK) > 0)
    counts = counts.withColumn("score", ratio(F.col(_POLSUM), F.col(_NTOK)))
    return _by_flags(post_details(posts).join(counts, "id"), keyword=True)


def pooled_report_by_id(posts: DataFrame, scorer: Scorer, keyword: str,
                        terms: Iterable[str] | TermTable) -> DataFrame:
    """The rows of :func:`joined_report_by_id` with their number in ``copies``.

    A post has one row for each combination of flags among the rows of its id,
    four at most, so an id on very many rows makes no more output than others.
    """
    copies = (F.col("__topic_rows") * F.col("__keyword_rows")).alias("copies")
    return _pooled(posts, scorer, keyword, terms).select(*REPORT_COLUMNS, copies)


def joined_report_by_id(posts: DataFrame, scorer: Scorer, keyword: str,
                        terms: Iterable[str] | TermTable) -> DataFrame:
    """The report as keyed joins build it: each id's rows multiplied k*k*k
    times, with the id's pooled score; ids without tokens give no rows.
    Equal to :func:`post_report` when ids are unique. For ids on many rows use
    :func:`pooled_report_by_id`, which counts the copies instead."""
    return _repeated(_pooled(posts, scorer, keyword, terms), list(REPORT_COLUMNS))


def run_counts(posts: DataFrame) -> DataFrame:
    """The stage row counts of the report job, in one aggregation.

    total_posts, keyword_rows and topic_rows all count posts rows (every row
    gets a flag); scored_ids counts distinct ids with at least one token.
    """
    agg = posts.agg(
        F.count(F.lit(1)).alias("total_posts"),
        F.count_distinct(F.when(has_tokens("text"), F.col("id"))).alias("scored_ids"),
    )
    return agg.select(
        "total_posts",
        F.col("total_posts").alias("keyword_rows"),
        F.col("total_posts").alias("topic_rows"),
        "scored_ids",
    )


def match_summary(posts: DataFrame, keyword: str, terms: Iterable[str] | TermTable) -> DataFrame:
    """Count and share of keyword hits and topic hits among all posts rows."""
    agg = with_topic_hit(posts.select("text", "hashtags"), terms).agg(
        F.count(F.lit(1)).alias("total_posts"),
        F.count_if(keyword_hit(keyword)).alias("keyword_posts"),
        F.count_if(F.col("__topic_hit")).alias("topic_posts"),
    )
    return agg.select(
        "total_posts",
        "keyword_posts",
        "topic_posts",
        ratio(F.col("keyword_posts"), F.col("total_posts")).alias("keyword_share"),
        ratio(F.col("topic_posts"), F.col("total_posts")).alias("topic_share"),
    )
