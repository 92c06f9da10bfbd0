"""Dashboard tables over scored posts.

Every summary is one group-by over a single scan: the score and both flags
are per-row projections, and Spark's partial aggregation combines each group
on every executor before the shuffle, so a very busy account, country or day
is pre-reduced rather than sent whole to one task. Top-k reports use a
bounded ordered take, never a global sort.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_day, utc_hour
from ..functions.sentiment import Scorer, ratio
from ..functions.text import flag_value
from .flags import keyword_hit, keyword_labels, label_names, with_labels_hit, with_topic_hit
from .scoring import with_score
from .term_join import TermTable


def scored_posts(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Posts with ``score`` (null without tokens) and boolean ``scored``."""
    return with_score(posts, scorer, scored="scored")


def _score_aggs(score: str = "score", scored: str = "scored", signs: bool = False) -> list[Column]:
    aggs = [
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col(scored)).alias("scored_posts"),
        F.avg(F.when(F.col(scored), F.col(score))).alias("mean_score"),
    ]
    if signs:
        aggs += [
            F.count_if(F.col(scored) & (F.col(score) > 0)).alias("positive_posts"),
            F.count_if(F.col(scored) & (F.col(score) < 0)).alias("negative_posts"),
        ]
    return aggs


def sentiment_by_country(posts: DataFrame, scorer: Scorer, keyword: str) -> DataFrame:
    """Per country as stored: volume, scored rows, mean score, positive and
    negative rows and keyword hits."""
    return (
        scored_posts(posts.select("country", "text", "hashtags"), scorer)
        .groupBy("country")
        .agg(*_score_aggs(signs=True), F.count_if(keyword_hit(keyword)).alias("keyword_posts"))
    )


def sentiment_by_day(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Per UTC calendar day (null dates form one group): volume and sentiment."""
    return (
        scored_posts(posts.select(utc_day("date").alias("day"), "text"), scorer)
        .groupBy("day")
        .agg(*_score_aggs(signs=True))
    )


def daily_country_sentiment(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Per (UTC day, country): volume, scored rows and mean score."""
    return (
        scored_posts(posts.select(utc_day("date").alias("day"), "country", "text"), scorer)
        .groupBy("day", "country")
        .agg(*_score_aggs())
    )


def sentiment_by_account(posts: DataFrame, scorer: Scorer, keyword: str,
                         terms: Iterable[str] | TermTable) -> DataFrame:
    """Per account name as stored: volume, sentiment, keyword and topic hits."""
    hits = with_topic_hit(posts.select("name", "text", "hashtags"), terms)
    return (
        scored_posts(hits, scorer)
        .groupBy("name")
        .agg(
            *_score_aggs(),
            F.count_if(keyword_hit(keyword)).alias("keyword_posts"),
            F.count_if(F.col("__topic_hit")).alias("topic_posts"),
        )
    )


def flag_crosstab(posts: DataFrame, scorer: Scorer, keyword: str, terms: Iterable[str] | TermTable) -> DataFrame:
    """Posts and sentiment for each (topic_flag, keyword_flag) pair present."""
    flagged = with_topic_hit(posts.select("text", "hashtags"), terms).select(
        "text",
        flag_value(F.col("__topic_hit")).alias("topic_flag"),
        flag_value(keyword_hit(keyword)).alias("keyword_flag"),
    )
    return scored_posts(flagged, scorer).groupBy("topic_flag", "keyword_flag").agg(*_score_aggs())


def keyword_daily_counts(posts: DataFrame, keyword: str) -> DataFrame:
    """Per UTC day: posts, keyword hits and their share."""
    agg = posts.groupBy(utc_day("date").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(keyword_hit(keyword)).alias("keyword_posts")
    )
    return agg.withColumn("keyword_share", ratio(F.col("keyword_posts"), F.col("posts")))


def label_counts(rows: DataFrame, labels: Mapping[str, Iterable[str]] | TermTable, name: str,
                 by: tuple[str, ...] = (), scores: bool = False) -> DataFrame:
    """Per group of ``by`` and label (column ``name``): all its ``posts``, the
    ``hit_posts`` among them and, with ``scores``, the ``mean_score`` of the hits.

    A row is counted once for itself, under the null label, and once for each
    label it hits. The counts of the null label are then handed to every label,
    so labels without a hit have their row too. That step works on one row per
    group and label.
    """
    carried = ["score", "scored"] if scores else []
    counted = F.explode(F.concat("__hit_labels", F.array(F.lit(None).cast("string")))).alias(name)
    mean = F.avg(F.when(F.col("scored"), F.col("score"))) if scores else F.lit(None).cast("double")
    counts = (
        with_labels_hit(rows, labels, "__hit_labels").select(*by, *carried, counted)
        .groupBy(*by, name).agg(F.count(F.lit(1)).alias("__n"), mean.alias("__mean"))
    )
    every = F.col(name).isNull()
    spread = counts.select(
        *by,
        F.when(every, F.col("__n")).alias("__all"),
        F.when(~every, F.col("__n")).alias("__hits"),
        F.when(~every, F.col("__mean")).alias("__mean"),
        F.explode(F.when(every, label_names(labels)).otherwise(F.array(name))).alias(name),
    )
    return spread.groupBy(*by, name).agg(
        F.max("__all").alias("posts"),
        F.coalesce(F.max("__hits"), F.lit(0).cast("long")).alias("hit_posts"),
        *([F.max("__mean").alias("mean_score")] if scores else []),
    )


def topic_daily_counts(posts: DataFrame, topics: Mapping[str, Iterable[str]] | TermTable) -> DataFrame:
    """Per UTC day and topic: posts that day, topic hits and their share.

    Every topic gets a row on every day with posts, with 0 hits if none.
    """
    days = posts.select(utc_day("date").alias("day"), "text", "hashtags")
    return label_counts(days, topics, "topic", by=("day",)).withColumn(
        "share", ratio(F.col("hit_posts"), F.col("posts")))


def keyword_hour_profile(posts: DataFrame, keyword: str, terms: Iterable[str] | TermTable) -> DataFrame:
    """Per UTC hour of day (non-null dates): posts, keyword and topic hits."""
    dated = posts.where(F.col("date").isNotNull()).select("date", "text", "hashtags")
    return (
        with_topic_hit(dated, terms)
        .groupBy(utc_hour("date").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if(keyword_hit(keyword)).alias("keyword_posts"),
            F.count_if(F.col("__topic_hit")).alias("topic_posts"),
        )
    )


def topic_summary(posts: DataFrame, scorer: Scorer, topics: Mapping[str, Iterable[str]] | TermTable) -> DataFrame:
    """Per topic: all posts, topic hits, their share and their mean score."""
    counts = label_counts(scored_posts(posts.select("text", "hashtags"), scorer), topics, "topic", scores=True)
    return counts.select("topic", F.col("posts").alias("total_posts"), "hit_posts",
                         ratio(F.col("hit_posts"), F.col("posts")).alias("share"), "mean_score")


def watch_keyword_summary(posts: DataFrame, scorer: Scorer, keywords: Iterable[str] | TermTable) -> DataFrame:
    """Per watched keyword: hits, their share of all posts and their mean score."""
    scored = scored_posts(posts.select("text", "hashtags"), scorer)
    counts = label_counts(scored, keyword_labels(keywords), "keyword", scores=True)
    return counts.select("keyword", "hit_posts", ratio(F.col("hit_posts"), F.col("posts")).alias("share"), "mean_score")


def sentiment_classes(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Exactly four rows: positive, negative, neutral and unscored posts."""
    s = scored_posts(posts.select("text"), scorer)
    counts = s.agg(
        F.count_if(F.col("scored") & (F.col("score") > 0)).alias("positive"),
        F.count_if(F.col("scored") & (F.col("score") < 0)).alias("negative"),
        F.count_if(F.col("scored") & (F.col("score") == 0)).alias("neutral"),
        F.count_if(~F.col("scored")).alias("unscored"),
    )
    return counts.select(
        F.expr("stack(4, 'positive', positive, 'negative', negative, 'neutral', neutral, 'unscored', unscored)")
        .alias("class", "posts")
    )


def ranked_top(df: DataFrame, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    ``limit`` after ``orderBy`` plans a per-partition top-k and a merge of at
    most k rows per partition; the rank is numbered over those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def _extreme_posts(posts: DataFrame, scorer: Scorer, k: int, descending: bool) -> DataFrame:
    s = scored_posts(posts.select("id", "text", "name"), scorer).where(F.col("scored"))
    score_order = F.col("score").desc() if descending else F.col("score").asc()
    order = [score_order, F.col("id").asc(), F.col("text").asc_nulls_last(), F.col("name").asc_nulls_last()]
    return ranked_top(s, order, k, ["id", "score", "text", "name"])


def most_positive_posts(posts: DataFrame, scorer: Scorer, k: int = 100) -> DataFrame:
    """The k scored posts with the highest score, ties by id, text, name."""
    return _extreme_posts(posts, scorer, k, descending=True)


def most_negative_posts(posts: DataFrame, scorer: Scorer, k: int = 100) -> DataFrame:
    """The k scored posts with the lowest score, ties by id, text, name."""
    return _extreme_posts(posts, scorer, k, descending=False)


def top_keyword_accounts(posts: DataFrame, keyword: str, k: int = 20) -> DataFrame:
    """The k named accounts with the most keyword hits (ties by name)."""
    per_name = (
        posts.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count_if(keyword_hit(keyword)).alias("keyword_posts"), F.count(F.lit(1)).alias("posts"))
        .where(F.col("keyword_posts") > 0)
    )
    order = [F.col("keyword_posts").desc(), F.col("name").asc()]
    return ranked_top(per_name, order, k, ["name", "keyword_posts", "posts"])


def topic_keyword_matrix(posts: DataFrame, scorer: Scorer, topics: Mapping[str, Iterable[str]] | TermTable,
                         keywords: Iterable[str] | TermTable) -> DataFrame:
    """Per (topic, watched keyword): posts that hit both, and their mean score.

    Only the pairs that a post hits are counted; pairs without a post are added
    from the two lists.
    """
    keywords = keyword_labels(keywords)
    rows = with_labels_hit(scored_posts(posts.select("text", "hashtags"), scorer), topics, "__topics")
    rows = with_labels_hit(rows.where(F.size("__topics") > 0), keywords, "__keywords")
    hits = (
        rows.select("score", "scored", "__keywords", F.explode("__topics").alias("topic"))
        .select("score", "scored", "topic", F.explode("__keywords").alias("keyword"))
        .groupBy("topic", "keyword")
        .agg(F.count(F.lit(1)).alias("posts"), F.avg(F.when(F.col("scored"), F.col("score"))).alias("mean_score"))
    )
    pairs = (
        posts.sparkSession.range(1).select(F.explode(label_names(topics)).alias("topic"))
        .select("topic", F.explode(label_names(keywords)).alias("keyword"),
                F.lit(0).cast("long").alias("posts"), F.lit(None).cast("double").alias("mean_score"))
    )
    return hits.unionByName(pairs).groupBy("topic", "keyword").agg(
        F.max("posts").alias("posts"), F.max("mean_score").alias("mean_score"))


def account_daily_activity(posts: DataFrame, scorer: Scorer, keyword: str) -> DataFrame:
    """Per account name and UTC day: posts, keyword hits and sentiment."""
    return (
        scored_posts(posts.select("name", utc_day("date").alias("day"), "text", "hashtags"), scorer)
        .groupBy("name", "day")
        .agg(*_score_aggs(), F.count_if(keyword_hit(keyword)).alias("keyword_posts"))
        .select("name", "day", "posts", "keyword_posts", "scored_posts", "mean_score")
    )


def distinct_hashtags(hashtags: str = "hashtags") -> Column:
    """The hashtags of a post, split at spaces and commas and lower-cased, each once."""
    return F.array_distinct(F.array_remove(F.split(F.lower(hashtags), "[ ,]"), ""))


def trending_hashtags(posts: DataFrame) -> DataFrame:
    """Per UTC day and hashtag: posts, posts in the week before, and the rank of
    the rise among the day's tags.

    Tags are split at spaces and commas, lower-cased, and count once per post.
    The windows run over counts: one row per tag and day.
    """
    counts = (
        posts.where(F.col("date").isNotNull()).select(utc_day("date").alias("day"), F.explode(distinct_hashtags()).alias("hashtag"))
        .groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("posts"))
    )
    week = Window.partitionBy("hashtag").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    counts = counts.withColumn("week_before", F.coalesce(F.sum("posts").over(week), F.lit(0).cast("long")))
    rise = Window.partitionBy("day").orderBy((7 * F.col("posts") - F.col("week_before")).desc(), "hashtag")
    return counts.withColumn("rank", F.row_number().over(rise))
