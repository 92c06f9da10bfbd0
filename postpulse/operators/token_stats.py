"""Token statistics: frequencies, lexicon coverage and candidate words.

Each post's tokens are exploded once into (token, occurrence, first-in-post)
rows and counted with a partial aggregation, so frequent tokens such as the
empty token are combined on every executor before the shuffle. "First in
post" comes from ``array_distinct`` over the post's own tokens, which keeps
the per-post work linear in its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_day
from ..functions.sentiment import Scorer
from ..functions.text import tokens
from .flags import with_labels_hit
from .scoring import with_polarity
from .summaries import label_counts, ranked_top
from .term_join import TermTable


def token_occurrences(posts: DataFrame) -> DataFrame:
    """(token, occ, first) rows: one per token with occ=1, first=0 plus one
    per distinct token of the post with occ=0, first=1."""
    toks = tokens("text")
    every = F.transform(toks, lambda t: F.struct(t.alias("token"), F.lit(1).alias("occ"), F.lit(0).alias("first")))
    firsts = F.transform(
        F.array_distinct(toks), lambda t: F.struct(t.alias("token"), F.lit(0).alias("occ"), F.lit(1).alias("first"))
    )
    return posts.select(F.inline(F.concat(every, firsts)))


def token_frequencies(posts: DataFrame) -> DataFrame:
    """(token, occurrences, posts) per distinct token, the empty token included."""
    return token_occurrences(posts).groupBy("token").agg(
        F.sum("occ").cast("long").alias("occurrences"), F.sum("first").cast("long").alias("posts")
    )


def lexicon_hits(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """(word, polarity, occurrences, posts) for lexicon words that occur as tokens.

    With a literal lexicon the token stream is filtered to lexicon words
    before the shuffle, so only hits are aggregated.
    """
    occ = token_occurrences(posts)
    if scorer.literal is not None:
        hits = with_polarity(occ, scorer).where(F.col("polarity") != 0)
        agg = hits.groupBy("token", "polarity").agg(
            F.sum("occ").cast("long").alias("occurrences"), F.sum("first").cast("long").alias("posts")
        )
        return agg.select(F.col("token").alias("word"), "polarity", "occurrences", "posts")
    freq = token_frequencies(posts)
    return freq.join(scorer.lexicon, freq.token == scorer.lexicon.word).select(
        "word", F.col("polarity").cast("int").alias("polarity"), "occurrences", "posts"
    )


def sentiment_shift_words(posts: DataFrame, scorer: Scorer, days: int = 7) -> DataFrame:
    """Per UTC day and lexicon word: what the word adds to the day's mean polarity
    against the ``days`` before it, pooled.

    Returns ``day, word, polarity, occurrences, week_before, contribution``. The
    contributions of a day add up to the mean polarity of its tokens minus that of the
    tokens before. Days without tokens, or with none before them, have no rows.

    Tokens are counted per day first. Each count is then handed to its own day and to
    the days that look back on it, so no step orders the days.
    """
    def with_before(counts: DataFrame, *keys: str) -> DataFrame:
        ahead = F.explode(F.sequence(F.lit(0), F.lit(days))).alias("__ahead")
        spread = counts.select("day", *keys, "n", ahead).withColumn("day", F.date_add("day", F.col("__ahead")))
        now = F.col("__ahead") == 0
        return spread.groupBy("day", *keys).agg(
            F.sum(F.when(now, F.col("n")).otherwise(0)).alias("on_day"), F.sum(F.when(now, 0).otherwise(F.col("n"))).alias("before"))

    dated = posts.where(F.col("date").isNotNull()).select(utc_day("date").alias("day"), tokens("text").alias("tokens"))
    totals = with_before(dated.groupBy("day").agg(F.sum(F.size("tokens")).alias("n")))
    totals = totals.where("on_day > 0 AND before > 0").select("day", F.col("on_day").alias("__all"), F.col("before").alias("__all_before"))
    found = with_polarity(dated.select("day", F.explode("tokens").alias("token")), scorer).where(F.col("polarity") != 0)
    words = with_before(found.groupBy("day", "token", "polarity").agg(F.count(F.lit(1)).alias("n")), "token", "polarity")
    change = F.col("on_day") / F.col("__all") - F.col("before") / F.col("__all_before")
    return words.join(totals, "day").select(
        "day", F.col("token").alias("word"), F.col("polarity").cast("int").alias("polarity"),
        F.col("on_day").alias("occurrences"), F.col("before").alias("week_before"), (F.col("polarity") * change).alias("contribution"))


def unmatched_tokens(posts: DataFrame, scorer: Scorer, k: int = 200) -> DataFrame:
    """The k most frequent tokens that no word list scores, ranked by
    occurrences (descending) then token (ascending by code point)."""
    rows = posts.select(F.explode(tokens("text")).alias("token"))
    zero = with_polarity(rows, scorer).where(F.col("polarity") == 0)
    counts = zero.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    return ranked_top(counts, [F.col("occurrences").desc(), F.col("token").asc()], k, ["token", "occurrences"])


def top_tokens(posts: DataFrame, k: int = 100, tracked: int = 10_000) -> DataFrame:
    """The k most frequent tokens with their estimated counts.

    Every task keeps a sketch of ``tracked`` tokens and only the sketches are
    merged, so rare tokens are never shuffled. Counts are off by at most about
    3.5 / ``tracked`` of all tokens.
    """
    top = posts.select(F.explode(tokens("text")).alias("token")).agg(
        F.expr(f"approx_top_k(token, {int(k)}, {int(tracked)})").alias("__top"))
    return top.select(F.inline("__top").alias("token", "occurrences")).select(
        "token", F.col("occurrences").cast("double").alias("occurrences"))


def topic_term_candidates(posts: DataFrame, topics: Mapping[str, Iterable[str]] | TermTable) -> DataFrame:
    """(topic, word, hit_posts, posts, lift): how much more often a topic's posts have a word.

    Words are the distinct lower-cased tokens of a post. Those that contain a term of the
    topic are left out. ``lift`` is the topic's share of the posts with the word, divided
    by its share of all posts.

    Each post is counted once per word under the null topic and once under each topic it
    hits. The word's own total then comes from one small row per topic.
    """
    words = F.array_remove(F.array_distinct(F.transform(tokens("text"), F.lower)), "")
    hits = with_labels_hit(posts.select("text", "hashtags"), topics, "__topics")
    counts = (
        hits.select(words.alias("words"), F.explode(F.concat("__topics", F.array(F.lit(None).cast("string")))).alias("topic"))
        .select("topic", F.explode("words").alias("word"))
        .groupBy("topic", "word").agg(F.count(F.lit(1)).alias("hit_posts"))
        .withColumn("posts", F.max(F.when(F.col("topic").isNull(), F.col("hit_posts"))).over(Window.partitionBy("word")))
        .where(F.col("topic").isNotNull())
    )
    # A word is tested for terms like a post that has no other text.
    tested = counts.withColumns({"text": F.col("word"), "hashtags": F.lit(None).cast("string")})
    new = with_labels_hit(tested, topics, "__named").where(~F.array_contains("__named", F.col("topic")))
    totals = label_counts(posts.select("text", "hashtags"), topics, "topic").select(
        "topic", (F.col("hit_posts") / F.col("posts")).alias("__share"))
    return new.join(totals, "topic").select(
        "topic", "word", "hit_posts", "posts", (F.col("hit_posts") / F.col("posts") / F.col("__share")).alias("lift"))
