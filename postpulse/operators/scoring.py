"""Tokens, token polarities and sentiment scores.

With a literal lexicon (the usual case, see ``postpulse.functions.sentiment``)
every score is a per-row projection over the post's token array. With a
lexicon beyond the literal bound, tokens are exploded and equi-joined to the
lexicon table; Spark then picks a broadcast or shuffled join from its own
runtime size statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sentiment import Scorer, ratio
from ..functions.text import has_tokens, tokens

_TEXT = "__text"
_POLSUM = "__polarity_sum"
_NTOK = "__tokens"
_TOKENS = "__token_array"


def post_tokens(posts: DataFrame) -> DataFrame:
    """(id, pos, token): one row per token of each posts row, pos 0-based."""
    return posts.select("id", F.posexplode(tokens("text")).alias("pos", "token")).select(
        "id", F.col("pos").cast("int").alias("pos"), "token"
    )


def _join_polarity(token_rows: DataFrame, scorer: Scorer, token_col: str = "token") -> DataFrame:
    lex = scorer.lexicon.select(F.col("word").alias("__word"), F.col("polarity").alias("__pol"))
    joined = token_rows.join(lex, F.col(token_col) == F.col("__word"), "left")
    return joined.withColumn("polarity", F.coalesce(F.col("__pol"), F.lit(0)).cast("int")).drop("__word", "__pol")


def with_polarity(token_rows: DataFrame, scorer: Scorer, token_col: str = "token") -> DataFrame:
    """Add ``polarity`` (1, -1 or 0) to rows holding one token each."""
    if scorer.literal is not None:
        return token_rows.withColumn("polarity", scorer.literal.polarity(token_col))
    return _join_polarity(token_rows, scorer, token_col)


def token_polarity(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """(id, pos, token, polarity) for every token of every posts row."""
    return with_polarity(post_tokens(posts), scorer).select("id", "pos", "token", "polarity")


def with_token_stats(df: DataFrame, scorer: Scorer, text: str = "text") -> DataFrame:
    """Add the polarity sum and the token count of ``text`` to every row.

    Literal path: two expressions over the token array, no shuffle. Join
    path: the tokens of each distinct text are joined to the lexicon and
    summed, and every row picks up the sums of its text; rows without tokens
    get (0, 0).
    """
    if scorer.literal is not None:
        with_tokens = df.select("*", tokens(text).alias(_TOKENS))
        return with_tokens.select(
            *[F.col(c) for c in df.columns],
            scorer.literal.polarity_sum(_TOKENS).alias(_POLSUM),
            F.size(_TOKENS).alias(_NTOK),
        )
    texts = df.select(F.col(text).alias(_TEXT)).where(F.col(_TEXT).isNotNull()).distinct()
    sums = (
        with_polarity(texts.select(_TEXT, F.explode(tokens(_TEXT)).alias("__token")), scorer, "__token")
        .groupBy(_TEXT)
        .agg(F.sum("polarity").cast("int").alias(_POLSUM), F.count(F.lit(1)).cast("int").alias(_NTOK))
    )
    return df.join(sums, F.col(text) == F.col(_TEXT), "left").select(
        *[F.col(c) for c in df.columns],
        F.coalesce(F.col(_POLSUM), F.lit(0)).alias(_POLSUM),
        F.coalesce(F.col(_NTOK), F.lit(0)).alias(_NTOK),
    )


def score_of_stats() -> Column:
    return ratio(F.col(_POLSUM), F.col(_NTOK))


def with_score(df: DataFrame, scorer: Scorer, text: str = "text", score: str = "score",
               scored: str | None = None) -> DataFrame:
    """Add the sentiment ``score`` of ``text`` (null when it has no tokens)
    and, if ``scored`` is given, a boolean column telling whether it has any."""
    stats = with_token_stats(df, scorer, text)
    extra = [score_of_stats().alias(score)]
    if scored is not None:
        extra.append(has_tokens(text).alias(scored))
    return stats.select(*[F.col(c) for c in df.columns], *extra)


def sentiment_by_id(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """(id, score) pooling the tokens of all rows that share an id.

    Per-row sums are combined with a partial aggregation, so an id spread
    over many rows is pre-reduced on every executor before the shuffle.
    Ids whose rows have no tokens are absent.
    """
    if scorer.literal is not None:
        stats = with_token_stats(posts.select("id", "text"), scorer)
        per_id = stats.groupBy("id").agg(F.sum(_POLSUM).alias(_POLSUM), F.sum(_NTOK).alias(_NTOK))
    else:
        exploded = posts.select("id", F.explode(tokens("text")).alias("__token"))
        per_id = with_polarity(exploded, scorer, "__token").groupBy("id").agg(
            F.sum("polarity").alias(_POLSUM), F.count(F.lit(1)).alias(_NTOK)
        )
    return per_id.where(F.col(_NTOK) > 0).select("id", score_of_stats().alias("score"))


def sentiment_by_text(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """(text, score) per distinct raw text that has tokens.

    Texts are de-duplicated first (a partial aggregation, safe for a text
    repeated on a large share of rows), so each distinct text is scored once.
    """
    texts = posts.where(has_tokens("text")).select("text").distinct()
    return with_score(texts, scorer).select("text", "score")
