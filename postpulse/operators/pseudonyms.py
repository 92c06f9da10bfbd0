"""Posts without ids and account names, for readers outside.

Equal accounts get equal pseudonyms, as author and where a post mentions them, so readers
can still follow who writes and who mentions whom. Everything follows from a secret by
keyed hashing: the same secret gives the same pseudonyms, and nobody without it can work
them out from a known name or id. No table of names is made or joined.

The secret is part of the query plan. Keep plans and event logs of such runs private.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters, combining marks, decimal digits and '_' right after an '@'.
HANDLE = r"(?<=@)[\p{L}\p{M}\p{Nd}_]+"
#: Shortest secret that can't be guessed by trying.
LEAST_SECRET = 32
_ROUNDS = 6


def _keyed(secret: str, purpose: str, value: Column) -> Column:
    """64 hex digits that follow from the value only with the secret."""
    inner = F.sha2(F.concat(F.lit(f"{purpose}:{secret}:"), value), 256)
    return F.sha2(F.concat(F.lit(f"{secret}:{purpose}:"), inner), 256)


def account_pseudonym(name: Column, secret: str) -> Column:
    """One name of letters and digits for all spellings of an account that differ in case."""
    return F.concat(F.lit("u"), F.substring(_keyed(secret, "account", F.lower(name)), 1, 32))


def with_hidden_handles(text: Column, secret: str) -> Column:
    """The text with the pseudonym in place of each handle; all else stays."""
    handles = F.regexp_extract_all(text, F.lit(HANDLE), F.lit(0))

    def joined(handles: Column) -> Column:
        hidden = F.transform(handles, lambda h: account_pseudonym(h, secret))
        pairs = F.zip_with(F.split(text, HANDLE, -1), hidden, lambda between, h: F.concat(between, F.coalesce(h, F.lit(""))))
        return F.array_join(pairs, "")

    return F.when(F.contains(text, F.lit("@")), joined(handles)).otherwise(text)


def hidden_id(id_: Column, secret: str) -> Column:
    """Another 64-bit number for each id, no two alike.

    The halves of the id are mixed in turn, each with a keyed hash of the other. Each
    step can be undone with the secret, so different ids stay different.
    """
    low = F.lit(0xFFFFFFFF)
    start = F.struct(F.shiftrightunsigned(id_, 32).alias("left"), id_.bitwiseAND(low).alias("right"))

    def mix(state: Column, step: Column) -> Column:
        hashed = _keyed(secret, "post", F.concat_ws(":", step.cast("string"), state["right"].cast("string")))
        number = F.conv(F.substring(hashed, 1, 8), 16, 10).cast("long")
        return F.struct(state["right"].alias("left"), state["left"].bitwiseXOR(number).alias("right"))

    return F.aggregate(F.array(*map(F.lit, range(_ROUNDS))), start, mix, lambda s: F.shiftleft(s["left"], 32).bitwiseOR(s["right"]))


def pseudonymous_posts(posts: DataFrame, secret: str) -> DataFrame:
    """(post, date, name, text, retweets, country, hashtags) of every post, nulls kept."""
    if len(secret) < LEAST_SECRET:
        raise ValueError(f"the secret needs at least {LEAST_SECRET} characters")
    return posts.select(
        hidden_id(F.col("id"), secret).alias("post"), "date", account_pseudonym(F.col("name"), secret).alias("name"),
        with_hidden_handles(F.col("text"), secret).alias("text"), "retweets", "country",
        with_hidden_handles(F.col("hashtags"), secret).alias("hashtags"))
