"""Influence of accounts: rank by the rank of those who mention them.

The ranks are those of a random reader who follows mentions, and with probability
``1 - FOLLOW``, or at an account that mentions nobody, goes on at any account. Written
as ``rank = c * y``, the number ``y`` of an account is 1 plus ``FOLLOW`` times what its
mentioners hand it, and ``c`` makes the ranks sum to 1. So the rank that accounts
without mentions hand back to all needs no sum of its own in each round.

Each round adds what reaches an account over one more mention. Only accounts that
mention others take part in the rounds; the rest are ranked once at the end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Probability that the reader follows a mention.
FOLLOW = 0.85
#: Largest relative error of a rank when the rounds stop.
TOLERANCE = 1e-4
#: Rounds planned together; their result is stored.
ROUNDS = 4


def mentioned(text: str = "text") -> Column:
    """The distinct handles that a text mentions, in lower case."""
    pieces = F.filter(F.split(text, "[ \t\n\r]"), lambda p: p.startswith("@"))
    handles = F.transform(pieces, lambda p: F.rtrim(F.lower(F.substring(p, F.lit(2), F.length(p))), F.lit(".,:;!?")))
    return F.array_distinct(F.array_remove(handles, ""))


def mention_counts(posts: DataFrame) -> DataFrame:
    """(account, handle, posts): how many posts of an account mention a handle."""
    named = posts.where(F.col("name").isNotNull())
    return (
        named.select(F.lower("name").alias("account"), F.explode(mentioned()).alias("handle"))
        .groupBy("account", "handle").agg(F.count(F.lit(1)).alias("posts"))
    )


def mention_influence(posts: DataFrame, store: Callable[[DataFrame], DataFrame], follow: float = FOLLOW,
                      tolerance: float = TOLERANCE, rounds: int = ROUNDS) -> DataFrame:
    """(account, rank, mentioned_by) of every account that posts or is mentioned.

    ``store`` writes a DataFrame to shared storage and reads it back. The rounds stop
    when no rank can be off by more than ``tolerance`` of itself: either all that is
    still to come is less, or the last rounds shrank every account's additions by a
    common factor, and so will the next ones.
    """
    counts = mention_counts(posts)
    totals = counts.groupBy("account").agg(F.sum("posts").alias("all"))
    edges = store(counts.join(totals, "account").select("account", "handle", (F.lit(follow) * F.col("posts") / F.col("all")).alias("share")))
    active = store(edges.select("account").distinct())
    within = store(edges.join(active.withColumnRenamed("account", "handle"), "handle", "left_semi"))

    # y: the sum so far; z: what the last round added; y0 and z0: the same ``rounds`` before.
    state = active.select("account", F.lit(1.0).alias("y"), F.lit(1.0).alias("z"))
    while True:
        state = state.withColumns({"y0": F.col("y"), "z0": F.col("z")})
        for _ in range(rounds):
            zero = F.lit(0.0)
            handed = within.join(state.select("account", "z"), "account").select(
                F.col("handle").alias("account"), zero.alias("y"), (F.col("z") * F.col("share")).alias("z"), zero.alias("y0"), zero.alias("z0"))
            state = state.withColumn("z", zero).unionByName(handed).groupBy("account").agg(
                (F.sum("y") + F.sum("z")).alias("y"), F.sum("z").alias("z"), F.max("y0").alias("y0"), F.max("z0").alias("z0"))
        state = store(state)
        left, factor, added = state.agg(F.sum("z"), F.max(F.try_divide("z", "z0")), F.max(1 - F.col("y0") / F.col("y"))).head()
        if not left or left * follow / (1 - follow) <= tolerance or factor < 1 and added * factor / (1 - factor) <= tolerance:
            break
        state = state.select("account", "y", "z")

    handed = edges.join(state.select("account", "y"), "account").select(
        F.col("handle").alias("account"), (F.col("y") * F.col("share")).alias("y"), F.lit(1).alias("by"))
    names = posts.where(F.col("name").isNotNull()).select(F.lower("name").alias("account")).distinct()
    ranked = store(
        handed.unionByName(names.select("account", F.lit(0.0).alias("y"), F.lit(0).alias("by")))
        .groupBy("account").agg((F.sum("y") + 1).alias("y"), F.sum("by").alias("mentioned_by"))
    )
    total = ranked.agg(F.sum("y")).head()[0]
    return ranked.select("account", (F.col("y") / F.lit(total)).alias("rank"), "mentioned_by")
