"""Hashtags that go together: frequent sets of tags and the rules they give."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .summaries import distinct_hashtags

#: A set of tags is frequent from so many posts on.
LEAST_POSTS = 5
#: It must also be on this share of the posts that have tags.
LEAST_SHARE = 0.001


def hashtag_associations(posts: DataFrame, store: Callable[[DataFrame], DataFrame], least_posts: int = LEAST_POSTS,
                         least_share: float = LEAST_SHARE) -> DataFrame:
    """(others, hashtag, posts, confidence, lift) for every tag of every frequent set.

    ``posts`` have the whole set. ``confidence`` is their share of the posts that have
    all ``others``; ``lift`` compares it with the tag's share of all posts with tags.

    The sets are mined on the cluster, of any size. Every part of a frequent set is
    frequent too, so all the counts that a rule needs are among the mined sets.
    ``store`` writes a DataFrame to shared storage and reads it back.
    """
    tagged = store(posts.select(distinct_hashtags().alias("items")).where(F.size("items") > 0))
    total = tagged.count()
    # Rounded first, so that a share of exactly so many posts isn't taken for a little more.
    least = max(least_posts, math.ceil(round(total * least_share, 6)), 1)
    if total < least:
        sets = posts.sparkSession.createDataFrame([], "items array<string>, freq long")
    else:
        sets = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(tagged).freqItemsets
    sets = store(sets.select(F.array_sort("items").alias("items"), "freq"))
    rules = sets.where(F.size("items") > 1).select("items", F.col("freq").alias("posts"), F.explode("items").alias("hashtag"))
    rules = rules.select(F.array_remove("items", F.col("hashtag")).alias("others"), "hashtag", "posts")
    with_others = sets.select(F.col("items").alias("others"), F.col("freq").alias("__others"))
    with_tag = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("hashtag"), F.col("freq").alias("__tag"))
    confidence = F.col("posts") / F.col("__others")
    return rules.join(with_others, "others").join(with_tag, "hashtag").select(
        "others", "hashtag", "posts", confidence.alias("confidence"), (confidence / (F.col("__tag") / F.lit(total))).alias("lift"))
