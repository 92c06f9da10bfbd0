"""Merging decoded messages into the post table by id.

One partial aggregation by id picks each id's winning row: the latest good
message (greatest log timestamp, then greatest offset) when the id has any,
else the stored row with the most retweets (null lowest). The winner is the
maximum of an ordering struct, so rows of a hot id are reduced on every
executor instead of being gathered into one task. The merge is idempotent:
merging the same messages into its own output changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import post_digest
from ..sources.messages import good_posts
from ..sources.posts import POST_COLUMNS


def merge_posts(posts: DataFrame, decoded_messages: DataFrame) -> DataFrame:
    """The post table after merging good messages; one row per distinct id.

    ``decoded_messages`` is the output of
    :func:`postpulse.sources.messages.with_decoded_post`; bad messages change
    nothing, and a message replaces the whole row (missing fields become null).
    """
    post = F.struct(*POST_COLUMNS).alias("post")
    from_messages = good_posts(decoded_messages).select(
        "id",
        F.struct(
            F.lit(1).alias("src"),
            F.col("timestamp").alias("ts"),
            F.col("offset").alias("off"),
            F.lit(None).cast("int").alias("rt"),
            post,
        ).alias("__v"),
    )
    from_table = posts.select(
        "id",
        F.struct(
            F.lit(0).alias("src"),
            F.lit(None).cast("timestamp").alias("ts"),
            F.lit(None).cast("long").alias("off"),
            F.col("retweets").alias("rt"),
            post,
        ).alias("__v"),
    )
    winners = from_table.unionByName(from_messages).groupBy("id").agg(F.max("__v").alias("__v"))
    return winners.select(*[F.col(f"__v.post.{c}").alias(c) for c in POST_COLUMNS])


def reconcile_posts(posts: DataFrame, decoded_messages: DataFrame) -> DataFrame:
    """(id, status, seen_at): how the post table stands against the message log.

    ``unlogged`` ids have no good message and ``missing`` ones no post. Others are
    ``current`` if a post of the id equals its latest message in all columns, else
    ``outdated``. ``seen_at`` is the time of the latest message.

    Only digests of the posts are shuffled, and equal rows are merged first.
    """
    stored = posts.select("id", post_digest().alias("content"), F.lit(True).alias("stored"),
                          F.lit(None).cast("struct<timestamp:timestamp,offset:bigint>").alias("place"))
    logged = good_posts(decoded_messages).select("id", post_digest().alias("content"), F.lit(False).alias("stored"),
                                                 F.struct("timestamp", "offset").alias("place"))
    contents = stored.unionByName(logged).groupBy("id", "content").agg(
        F.max("place").alias("place"), F.max("stored").alias("stored"))
    # Of the contents seen last, one that is stored comes first.
    ids = contents.groupBy("id").agg(F.max(F.struct("place", "stored")).alias("latest"), F.max("stored").alias("stored"))
    status = (
        F.when(F.col("latest.place").isNull(), "unlogged").when(~F.col("stored"), "missing")
        .when(F.col("latest.stored"), "current").otherwise("outdated")
    )
    return ids.select("id", status.alias("status"), F.col("latest.place.timestamp").alias("seen_at"))
