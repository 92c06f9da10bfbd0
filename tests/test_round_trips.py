"""Exact round trips and partition independence over whole tables."""

import pytest
from pyspark.sql import functions as F

from postpulse.operators import quality, report, scoring, summaries, token_stats
from postpulse.plans.catalog import TableSet
from postpulse.sources.messages import (
    MESSAGE_SCHEMA,
    decode_messages,
    set_aside_bad_messages,
    with_decoded_post,
)
from postpulse.sources.posts import POST_COLUMNS

from .compare import normalise
from .conftest import data_path


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    return TableSet(spark, data_path(request.param), spread_small_scans=False)


def as_messages(posts):
    """Posts encoded as JSON messages, dates as ISO instants with 'Z'."""
    body = F.to_json(F.struct(
        "id",
        F.date_format(F.convert_timezone(None, F.lit("UTC"), F.col("date")), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("date"),
        "name", "text", "retweets", "country", "hashtags",
    ))
    return posts.select(
        F.lit(None).cast("binary").alias("key"), body.cast("binary").alias("value"), F.lit("posts.raw").alias("topic"),
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields])


def test_json_messages_decode_back_to_the_posts(spark, tables):
    posts = tables.posts()
    decoded = decode_messages(as_messages(posts))
    assert decoded.where(~F.col("valid")).count() == 0
    assert normalise(decoded.select(*POST_COLUMNS).collect()) == normalise(posts.collect())


def test_damaged_messages_are_set_aside(spark, tables, scratch):
    msgs = as_messages(tables.posts())
    # Deliberately damaged copies for the test: cut short, or turned into an array.
    cut = msgs.withColumn("value", F.substring("value", 1, 20))
    arrays = msgs.withColumn("value", F.concat(F.lit(b"["), F.col("value"), F.lit(b"]")))
    good = set_aside_bad_messages(with_decoded_post(msgs.unionByName(cut).unionByName(arrays)), f"{scratch}/q")
    assert good.count() == msgs.count()
    assert spark.read.parquet(f"{scratch}/q").count() == 2 * msgs.count()


def test_results_do_not_depend_on_partitioning(spark, tables):
    scorer, terms = tables.scorer(), tables.terms()
    builders = [
        lambda p: report.post_report(p, scorer, "manchester", terms),
        lambda p: scoring.sentiment_by_id(p, scorer),
        lambda p: token_stats.token_frequencies(p),
        lambda p: summaries.sentiment_by_country(p, scorer, "manchester"),
        lambda p: quality.duplicate_ids(p),
        lambda p: summaries.most_negative_posts(p, scorer, 50).drop("rank"),
    ]
    one, many = tables.posts().coalesce(1), tables.posts().repartition(7, "text")
    for build in builders:
        assert normalise(build(one).collect()) == normalise(build(many).collect())
