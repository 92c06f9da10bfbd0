"""Message decoding, quarantine and merging into the post table."""

import datetime as dt

from pyspark.sql import functions as F

from postpulse.operators.upsert import merge_posts
from postpulse.sources.messages import (
    MESSAGE_SCHEMA,
    decode_messages,
    lateness_profile,
    latest_post_versions,
    quarantine,
    with_decoded_post,
)

from .fixtures import posts_df

T0 = dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc)


def messages(spark, values):
    rows = [(None, v, "posts.raw", 0, i, T0 + dt.timedelta(seconds=i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


# Message payloads below are made up for the test, some deliberately broken.
GOOD = [
    b'{"id":1,"text":"a"}',
    b'{"id": 2, "date": "2017-01-03T07:30:23.818-05:00", "name": "N\xc3\xbaria", "retweets": 3, "lang": "es"}',
    b'{"id":3,"date":"2017-01-03T10:00:00Z","text":"\\ud83d\\ude00 caf\\u00e9","hashtags":null}',
]
BAD = [
    b"{bad",
    b'{"id":"x","text":"a"}',
    b"{}",
    bytes([0xAC, 0xED, 0x00, 0x05]),
    b"",
    None,
    b"[1, 2]",
    b'{"id":4,"retweets":"5"}',
    b'{"id":5,"retweets":1.5}',
    b'{"id":6,"retweets":99999999999}',
    b'{"id":7,"name":5}',
    b'{"id":8,"date":"2017-01-03 10:00:00"}',
    b'{"id":9,"date":"yesterday"}',
    b'{"id":1.0}',
    b'{"id":null}',
    b'{"id":1} trailing',
    b'{"id":1}{"id":2}',
    b'{"id":1},{"id":2}',
    b'{"id":1}],[',
    b'{"id":1},"more":{"id":2}',
    b'{"id":10,"date":"2017-01-03T10:00:00Z\\n"}',
]


def test_good_and_bad_messages(spark):
    rows = decode_messages(messages(spark, GOOD + BAD)).orderBy("offset").collect()
    good, bad = rows[: len(GOOD)], rows[len(GOOD):]
    assert all(r.valid for r in good)
    assert good[0].id == 1 and good[0].text == "a" and good[0].date is None and good[0].retweets is None
    assert good[1].name == "Núria" and good[1].retweets == 3
    assert good[1].date == dt.datetime(2017, 1, 3, 12, 30, 23, 818000)
    assert good[2].text == "😀 café" and good[2].hashtags is None
    for r in bad:
        assert r.valid is False
        assert all(getattr(r, c) is None for c in ("id", "date", "name", "text", "retweets", "country", "hashtags"))


def test_dates_without_seconds_and_with_nine_digit_fractions(spark):
    values = [b'{"id":1,"date":"2017-01-03T10:05Z"}', b'{"id":2,"date":"2017-01-03T10:05:06.123456789+02:00"}',
              b' {"id":3,"hashtags":"[x]"} ']
    rows = decode_messages(messages(spark, values)).orderBy("offset").collect()
    assert [r.valid for r in rows] == [True, True, True]
    assert rows[0].date == dt.datetime(2017, 1, 3, 10, 5)
    assert rows[1].date == dt.datetime(2017, 1, 3, 8, 5, 6, 123456)


def test_lateness_on_a_bound_counts_once(spark):
    late = [60, 3600, 86400]
    values = [b'{"id":1,"date":"%s"}' % (T0 + dt.timedelta(seconds=i - s)).isoformat().encode() for i, s in enumerate(late)]
    rows = lateness_profile(with_decoded_post(messages(spark, values))).collect()
    total = {k: sum(r[k] for r in rows) for k in ("early", "within_minute", "within_hour", "within_day", "later")}
    assert total == {"early": 0, "within_minute": 1, "within_hour": 1, "within_day": 1, "later": 0}


def test_quarantine_keeps_bad_messages_unchanged(spark):
    msgs = messages(spark, GOOD + BAD)
    q = quarantine(with_decoded_post(msgs)).orderBy("offset").collect()
    assert [bytes(r.value) if r.value is not None else None for r in q] == BAD


def test_latest_version_and_merge(spark):
    # Two versions of post 1 and a new post 2, logged in this order.
    msgs = messages(spark, [b'{"id":1,"text":"v1","retweets":1}', b'{"id":1,"text":"v2"}', b'{"id":2,"text":"n"}'])
    decoded = with_decoded_post(msgs)
    latest = {r.id: r for r in latest_post_versions(decoded).collect()}
    assert latest[1].text == "v2" and latest[1].retweets is None and latest[1].messages == 2
    stored = posts_df(spark, [{"id": 1, "text": "old", "retweets": 9}, {"id": 3, "text": "a", "retweets": None},
                              {"id": 3, "text": "b", "retweets": 4}])
    merged = {r.id: r for r in merge_posts(stored, decoded).collect()}
    assert merged[1].text == "v2" and merged[1].retweets is None
    assert merged[2].text == "n"
    assert merged[3].text == "b"
    again = merge_posts(merge_posts(stored, decoded), decoded)
    assert sorted(again.collect()) == sorted(merge_posts(stored, decoded).collect())


def test_decoding_ignores_topic(spark):
    msgs = messages(spark, GOOD).withColumn("topic", F.lit("posts.retry"))
    assert decode_messages(msgs).where("valid").count() == len(GOOD)
