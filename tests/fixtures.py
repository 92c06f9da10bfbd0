"""Small hand-built inputs with known answers.

All posts, names and word lists here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from postpulse.sources.lexicon import WORD_SCHEMA, scoring_lexicon
from postpulse.sources.posts import POST_SCHEMA

KEYWORD = "manchester"
TERMS = ["football", "league", "Leicester", "FCB", "Real Madrid"]
POSITIVE = ["good", "great", "love", "Win", "fine"]
NEGATIVE = ["bad", "sad", "fine"]

DEFAULT_DATE = dt.datetime(2017, 5, 3, 9, 5, 7, tzinfo=dt.timezone.utc)
_DEFAULTS = {"date": DEFAULT_DATE, "name": "ana", "retweets": 0, "country": "Spain", "hashtags": ""}

EDGE_POSTS = [
    {"id": 1, "text": "good game Manchester"},
    {"id": 2, "text": "sad bad day", "hashtags": "#MANCHESTER #Football"},
    {"id": 3, "text": "Good good, good"},
    {"id": 4, "text": "my colleague is great"},
    {"id": 5, "text": "Real Madrid FCB Leicester"},
    {"id": 6, "text": " love  it  "},
    {"id": 7, "text": "good\nbad win"},
    {"id": 8, "text": ""},
    {"id": 9, "text": "   "},
    {"id": 10, "text": "fine"},
    {"id": 11, "text": "a,b\n\rc\r\nd (x) [y]", "name": "Doe,J", "hashtags": "#a,#b"},
    {"id": 12, "text": "good game Manchester", "country": None},
    {"id": 13, "text": "good man", "hashtags": "chester"},
    {"id": 14, "text": None},
    {"id": 15, "text": "bad", "hashtags": None},
]

# id -> (topic flag, keyword flag, token count, score or None when left out)
EXPECTED = {
    1: ("NO", "SI", 3, 1 / 3),
    2: ("SI", "SI", 3, -2 / 3),
    3: ("NO", "NO", 3, 1 / 3),
    4: ("SI", "NO", 4, 1 / 4),
    5: ("NO", "NO", 4, 0.0),
    6: ("NO", "NO", 4, 1 / 4),
    7: ("NO", "NO", 2, 1 / 2),
    8: ("NO", "NO", 1, 0.0),
    9: ("NO", "NO", 0, None),
    10: ("NO", "NO", 1, 1.0),
    11: ("NO", "NO", 3, 0.0),
    12: ("NO", "SI", 3, 1 / 3),
    13: ("NO", "NO", 2, 1 / 2),
    14: ("NO", "NO", 0, None),
    15: ("NO", "NO", 1, -1.0),
}

GOLDEN_LINES = {
    2: "2,(((Wed May 03 09:05:07 UTC 2017, sad bad day, ana, Spain, #MANCHESTER #Football,SI,SI,-0.6666666666666666",
    11: "11,(((Wed May 03 09:05:07 UTC 2017, a b c\r d (x y, Doe J, Spain, #a,#b,NO,NO,0.0",
    12: "12,(((Wed May 03 09:05:07 UTC 2017, good game Manchester, ana, null, ,NO,SI,0.3333333333333333",
}


def posts_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    full = [{**_DEFAULTS, **r} for r in rows]
    return spark.createDataFrame([tuple(r.get(f) for f in POST_SCHEMA.fieldNames()) for r in full], POST_SCHEMA)


def words_df(spark: SparkSession, words: list[str]) -> DataFrame:
    return spark.createDataFrame([(w,) for w in words], WORD_SCHEMA)


def lexicon_df(spark: SparkSession, positive=POSITIVE, negative=NEGATIVE) -> DataFrame:
    return scoring_lexicon(words_df(spark, positive), words_df(spark, negative))
