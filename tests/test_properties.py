"""Row-level rules checked against plain-Python statements of the same rules
on generated inputs, many rows per Spark job."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions.dates import format_date_utc, utc_day, utc_hour
from postpulse.functions.sentiment import Scorer
from postpulse.functions.text import clean_field, has_tokens, lower_contains_any, tokens
from postpulse.operators.report import report_lines

from .fixtures import lexicon_df

# Characters whose upper/lower-case mapping agrees between Python and the JVM.
ALPHABET = " \t\n\r,.()[]'\\aAbBmMnNéÉ\u200b😀-"
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def py_tokens(text):
    if text is None or (text != "" and text.strip(" ") == ""):
        return []
    return text.rstrip(" ").split(" ")


def py_clean(text):
    return None if text is None else text.replace(",", " ").replace("\n\r", " ").replace("\n", " ")


texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=30)), min_size=20, max_size=60)


@SETTINGS
@given(texts)
def test_tokens_cleaning_and_hits(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, text string")
    rows = df.select(
        "i", tokens("text").alias("t"), has_tokens("text").alias("h"), clean_field("text").alias("c"),
        lower_contains_any("text", ["mn", "a b", "é"]).alias("hit"),
    ).orderBy("i").collect()
    for v, r in zip(values, rows):
        assert r.t == py_tokens(v)
        assert r.h == bool(py_tokens(v))
        assert r.c == py_clean(v)
        assert r.hit == (v is not None and any(term in v.lower() for term in ("mn", "a b", "é")))


instants = st.lists(
    st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2200, 12, 31)), min_size=20, max_size=60
)


@SETTINGS
@given(instants)
def test_utc_dates(spark, values):
    utc = [v.replace(tzinfo=dt.timezone.utc) for v in values]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(utc)], "i int, ts timestamp")
    rows = df.select("i", format_date_utc("ts").alias("f"), utc_day("ts").alias("d"), utc_hour("ts").alias("h")) \
        .orderBy("i").collect()
    for v, r in zip(values, rows):
        assert r.f == v.strftime("%a %b %d %H:%M:%S UTC ") + f"{v.year:04d}"
        assert r.d == v.date()
        assert r.h == v.hour


words = st.lists(st.text(alphabet="ab'\\ \"", min_size=1, max_size=4), min_size=1, max_size=8, unique=True)


@SETTINGS
@given(words, words)
def test_lexicon_literals_survive_quotes_and_backslashes(spark, positive, negative):
    scorer = Scorer(lexicon_df(spark, positive=positive, negative=negative))
    probe = sorted(set(positive) | set(negative) | {"zz"})
    df = spark.createDataFrame([(w,) for w in probe], "token string")
    got = {r.token: r.p for r in df.select("token", scorer.literal.polarity("token").alias("p")).collect()}
    pos, neg = {w.lower() for w in positive}, {w.lower() for w in negative}
    assert got == {w: 1 if w in pos else -1 if w in neg else 0 for w in probe}


scores = st.lists(
    st.tuples(st.integers(-400, 400), st.integers(1, 2000)).filter(lambda t: abs(t[0]) <= t[1]), min_size=20,
    max_size=60,
)


def java_double_text(x: float) -> str:
    if x == 0:
        return "0.0"
    if 1e-3 <= abs(x) < 1e7:
        r = repr(x)
        return r if "." in r else r + ".0"
    mantissa, exponent = f"{x:.17e}".split("e")
    digits = repr(abs(x)).replace(".", "").lstrip("0").split("e")[0]
    digits = digits.rstrip("0") or "0"
    sign = "-" if x < 0 else ""
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{int(exponent)}"


@SETTINGS
@given(scores)
def test_score_text_in_export_lines(spark, pairs):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in
                           ("date", "text", "name", "country", "hashtags", "topic_flag", "keyword_flag")])
    schema = T.StructType([T.StructField("id", T.LongType()), *schema.fields, T.StructField("score", T.DoubleType())])
    rows = [(i, None, None, None, None, None, "NO", "NO", a / b) for i, (a, b) in enumerate(pairs)]
    lines = report_lines(spark.createDataFrame(rows, schema)).select(
        F.regexp_extract("value", r",([^,]*)$", 1).alias("s")).collect()
    for (a, b), r in zip(pairs, lines):
        assert r.s == java_double_text(a / b)
