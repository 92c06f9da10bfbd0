"""Join-based term matching gives the same flags as the compiled substring tests.

Posts and term lists are made up for the tests; they include null and empty
fields, repeated rows, an empty term, capitals and non-ASCII letters.
"""

import pytest
from pyspark.sql import functions as F

from postpulse.functions.sentiment import Scorer
from postpulse.operators import flags, report, summaries, term_join
from postpulse.operators.term_join import TermTable, substring_rows
from postpulse.plans.catalog import TableSet

from .compare import normalise
from .conftest import data_path
from .fixtures import EDGE_POSTS, KEYWORD, TERMS, lexicon_df, posts_df

EXTRA_POSTS = [
    {"id": 20, "text": "Él juega al fútbol en la LIGA", "hashtags": "#Fútbol"},
    {"id": 21, "text": "real madrid wins the league", "hashtags": "#fcb"},
    {"id": 21, "text": "real madrid wins the league", "hashtags": "#fcb"},
    {"id": 22, "text": "", "hashtags": ""},
    {"id": 23, "text": None, "hashtags": "#football"},
    {"id": 24, "text": "foot ball", "hashtags": "le ague"},
]

TOPICS = {
    "football": tuple(TERMS),
    "spanish": ("fútbol", "liga", "Él"),
    "everything": ("",),
    "nothing": ("zzzz",),
}
WATCHED = ("manchester", "madrid", "ball", "Leicester", "ü")


def assert_same_rows(left, right):
    assert left.columns == right.columns
    assert normalise(left.collect()) == normalise(right.collect())


@pytest.fixture(scope="module")
def posts(spark):
    return posts_df(spark, EDGE_POSTS + EXTRA_POSTS)


@pytest.fixture(scope="module")
def scorer(spark):
    return Scorer(lexicon_df(spark))


def topic_table(spark, topics):
    rows = [(topic, term) for topic, terms in topics.items() for term in terms]
    return TermTable.of(spark.createDataFrame(rows, "topic string, term string"), "topic", "term")


def keyword_table(spark, keywords):
    df = spark.createDataFrame([(k,) for k in keywords] + [(None,)], "keyword string")
    return TermTable.of(df, "keyword", "keyword")


@pytest.mark.parametrize("window", [1, 2, 3, 64])
def test_substrings_cover_every_position(spark, window):
    text = "abcab\u00e9\U0001f600x"
    strings = spark.createDataFrame([(text,), ("",), ("a",)], "s string")
    lengths = [0, 1, 2, 5, 9, 10]
    got = {(r.key, r.term) for r in substring_rows(strings.withColumn("key", F.col("s")), lengths, window).collect()}
    want = {(s, s[i:i + k]) for s in (text, "", "a") for k in lengths for i in range(len(s) + 1)
            if len(s[i:i + k]) == k}
    assert got == want


def test_topic_flag_matches_literal_terms(spark, posts):
    table = topic_table(spark, TOPICS).for_label("football")
    assert_same_rows(flags.topic_flag(posts, table), flags.topic_flag(posts, TOPICS["football"]))


def test_folded_topic_flag_matches_literal_terms(spark, posts):
    table = topic_table(spark, TOPICS).for_label("football")
    assert_same_rows(
        flags.topic_flag(posts, table, fold_terms=True), flags.topic_flag(posts, TOPICS["football"], fold_terms=True)
    )


def test_absent_topic_hits_nothing(spark, posts):
    table = topic_table(spark, TOPICS).for_label("missing")
    assert flags.topic_flag(posts, table).where(F.col("topic_flag") == "SI").count() == 0
    assert flags.topic_flag(posts, table).count() == posts.count()


def test_multi_topic_flags_match_literal_terms(spark, posts):
    assert_same_rows(
        flags.multi_topic_flags(posts, topic_table(spark, TOPICS)), flags.multi_topic_flags(posts, TOPICS)
    )


def test_watch_keyword_flags_match_literal_keywords(spark, posts):
    assert_same_rows(
        flags.watch_keyword_flags(posts, keyword_table(spark, WATCHED)), flags.watch_keyword_flags(posts, WATCHED)
    )


def test_summaries_match_literal_lists(spark, posts, scorer):
    assert_same_rows(
        summaries.topic_summary(posts, scorer, topic_table(spark, TOPICS)),
        summaries.topic_summary(posts, scorer, TOPICS),
    )
    assert_same_rows(
        summaries.watch_keyword_summary(posts, scorer, keyword_table(spark, WATCHED)),
        summaries.watch_keyword_summary(posts, scorer, WATCHED),
    )
    assert_same_rows(
        summaries.topic_daily_counts(posts, topic_table(spark, TOPICS)), summaries.topic_daily_counts(posts, TOPICS)
    )
    assert_same_rows(
        summaries.topic_keyword_matrix(posts, scorer, topic_table(spark, TOPICS), keyword_table(spark, WATCHED)),
        summaries.topic_keyword_matrix(posts, scorer, TOPICS, WATCHED),
    )


def test_report_matches_literal_terms(spark, posts, scorer):
    table = topic_table(spark, TOPICS).for_label("football")
    assert_same_rows(
        report.post_report(posts, scorer, KEYWORD, table), report.post_report(posts, scorer, KEYWORD, TERMS)
    )


def test_compiled_only_jobs_refuse_a_term_table(spark):
    with pytest.raises(TypeError):
        flags.topic_hit(topic_table(spark, TOPICS))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_catalog_switches_to_joins_beyond_the_literal_bound(spark, sf):
    literal = TableSet(spark, data_path(sf))
    joined = TableSet(spark, data_path(sf), max_literal_terms=2)
    assert isinstance(joined.topics(), TermTable) and isinstance(joined.watch_keywords(), TermTable)
    assert isinstance(joined.terms(), TermTable)
    posts = literal.posts()
    assert_same_rows(flags.multi_topic_flags(posts, joined.topics()), flags.multi_topic_flags(posts, literal.topics()))
    assert_same_rows(
        flags.watch_keyword_flags(posts, joined.watch_keywords()),
        flags.watch_keyword_flags(posts, literal.watch_keywords()),
    )
    scorer = literal.scorer()
    assert_same_rows(
        report.post_report(posts, scorer, KEYWORD, joined.terms()),
        report.post_report(posts, scorer, KEYWORD, literal.terms()),
    )


LINKS = [f"https://news.example/{n}" for n in range(40)] + ["https:", "a.b", "${metro}", "", "n", "Ü"]


@pytest.mark.parametrize("broadcast_bytes", [term_join.BROADCAST_BYTES, 0])
def test_long_and_like_terms_hit_where_they_occur(spark, broadcast_bytes):
    texts = [f"see https://news.example/{n} {'now ' * n}" for n in range(0, 60, 3)] + ["a.b axb ${metro}", "", "x" * 100_000 + LINKS[7], "ü"]
    table = TermTable.of(spark.createDataFrame([(t,) for t in LINKS], "term string"), "term", "term")
    found = term_join.string_labels(spark.createDataFrame([(t,) for t in texts], "s string"), table, broadcast_bytes)
    assert {r.s: set(r[1]) for r in found.collect()} == {t: {x for x in LINKS if x in t} for t in texts}


def test_substrings_are_never_broadcast(spark, posts):
    terms = TermTable.of(spark.createDataFrame([(t,) for t in LINKS], "term string"), "term", "term")
    strings = posts.select(F.col("text").alias("s")).distinct()
    plan = term_join.string_labels(strings, terms, 0)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_listed_terms_are_found_without_a_shuffle(spark, posts):
    """Long lists of terms once made every text travel several times, cut into substrings."""
    terms = TermTable.of(spark.createDataFrame([(t,) for t in LINKS], "term string"), "term", "term")
    plan = term_join.with_hit_labels(posts, terms)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Generate" not in plan
    # Explode makes Spark infer filters on the labels; the search still runs once.
    rows = term_join.with_hit_labels(posts, terms).select("id", F.explode(term_join.LABELS))
    assert rows._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_joined_terms_match_those_sent_to_tasks(spark, posts):
    table = topic_table(spark, TOPICS)

    def found(limit):
        rows = term_join.with_hit_labels(posts, table, broadcast_bytes=limit).collect()
        return sorted((r.id, r.text or "", sorted(r[term_join.LABELS])) for r in rows)

    assert found(0) == found(term_join.BROADCAST_BYTES)


def test_subscribers_get_each_post_once(spark):
    """Repeated ids and rows, nulls, terms as stored, and terms shared by subscribers; all made up."""
    posts = spark.createDataFrame(
        [(1, "The Derby at a.b", "#Metro"), (1, "no more", None), (1, "no more", None), (2, None, "derby"), (3, None, None), (4, "axb", "")],
        "id long, text string, hashtags string")
    wanted = {"ann": ["derby", "more", "a.b", "Derby"], "bo": ["derby", "metro "], "cy": [""], "di": ["metro"]}
    rows = [(who, term) for who, terms in wanted.items() for term in terms] * 2
    got = flags.subscriber_matches(posts, spark.createDataFrame(rows, "subscriber string, term string")).collect()
    assert sorted(map(tuple, got)) == [
        ("ann", 1, 3), ("ann", 2, 1), ("bo", 1, 1), ("bo", 2, 1), ("cy", 1, 1), ("cy", 2, 1), ("cy", 4, 1), ("di", 1, 1)]


def test_long_watch_lists(spark, posts):
    """Every row is reported for each of 60,000 keywords."""
    keywords = spark.range(60_000).select(F.concat(F.lit("keyword "), "id").alias("keyword")).union(
        spark.createDataFrame([("madrid",)], "keyword string"))
    table = TermTable.of(keywords, "keyword", "keyword")
    found = flags.watch_keyword_flags(posts, table).groupBy("keyword_flag").count().collect()
    hits = flags.watch_keyword_flags(posts, ["madrid"]).where("keyword_flag = 'SI'").count()
    assert {r.keyword_flag: r["count"] for r in found} == {"SI": hits, "NO": posts.count() * 60_001 - hits}


def test_dashboards_and_keyed_joins_match_literal_terms(spark, posts, scorer):
    table = topic_table(spark, TOPICS).for_label("football")
    for build in (
        lambda t: summaries.sentiment_by_account(posts, scorer, KEYWORD, t),
        lambda t: summaries.flag_crosstab(posts, scorer, KEYWORD, t),
        lambda t: summaries.keyword_hour_profile(posts, KEYWORD, t),
        lambda t: report.match_summary(posts, KEYWORD, t),
        lambda t: report.details_topic_join(posts, t),
        lambda t: report.details_topic_keyword_join(posts, t, KEYWORD),
        lambda t: report.joined_report_by_id(posts, scorer, KEYWORD, t),
    ):
        assert_same_rows(build(table), build(TERMS))
