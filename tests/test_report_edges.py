"""The report's row-level rules on hand-built posts with known answers."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from postpulse.functions.sentiment import Scorer
from postpulse.functions.text import tokens
from postpulse.operators import flags, report, scoring
from postpulse.plans.catalog import TableSet

from .conftest import data_path
from .fixtures import (
    EDGE_POSTS,
    EXPECTED,
    GOLDEN_LINES,
    KEYWORD,
    TERMS,
    lexicon_df,
    posts_df,
    words_df,
)


@pytest.fixture(scope="module")
def posts(spark):
    return posts_df(spark, EDGE_POSTS)


@pytest.fixture(scope="module")
def scorer(spark):
    return Scorer(lexicon_df(spark))


def test_flags_tokens_and_scores(posts, scorer):
    rows = {r.id: r for r in report.post_report(posts, scorer, KEYWORD, TERMS).collect()}
    assert len(rows) == 13
    for pid, (topic, keyword, _, score) in EXPECTED.items():
        if score is None:
            assert pid not in rows
            continue
        r = rows[pid]
        assert (r.topic_flag, r.keyword_flag) == (topic, keyword), pid
        assert r.score == pytest.approx(score, abs=1e-15), pid


def test_token_counts(posts):
    counts = {r.id: r.n for r in posts.select("id", F.size(tokens("text")).alias("n")).collect()}
    assert counts == {pid: e[2] for pid, e in EXPECTED.items()}


def test_flag_tables_keep_every_row(posts):
    kw = {r.id: r.keyword_flag for r in flags.keyword_flag(posts, KEYWORD).collect()}
    tp = {r.id: r.topic_flag for r in flags.topic_flag(posts, TERMS).collect()}
    assert len(kw) == len(tp) == 15
    assert sum(v == "SI" for v in kw.values()) == 3
    assert sum(v == "SI" for v in tp.values()) == 2


def test_folded_terms_let_capitals_hit(posts):
    tp = {r.id: r.topic_flag for r in flags.topic_flag(posts, TERMS, fold_terms=True).collect()}
    assert tp[5] == "SI"


def test_no_negative_list_gives_zero(spark, posts):
    only_positive = Scorer(lexicon_df(spark, negative=[]))
    rows = {r.id: r.score for r in report.post_report(posts, only_positive, KEYWORD, TERMS).collect()}
    assert rows[2] == 0.0


def test_golden_lines(posts, scorer):
    lines = report.report_lines(report.post_report(posts, scorer, KEYWORD, TERMS)).collect()
    by_id = {int(r.value.split(",", 1)[0]): r.value for r in lines}
    for pid, line in GOLDEN_LINES.items():
        assert by_id[pid] == line


def test_details_cleaning_and_dates(posts):
    d = {r.id: r for r in report.post_details(posts).collect()}
    assert d[11].text == "a b c\r d (x) [y]"
    assert d[11].name == "Doe J"
    assert d[1].date == "Wed May 03 09:05:07 UTC 2017"
    assert d[14].text is None


def test_repeated_id_pools_score_and_multiplies_rows(spark, scorer):
    dup = posts_df(spark, [{"id": 1, "text": "good"}, {"id": 1, "text": "bad day"}])
    by_id = scoring.sentiment_by_id(dup, scorer).collect()
    assert [(r.id, r.score) for r in by_id] == [(1, 0.0)]
    joined = report.joined_report_by_id(dup, scorer, KEYWORD, TERMS).collect()
    assert len(joined) == 8
    assert {r.score for r in joined} == {0.0}
    assert len(report.details_topic_join(dup, TERMS).collect()) == 4
    assert len(report.details_topic_keyword_join(dup, TERMS, KEYWORD).collect()) == 8


def test_joined_form_equals_report_with_unique_ids(posts, scorer):
    a = report.post_report(posts, scorer, KEYWORD, TERMS)
    b = report.joined_report_by_id(posts, scorer, KEYWORD, TERMS)
    assert sorted(a.collect()) == sorted(b.select(*a.columns).collect())


def test_lexicon_lowercases_without_trimming(spark):
    lex = {
        r.word: r.polarity
        for r in lexicon_df(spark, positive=["Win", "late ", "fine", None], negative=["fine", "  "]).collect()
    }
    assert lex == {"win": 1, "late ": 1, "fine": 1, "  ": -1}


def test_literal_and_join_scoring_agree(spark, posts):
    lex = lexicon_df(spark)
    literal, joined = Scorer(lex), Scorer(lex, max_literal_words=0)
    assert literal.is_literal and not joined.is_literal
    for build in (
        lambda s: report.post_report(posts, s, KEYWORD, TERMS),
        lambda s: scoring.sentiment_by_id(posts, s),
        lambda s: scoring.sentiment_by_text(posts, s),
        lambda s: scoring.token_polarity(posts, s),
    ):
        assert sorted(build(literal).collect()) == sorted(build(joined).collect())


def test_names_of_settings_are_ordinary_text(spark):
    # Made-up words in the form in which Spark names its settings.
    for word in ("${nope}", "${system:user.name}", "$1", "a\\$b'c"):
        rows = posts_df(spark, [{"id": 1, "text": f"x {word} y"}, {"id": 2, "text": "x y"}, {"id": 3, "text": f"x{word}"}])
        assert {r.id: r.keyword_flag for r in flags.keyword_flag(rows, word).collect()} == {1: "SI", 2: "NO", 3: "SI"}
        polarity = scoring.token_polarity(rows, Scorer(lexicon_df(spark, positive=[word], negative=[])))
        assert {(r.id, r.pos) for r in polarity.where("polarity != 0").collect()} == {(1, 1)}


@pytest.mark.parametrize("sf, limits", [
    ("sf0.01", {"max_literal_words": 0}),
    ("odd", {"max_literal_words": 0}),
    ("sf0.001", {"max_literal_words": 0, "max_literal_terms": 2}),
])
def test_report_with_lists_in_tables(spark, sf, limits):
    plain = TableSet(spark, data_path(sf))
    tables = TableSet(spark, data_path(sf), **limits)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        want, got = (Counter(report.post_report(t.posts(), t.scorer(), KEYWORD, t.terms()).collect()) for t in (plain, tables))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert want == got


def test_word_list_from_text_files(spark, scratch):
    from postpulse.sources.lexicon import read_word_list

    path = f"{scratch}/pos.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write("Win\nlate \ngood\n")
    assert [r.word for r in read_word_list(spark, path).collect()] == ["Win", "late ", "good"]
    assert read_word_list(spark, None).count() == 0
    assert read_word_list(spark, f"{scratch}/missing.txt", missing_ok=True).count() == 0
    with pytest.raises(Exception):
        read_word_list(spark, f"{scratch}/missing.txt").collect()
    assert words_df(spark, ["a"]).count() == 1


def test_pooled_report_counts_the_copies_of_the_joined_report(spark):
    rows = [{"id": 1, "text": f"{word} day"} for word in ("good", "bad manchester", "football")] + [{"id": 2, "text": "good"}]
    posts, scorer = posts_df(spark, rows), Scorer(lexicon_df(spark))
    pooled = report.pooled_report_by_id(posts, scorer, KEYWORD, TERMS).collect()
    joined = report.joined_report_by_id(posts, scorer, KEYWORD, TERMS).collect()
    assert len(joined) == 3**3 + 1
    assert Counter({tuple(r)[:-1]: r.copies for r in pooled}) == Counter(map(tuple, joined))


def test_an_id_on_very_many_rows_is_pooled(spark):
    n = 10_000
    post = posts_df(spark, [{"id": 1, "text": "good football"}])
    posts = post.withColumn("retweets", F.explode(F.sequence(F.lit(1), F.lit(n))))
    got = report.pooled_report_by_id(posts, Scorer(lexicon_df(spark)), KEYWORD, TERMS)
    assert got.agg(F.count("*"), F.sum("copies")).head() == (n, n**3)
