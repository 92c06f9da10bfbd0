"""Approximate jobs stay within their error bounds, and the table checks
match brute-force counts in plain Python."""

import math
from collections import Counter, defaultdict

import pytest

from postpulse.plans import jobs
from postpulse.sources.posts import POST_COLUMNS

from .conftest import data_path


def split_tokens(text):
    if text is None or (text != "" and text.strip(" ") == ""):
        return []
    return text.rstrip(" ").split(" ")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    root = data_path(request.param)
    posts = [tuple(r) for r in jobs.typed_posts(spark, root).collect()]
    return root, posts


def test_distinct_estimates_within_five_percent(spark, case):
    root, posts = case
    est = jobs.approx_distinct_texts(spark, root).collect()[0]
    texts = {p[3] for p in posts if p[3] is not None}
    names = {p[2] for p in posts if p[2] is not None}
    assert abs(est.texts - len(texts)) <= 0.05 * len(texts)
    assert abs(est.accounts - len(names)) <= 0.05 * len(names)
    by_day = defaultdict(set)
    for p in posts:
        day = p[1].date() if p[1] is not None else None
        if p[2] is not None:
            by_day[day].add(p[2])
        else:
            by_day.setdefault(day, set())
    got = {r.day: r.accounts for r in jobs.approx_distinct_accounts_by_day(spark, root).collect()}
    assert set(got) == set(by_day)
    for day, names in by_day.items():
        assert abs(got[day] - len(names)) <= 0.05 * len(names)


def test_quantile_ranks_within_tolerance(spark, case):
    root, _ = case
    scores = defaultdict(list)
    for r in jobs.post_report(spark, root).select("country", "score").collect():
        scores[r.country].append(r.score)
    for r in jobs.approx_score_quantiles_by_country(spark, root).collect():
        vals = sorted(scores[r.country])
        n = len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_top_tokens_cover_every_clear_winner(spark, case):
    root, posts = case
    counts = Counter(t for p in posts for t in split_tokens(p[3]))
    n = sum(counts.values())
    top = {r.token: r.occurrences for r in jobs.approx_top_tokens(spark, root).collect()}
    assert len(top) <= 100
    for tok, est in top.items():
        assert abs(est - counts[tok]) <= 0.001 * n
    kth = sorted(counts.values(), reverse=True)[99]
    for tok, c in counts.items():
        if c > kth + 0.002 * n:
            assert tok in top


def test_quality_checks_match_brute_force(spark, case):
    root, posts = case
    got = {r.check: r.rows for r in jobs.posts_quality_check(spark, root).collect()}
    ids = Counter(p[0] for p in posts)
    want = {
        "rows": len(posts),
        **{f"null_{c}": sum(p[i] is None for p in posts) for i, c in enumerate(POST_COLUMNS)},
        "no_tokens": sum(not split_tokens(p[3]) for p in posts),
        "repeated_id_rows": sum(c for c in ids.values() if c > 1),
        "duplicate_rows": len(posts) - len(set(posts)),
    }
    assert got == want


def test_token_frequencies_match_brute_force(spark, case):
    root, posts = case
    occ, in_posts = Counter(), Counter()
    for p in posts:
        toks = split_tokens(p[3])
        occ.update(toks)
        in_posts.update(set(toks))
    got = {r.token: (r.occurrences, r.posts) for r in jobs.token_frequencies(spark, root).collect()}
    assert got == {t: (occ[t], in_posts[t]) for t in occ}
