"""Hashtags that go together, and words behind a change in mood, on small posts."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from postpulse.functions.sentiment import Scorer
from postpulse.operators import associations, token_stats

from .fixtures import lexicon_df


def rules_by_counting(rows, least_posts, least_share):
    """Every set of tags counted on its own."""
    tags = [t for t in ({p for p in (r or "").lower().replace(",", " ").split(" ") if p} for r in rows) if t]
    counts = Counter(frozenset(s) for t in tags for n in range(1, len(t) + 1) for s in itertools.combinations(t, n))
    return {
        (tuple(sorted(s - {tag})), tag): (n, n / counts[s - {tag}], n / counts[s - {tag}] * len(tags) / counts[frozenset([tag])])
        for s, n in counts.items() if len(s) > 1 and n >= least_posts and n >= least_share * len(tags) for tag in s
    }


@pytest.mark.parametrize("rows, share", [(0, 0.001), (3, 0.001), (400, 0.001), (400, 0.05)])
def test_associations_equal_counting_every_set(spark, scratch, rows, share):
    rng = random.Random(rows)
    tags = ["#a", "#B", "#b", "#c", "#É", "#é", "#d,", "", " ", "x"]
    posts = [" ".join(rng.choices(tags, k=rng.randrange(6))) for _ in range(rows)] + [None, ""] + ["#a #hot #one"] * (rows // 3)
    steps = itertools.count()

    def store(df):
        path = f"{scratch}/{next(steps)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    found = associations.hashtag_associations(spark.createDataFrame([(p,) for p in posts], "hashtags string"), store, least_share=share).collect()
    want = rules_by_counting(posts, 5, share)
    assert len(found) == len(want) and (rows < 400 or any(len(others) > 1 for others, _ in want))
    assert {(tuple(r.others), r.hashtag): (r.posts, r.confidence, r.lift) for r in found} == {k: pytest.approx(v) for k, v in want.items()}


def test_shift_words_add_up_to_the_change(spark):
    def day(d):
        return dt.datetime(2024, 3, d, 23, 59, tzinfo=dt.timezone.utc)

    posts = [(day(1), "good bad x y"), (day(2), "good good x x"), (day(2), None), (day(9), "bad"), (day(20), "good"), (None, "bad bad"), (day(10), "   ")]
    rows = spark.createDataFrame(posts, "date timestamp, text string")
    for literal in (50_000, 0):
        scorer = Scorer(lexicon_df(spark, ["good"], ["bad"]), literal)
        found = {(r.day.day, r.word): tuple(r)[2:] for r in token_stats.sentiment_shift_words(rows, scorer).collect()}
        # The week before the 9th starts on the 2nd; the 10th has no tokens and the 20th nothing before it.
        assert found == {(2, "good"): (1, 2, 1, 0.25), (2, "bad"): (-1, 0, 1, 0.25), (9, "bad"): (-1, 1, 0, -1.0), (9, "good"): (1, 0, 2, -0.5)}
