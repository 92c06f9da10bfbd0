"""Account ranks, topic words and learnt sentiment on small and stored posts."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.functions.sentiment import Scorer
from postpulse.operators import influence, learned, token_stats
from postpulse.plans import jobs
from postpulse.plans.catalog import TableSet

from .conftest import data_path
from .fixtures import lexicon_df


def solved_ranks(posts):
    """Ranks by solving the linear system directly."""
    weights, accounts = Counter(), set()
    for name, text in posts:
        if name is not None:
            handles = {p[1:].lower().rstrip(".,:;!?") for p in re.split("[ \t\n\r]", text or "") if p.startswith("@")} - {""}
            accounts |= {name.lower(), *handles}
            weights.update((name.lower(), h) for h in handles)
    order = {a: k for k, a in enumerate(sorted(accounts))}
    n = len(order)
    move = np.full((n, n), 0.0)
    for (u, v), w in weights.items():
        move[order[v], order[u]] = w
    out = move.sum(axis=0)
    move = np.where(out > 0, move / np.where(out > 0, out, 1), 1 / n)
    ranks = np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))
    return {a: (ranks[k], sum(v == a for _, v in weights)) for a, k in order.items()}


def made_up_mentions(rng, n):
    """Made-up posts: chains, circles, accounts that mention themselves, and some that mention nobody."""
    posts = [(f"Ring{k}", f"hi @ring{(k + 1) % 7}, and @ring{(k + 1) % 7}!") for k in range(7)] + [(f"c{k}", f"@c{k + 1}?!") for k in range(30)]
    posts += [(rng.choice(["Ann", "bob", "É", "cy"]), rng.choice(["@ann", "@Bob. @cy", "@ @. x@y", None, "to\n@É\t@c3", "@ring2"])) for _ in range(n)]
    return posts + [(None, "@ann @ghost"), ("", "@ring1"), ("quiet", "nothing")]


@pytest.mark.parametrize("n", [0, 200])
def test_ranks_equal_exact_solution(spark, scratch, n):
    posts = made_up_mentions(random.Random(3), n)
    stores = iter(range(10_000))

    def store(df):
        path = f"{scratch}/{next(stores)}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    found = influence.mention_influence(spark.createDataFrame(posts, "name string, text string"), store).collect()
    want = solved_ranks(posts)
    assert {r.account: r.mentioned_by for r in found} == {a: n for a, (_, n) in want.items()}
    assert all(abs(r["rank"] / want[r.account][0] - 1) < 1e-3 for r in found)


def test_ranks_of_stored_posts(spark):
    posts = [(r.name, r.text) for r in TableSet(spark, data_path("odd")).posts().collect()]
    found = {r.account: r["rank"] for r in jobs.mention_influence(spark, data_path("odd")).collect()}
    want = solved_ranks(posts)
    assert found.keys() == want.keys() and abs(sum(found.values()) - 1) < 1e-6
    assert all(abs(found[a] / want[a][0] - 1) < 1e-3 for a in want)


def test_topic_words_equal_brute_force(spark):
    tables = TableSet(spark, data_path("odd"))
    topics = tables.topics()
    rows = [((r.text or "").lower(), (r.hashtags or "").lower(), r.text, r.hashtags) for r in tables.posts().collect()]
    hits, posts, total = Counter(), Counter(), Counter()
    for text, tags, raw, _ in rows:
        words = set(text.split(" ")) - {""} if raw else set()
        posts.update(words)
        for topic, terms in topics.items():
            if any(t in text or t in tags for t in terms):
                total[topic] += 1
                hits.update((topic, w) for w in words if not any(t in w for t in terms))
    found = {(r.topic, r.word): (r.hit_posts, r.posts, r.lift) for r in token_stats.topic_term_candidates(tables.posts(), topics).collect()}
    assert found.keys() == hits.keys()
    for (topic, word), (n, of, lift) in found.items():
        assert (n, of) == (hits[topic, word], posts[word])
        assert lift == pytest.approx(n / of / (total[topic] / len(rows)))


def test_topic_words_with_a_term_table(spark):
    tables = TableSet(spark, data_path("sf0.001"))
    joined = TableSet(spark, data_path("sf0.001"), max_literal_terms=2)
    found, want = (sorted(map(tuple, token_stats.topic_term_candidates(tables.posts(), t.topics()).collect())) for t in (joined, tables))
    assert found == want


def test_learned_signs_of_held_out_posts(spark):
    found = jobs.learned_sentiment(spark, data_path("sf0.01")).toPandas()
    held, examples = found[found["held_out"]], found[found["score"] != 0]
    assert len(examples) > 2000 and 0.15 <= len(held) / len(examples) <= 0.25
    assert ((held["score"] > 0) == (held["predicted"] == "positive")).mean() >= 0.8
    by_text = found.groupby("text").agg({"predicted": "nunique", "probability": "nunique"})
    assert (by_text == 1).all(axis=None)
    assert not set(held["text"]) & set(examples[~examples["held_out"]]["text"])
    assert ((found["probability"] > 0.5) == (found["predicted"] == "positive")).all()


def test_nothing_to_learn_from_and_hot_texts(spark):
    scorer = Scorer(lexicon_df(spark))
    posts = spark.createDataFrame([(1, "the bus is here"), (2, None), (3, "")], "id long, text string")
    assert [tuple(r) for r in learned.learned_sentiment(posts, scorer).orderBy("id").collect()] == [
        (1, "the bus is here", 0.0, False, "positive", 0.5), (3, "", 0.0, False, "positive", 0.5)]
    # One text makes up a third of all examples: it isn't held out.
    examples = spark.range(1000).select(F.col("id").cast("string").alias("text"), F.when(F.col("id") == 7, 500).otherwise(1).alias("n"))
    held = examples.where(learned._dealt(learned.choose_deal(examples))).agg(F.sum("n")).head()[0]
    assert 100 < held < 300
