"""Importance resampling against a brute-force version."""

import collections
import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from postpulse.llm import resampling

COLUMNS = ("doc_id", "n_words", "n_features", "weight", "score", "rank")


def brute_force(docs, target):
    """The expected rows, feature by feature."""
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]

    s, t = (collections.Counter(b for text in texts for b in features(text)[1]) for texts in ([x for _, x in docs], target))
    rows = []
    for i, text in docs:
        n, found = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in found)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], math.inf if r[0] is None else r[0]))
    for rank, row in enumerate(able[:5 * len(able) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows), key=str)


@pytest.fixture(scope="module")
def docs():
    """Made-up documents, some in the target's words: odd separators, other scripts, empty, missing and repeated rows."""
    rng = random.Random(8)
    words = ["river", "Bridge", "été", "水", "3rd", "town", "People", "x", "İs"]
    rows = [(i, "".join(rng.choice(words[i % 3:]) + rng.choice([" ", "\n", "-", "_, ", "\x7f"]) for _ in range(rng.choice((3, 19, 20, 60))))) for i in range(300)]
    return rows + [(900, None), (901, ""), (902, " ,.! "), (None, rows[5][1] * 9), *[rows[3]] * 3, (903, "town " * 40000)]


@pytest.mark.parametrize("few, chunk", [(resampling.FEW_KEYS, resampling._CHUNK), (3, 16)])
def test_sample_equals_brute_force(spark, docs, monkeypatch, few, chunk):
    monkeypatch.setattr(resampling.cutoff, "__defaults__", (few,))
    monkeypatch.setattr(resampling, "_CHUNK", chunk)
    target = ["river bridge river", "Été people, 3rd", None]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("id", "score", "rank", "part", "n")})
    sample = resampling.importance_sample(table, spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, sample.select(*COLUMNS).collect()), key=str) == brute_force(docs, target)


def test_texts_are_hashed_alike_in_any_stretch(docs, monkeypatch):
    def found(text):
        parts = list(resampling.feature_buckets(text or ""))
        return sum(n for n, _ in parts), collections.Counter(int(b) for _, bs in parts for b in bs)

    whole = [found(text) for _, text in docs]
    monkeypatch.setattr(resampling, "_CHUNK", 1)
    assert [found(text) for _, text in docs] == whole


@pytest.mark.parametrize("k", [1, 2, 17, 250, 499, 500])
def test_cutoff_is_the_kth_key(spark, k):
    rng = random.Random(k)
    keys = [(rng.randrange(40), rng.randrange(100)) for _ in range(400)] + [(20, 50)] * 100
    table = spark.createDataFrame(keys, "score long, id long").repartition(7)
    assert resampling.cutoff(table, k, few=5) == sorted(keys, key=lambda r: (-r[0], r[1]))[k - 1]


def test_drawn_documents_and_empty_tables(spark, docs):
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("kept"))
    target = spark.createDataFrame([("river bridge",)], "text string")
    drawn = resampling.draw_documents(table, target, percent=50)
    assert drawn.columns == table.columns
    ranked = resampling.importance_sample(table, target, percent=50).filter("rank is not null")
    assert {r.doc_id for r in drawn.collect()} == {r.doc_id for r in ranked.collect()}
    assert resampling.importance_sample(table.limit(0), target).collect() == []
    assert resampling.importance_sample(table, target.limit(0)).count() == len(docs)
