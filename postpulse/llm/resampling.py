"""Draw the documents that look most like a target text collection.

Every run of one to three words is hashed to a bucket. How much more often a bucket
occurs in the target texts than in the documents is its gain, and the gains of a
document's features add up to its importance weight. With Gumbel noise on the weights,
the highest scores are a random draw without replacement.

The cutoff score is found without a global sort. Every partition gives the median of
its remaining keys; the median of these medians, each weighted by the number of keys
it stands for, has at least a quarter of all remaining keys on either side, so each
round discards that many at least. Only the winners are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.tables import stored, whole_text

BUCKETS = 10_000
#: Words in the longest feature.
LONGEST = 3
#: Documents of fewer words are never drawn.
LEAST_WORDS = 20
#: Documents drawn, of 100.
PERCENT = 5
SEED = 42
#: Bytes of a text whose features are found at a time.
_CHUNK = 1 << 20
#: Once so few keys remain, they are fetched and ordered.
FEW_KEYS = 10_000
#: Stands for a missing id, so that it comes after all others.
_NO_ID = (1 << 63) - 1

#: Lower-case letters for A-Z, and a space for every other ASCII byte but letters and digits.
_WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def feature_buckets(text: str, buckets: int = BUCKETS, longest: int = LONGEST) -> Iterator[tuple[int, np.ndarray]]:
    """The words of a text and the buckets of its features, a stretch of text at a time."""
    data = text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES)
    start, before = 0, []
    while start < len(data):
        end = data.find(b" ", start + _CHUNK)
        end = len(data) if end < 0 else end
        new = data[start:end].split()
        words = before + new
        # The checksum of a run goes on from that of the run without its last word.
        hashes = sums = list(map(zlib.crc32, words))
        found = [hashes[len(before):]]
        spaced = [b" " + w for w in words]
        for n in range(1, longest):
            sums = list(map(zlib.crc32, spaced[n:], sums))
            found.append(sums[max(0, len(before) - n):])
        yield len(new), np.fromiter((h for hs in found for h in hs), dtype=np.int64) % buckets
        start, before = end, words[len(words) - longest + 1:] if len(words) >= longest else words


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST) -> np.ndarray:
    """How many features of all ``text`` fall in each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                for _, found in feature_buckets(text, buckets, longest):
                    counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": used, "n": counts[used]})

    rows = texts.select(whole_text().alias("text")).mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between the target's and the documents' smoothed rates."""
    s, t, n = source.astype(float), target.astype(float), len(source)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, drawn by hashing the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / F.lit(4294967296.0)))).cast("long")


def importance_scores(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST, seed: int = SEED) -> DataFrame:
    """``doc_id, text_hash, n_words, n_features, weight, score`` of every document."""
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = [(n, len(b), int(gains[b].sum())) for n, b in feature_buckets(text, buckets, longest)]
            rows.append([sum(x) for x in zip(*found)] or [0, 0, 0])
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    rows = docs.select("doc_id", F.xxhash64(whole_text()).alias("text_hash"), weigh(whole_text()).alias("w"))
    return rows.select("doc_id", "text_hash", "w.*", (F.col("w.weight") + _noise(seed)).alias("score"))


def _before(pivot: tuple[int, int]) -> Column:
    """Keys with a higher score than ``pivot``, or an equal one and a smaller id."""
    return (F.col("score") > pivot[0]) | ((F.col("score") == pivot[0]) & (F.col("id") < pivot[1]))


def _medians(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The median key of a partition and the number of its keys."""
    parts = [(b["score"].to_numpy(), b["id"].to_numpy()) for b in batches if len(b)]
    if parts:
        scores, ids = (np.concatenate(x) for x in zip(*parts))
        at = np.lexsort((ids, -scores))[len(ids) // 2]
        yield pd.DataFrame({"score": [scores[at]], "id": [ids[at]], "n": [len(ids)]})


def cutoff(keys: DataFrame, k: int, few: int = FEW_KEYS) -> tuple[int, int]:
    """The ``k``-th key (``score``, ``id``), from 1, by descending score, then ascending id.

    Each round reads ``keys`` and fetches one row per partition. The last ``few``
    remaining keys are fetched as they are.
    """
    keys = keys.select("score", "id")
    first, last, left = None, None, keys.count()
    while True:
        remaining = keys
        if first is not None:
            remaining = remaining.filter(~_before(first) & ~_equal(first))
        if last is not None:
            remaining = remaining.filter(_before(last))
        if left <= few:
            return tuple(sorted(remaining.collect(), key=lambda r: (-r.score, r.id))[k - 1])
        medians = sorted(remaining.mapInPandas(_medians, "score long, id long, n long").collect(), key=lambda r: (-r.score, r.id))
        passed = np.cumsum([r.n for r in medians])
        middle = medians[int(np.searchsorted(passed, passed[-1] / 2))]
        pivot = (middle.score, middle.id)
        ahead, equal = remaining.agg(F.count_if(_before(pivot)), F.count_if(_equal(pivot))).head()
        if k <= ahead:
            last, left = pivot, ahead
        elif k <= ahead + equal:
            return pivot
        else:
            first, left, k = pivot, left - ahead - equal, k - ahead - equal


def _equal(pivot: tuple[int, int]) -> Column:
    return (F.col("score") == pivot[0]) & (F.col("id") == pivot[1])


def _ranked(winners: DataFrame) -> DataFrame:
    """``winners`` with their ``rank`` from 1 by descending score, then ascending id."""
    place, rows = F.col("place"), F.col("place").bitwiseAND((1 << 33) - 1)
    ordered = stored(winners.orderBy(F.desc("score"), "id").withColumn("place", F.monotonically_increasing_id()), "winners")
    ordered = ordered.withColumn("part", F.shiftright(place, 33))
    # One row for each partition of the sorted winners.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return ordered.join(parts, "part").withColumn("rank", F.col("start") + rows + 1).drop("place", "part", "start")


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
                      buckets: int = BUCKETS, longest: int = LONGEST, seed: int = SEED) -> DataFrame:
    """One row per document with its score, and its rank if it is drawn.

    Returns ``doc_id, text_hash, n_words, n_features, weight, score, rank``. Of the
    documents with ``least_words`` or more, ``percent`` of 100 are drawn, rounded down;
    the rank of others is null. Ties go to the smaller ``doc_id``; rows without one come
    last. A null text has no words. Repeated rows count each time. Other columns are
    ignored. An empty ``target`` is allowed.
    """
    scores = stored(importance_scores(docs, target, buckets, longest, seed).withColumn("id", F.coalesce("doc_id", F.lit(_NO_ID))), "importance-scores")
    able = F.col("n_words") >= least_words
    k = scores.filter(able).count() * percent // 100
    unranked = F.lit(None).cast("long")
    if not k:
        return scores.drop("id").withColumn("rank", unranked)
    cut = cutoff(scores.filter(able), k)
    wins = able & (_before(cut) | _equal(cut))
    # Repeated rows can share the last key; only as many as are due get a rank.
    winners = _ranked(scores.filter(wins)).withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
    return winners.unionByName(scores.filter(~wins).withColumn("rank", unranked)).drop("id")


def draw_documents(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn documents, all columns as they were. Equal rows are drawn together."""
    drawn = importance_sample(docs, target, **options).filter("rank is not null").select("doc_id", "text_hash").distinct()
    same = docs["doc_id"].eqNullSafe(drawn["doc_id"]) & (F.xxhash64(whole_text()) == drawn["text_hash"])
    return docs.join(drawn, same, "left_semi")
