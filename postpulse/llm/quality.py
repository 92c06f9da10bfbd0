"""Quality classifier learnt from trusted positives and unlabelled text.

Positive-unlabelled learning: only documents known to be good carry a label, and
the web text beside them is a mixture of good and bad. A small neural network is
trained on the non-negative unbiased risk

    prior * R+(positives) + max(0, R-(unlabelled) - prior * R-(positives)),

where ``prior`` is the share of good documents in the unlabelled text. The share
is estimated from a first classifier: among the documents that score above any
threshold, positives can't be rarer than ``prior`` times their share among the
trusted positives, so the smallest ratio of the two shares bounds it.

Features describe the form of a text (character classes, repeated words and
phrases, word lengths), so they hold for any language. Training uses at most
``sample_rows`` positives and as many unlabelled rows, chosen by a hash of their
ids; every document is scored over its whole text.
"""

from __future__ import annotations

import dataclasses
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import whole_text

#: Most rows taken for training from the positives, and from the unlabelled text.
SAMPLE_ROWS = 10_000
#: Scores from here on mean a good document.
THRESHOLD = 0.7

_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
    "stop": b".,;:?'\"()-", "exclaim": b"!", "pipe": b"|", "brace": b"<>{}[]=/\\_", "symbol": b"#$%&*+@^~`", "line": b"\n",
}
_CLASS_OF_BYTE = np.zeros((256, len(_CLASSES) + 1))
for _k, _chars in enumerate(_CLASSES.values()):
    _CLASS_OF_BYTE[list(_chars), _k] = 1
_CLASS_OF_BYTE[128:, -1] = 1
N_FEATURES = _CLASS_OF_BYTE.shape[1] + 6


def text_features(text: str) -> np.ndarray:
    """A fixed number of values that describe the form of a text."""
    out = np.zeros(N_FEATURES, dtype=np.float32)
    words = text.split()
    if not words:
        return out
    data = text.encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    n, classes = len(words), counts @ _CLASS_OF_BYTE
    out[:len(classes)] = np.sqrt(classes / len(data))
    letters = classes[0] + classes[1]
    pairs = list(zip(words, words[1:]))
    out[len(classes):] = (
        math.log1p(n) / 10,
        min(len(text) / n, 50) / 10,
        classes[1] / letters if letters else 0,
        len(set(words)) / n,
        sum(a == b for a, b in pairs) / n,
        1 - len(set(pairs)) / len(pairs) if pairs else 0,
    )
    return out


@dataclasses.dataclass(frozen=True)
class QualityModel:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    prior: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The probability that each row is good."""
        return _sigmoid(_forward(self.weights, (features - self.mean) / self.scale)[1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(weights, x):
    w1, b1, w2, b2 = weights
    hidden = np.maximum(x @ w1 + b1, 0)
    return hidden, hidden @ w2 + b2


def _gradient(weights, x, slope):
    """Gradient of the weights for rows whose output has this slope."""
    hidden, _ = _forward(weights, x)
    back = np.outer(slope, weights[2]) * (hidden > 0)
    return x.T @ back, back.sum(0), hidden.T @ slope, slope.sum()


def _fit(positive, unlabelled, prior, seed, steps=2500, batch=1024, rate=3e-3, hidden=16, decay=1e-4):
    """Adam on the non-negative risk; ``prior=None`` tells the two sets apart."""
    rng = np.random.default_rng(seed)
    d = positive.shape[1]
    weights = [rng.normal(0, math.sqrt(2 / d), (d, hidden)), np.zeros(hidden), rng.normal(0, 0.1, hidden), 0.0]
    m, v = [0.0] * 4, [0.0] * 4
    for step in range(1, steps + 1):
        p, u = (rows[rng.integers(len(rows), size=batch)] for rows in (positive, unlabelled))
        out_p, out_u = _sigmoid(_forward(weights, p)[1]), _sigmoid(_forward(weights, u)[1])
        if prior is None:
            slope_p, slope_u = out_p - 1, out_u
        else:
            # Log loss: -log(1 - s) as a negative, -log(s) as a positive.
            negative = -np.log1p(-np.clip(out_u, 0, 1 - 1e-9)).mean() + prior * np.log1p(-np.clip(out_p, 0, 1 - 1e-9)).mean()
            if negative >= 0:
                slope_p, slope_u = prior * (out_p - 1) - prior * out_p, out_u
            else:  # The negative risk went below zero by overfitting: step back from it.
                slope_p, slope_u = prior * out_p, -out_u
        grads = [a + b for a, b in zip(_gradient(weights, p, slope_p / batch), _gradient(weights, u, slope_u / batch))]
        for k, g in enumerate(grads):
            g = g + decay * weights[k]
            m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
            weights[k] = weights[k] - rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
    return tuple(np.asarray(w) for w in weights)


def estimate_prior(positive_scores: np.ndarray, unlabelled_scores: np.ndarray, confidence: float = 0.05) -> float:
    """Upper bound on the share of positives in the unlabelled rows, from scores
    of held-out rows: the smallest ratio of the shares above a threshold, with a
    margin for the size of the sample."""
    thresholds = np.quantile(positive_scores, np.linspace(0, 0.9, 91))
    above_p = np.array([(positive_scores >= t).mean() for t in thresholds])
    above_u = np.array([(unlabelled_scores >= t).mean() for t in thresholds])
    margin = sum(math.sqrt(math.log(4 / confidence) / (2 * n)) for n in (len(positive_scores), len(unlabelled_scores)))
    best = np.argmin((above_u + margin) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.01, 0.99))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None = None, seed: int = 7) -> QualityModel:
    """Train on features of trusted positives and of unlabelled rows."""
    both = np.vstack([positive, unlabelled]).astype(np.float64)
    mean, scale = both.mean(0), both.std(0) + 1e-3
    p, u = (positive - mean) / scale, (unlabelled - mean) / scale
    if prior is None:
        held_p, held_u = np.arange(len(p)) % 3 == 0, np.arange(len(u)) % 3 == 0
        if min((~held_p).sum(), (~held_u).sum()) == 0:
            prior = 0.5
        else:
            first = _fit(p[~held_p], u[~held_u], None, seed, steps=600)
            prior = estimate_prior(_forward(first, p[held_p])[1], _forward(first, u[held_u])[1])
    return QualityModel(mean, scale, _fit(p, u, prior, seed), prior)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, which training never sees."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def features(text: Column) -> Column:
    @F.pandas_udf("array<float>")
    def values(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts], dtype=object)

    return values(text)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, prior: float | None = None) -> QualityModel | None:
    """Learn from the documents whose ``quality`` label is 1 and from the web
    text as it comes, both outside the held-out quarter.

    None without a positive that has a document: nothing can be learnt then.
    """
    def sample(rows: DataFrame, positive: bool) -> DataFrame:
        return (
            rows.filter(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id", F.lit(positive)), "doc_id").limit(sample_rows).withColumn("positive", F.lit(positive))
        )

    chosen = sample(labels.filter("quality = 1"), True).unionByName(sample(docs, False))
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "positive", features(whole_text()).alias("features"))
        # An id may be on very many rows; one of them is learnt from, so the fetch stays bounded.
        .groupBy("doc_id", "positive").agg(F.min("features").alias("features")).toPandas()
        .sort_values(["positive", "doc_id"], kind="stable")
    )
    if not rows["positive"].any():
        return None
    x, positive = np.vstack(rows["features"].to_numpy()), rows["positive"].to_numpy(dtype=bool)
    order = np.random.default_rng(1).permutation(len(x))
    x, positive = x[order], positive[order]
    return fit(x[positive], x[~positive] if (~positive).any() else x[positive], prior)


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """How likely each text is good. An empty text scores 0. Without a model
    there is nothing against any text, and all others score 1."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        has_words = np.array([not t.isspace() and t != "" for t in texts], dtype=bool)
        if model is None or not len(texts):
            return pd.Series(has_words.astype(float))
        return pd.Series(model.scores(np.vstack([text_features(t) for t in texts])) * has_words)

    return scores(text)


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score every document.

    Returns ``doc_id, held_out, score`` (0 to 1) and ``predicted`` (1 from
    ``THRESHOLD`` on). Null texts count as empty; rows without a ``doc_id`` are
    scored but not learnt from. Other columns are ignored.
    """
    score = quality_score(whole_text(), train(docs, labels, sample_rows))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )


def keep_good(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents that the classifier accepts, all columns as they were."""
    return docs.filter(quality_score(whole_text(), train(docs, labels, sample_rows)) >= THRESHOLD)
