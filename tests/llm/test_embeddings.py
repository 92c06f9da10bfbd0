"""Near-duplicate vectors against brute force."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm import embeddings


def brute_force(rows, similarity):
    """Links and smallest reachable id of each row, by all cosines in double precision."""
    def unit(v):
        v = None if v is None or None in v else np.array(v, dtype=float)
        return None if v is None or not len(v) or not np.isfinite(v).all() or not v.any() else v / np.linalg.norm(v)

    units = [unit(v) for _, v in rows]
    linked = [[j for j, w in enumerate(units) if j != i and v is not None and w is not None and len(v) == len(w) and v @ w >= similarity]
              for i, v in enumerate(units)]
    least = [i for i, _ in rows]
    for _ in rows:
        least = [min([least[i], *(least[j] for j in js)]) for i, js in enumerate(linked)]
    return sorted((i, len(js), c, i == c) for (i, _), js, c in zip(rows, linked, least))


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: near and exact copies, scaled ones, chains, and vectors without a direction."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=(120, 12))
    chain = [np.r_[np.cos(k * 0.3), np.sin(k * 0.3), np.zeros(10)] for k in range(9)]
    near = [base[i] + rng.normal(size=12) * s for i in range(40) for s in (0.05, 0.2, 0.3, 0.35)]
    vectors = [list(map(float, v)) for v in [*base, *near, *chain, *[base[3]] * 7, base[4] * 1e30, base[4] * 1e-30]]
    vectors += [None, [], [0.0] * 12, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [None] + [1.0] * 11, [1.0, 2.0], [2.0, 4.0]]
    return [(int(i), v) for i, v in zip(rng.permutation(len(vectors)) * 3, vectors)]


@pytest.mark.parametrize("block_values", [embeddings.BLOCK_VALUES, 600])
def test_links_equal_brute_force(spark, rows, monkeypatch, block_values):
    monkeypatch.setattr(embeddings, "BLOCK_VALUES", block_values)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns({c: F.lit("x") for c in ("hash", "id", "block", "node")})
    found = embeddings.near_duplicate_vectors(table)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 0.95)


def test_repeated_and_missing_ids_and_empty_tables(spark):
    a, b = [1.0, 0.0], [0.0, 1.0]
    table = spark.createDataFrame([(3, a), (7, a), (7, b), (None, b), (None, None)], "vec_id long, embedding array<float>")
    found = sorted(map(tuple, embeddings.near_duplicate_vectors(table).collect()), key=str)
    assert found == sorted([(3, 1, 3, True), (7, 1, 3, False), (7, 1, 7, True), (None, 1, 7, False), (None, 0, None, True)], key=str)
    assert embeddings.near_duplicate_vectors(table.limit(0)).collect() == []


def test_bounds_hold_for_every_pair():
    rng = np.random.default_rng(6)
    units = rng.normal(size=(300, 40)) * rng.choice([1, 1e-3], size=(300, 40))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    codes, scales, errors = embeddings.quantise(units)
    products = (codes * scales[:, None]) @ (codes * scales[:, None]).T
    bound = errors[:, None] + (1 + errors[:, None]) * errors[None, :]
    assert (np.abs(products - units @ units.T) <= bound + 1e-12).all()


def test_stored_vectors(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "embeddings.parquet")
    table = spark.read.parquet(folder)
    rows = [(r.vec_id, [float(x) for x in r.embedding]) for r in table.collect()]
    assert sorted(map(tuple, embeddings.near_duplicate_vectors(table).collect())) == brute_force(rows, 0.95)
