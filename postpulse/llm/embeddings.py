"""Near-duplicate embeddings by int8 tile products with proven error bounds.

All vectors are compared with each other. They are dealt to blocks, and each task
gets one pair of blocks. It quantises the unit vectors to int8, each with a scale of
its own, and multiplies them tile by tile. The length of what rounding took from a
vector bounds how far a product can be from the true cosine. Most pairs are thereby
known to link or not to link; only those in between are computed again in full
precision.

Tasks return the number of links of each vector and a few links that join up each
group, never all pairs. Equal vectors are one node, however many rows share them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.components import connected_components
from postpulse.llm.tables import stored

SIMILARITY = 0.95
#: Most vector components in a block; bounds the memory of a task.
BLOCK_VALUES = 1 << 22
#: A table isn't cut into blocks of fewer rows than this.
LEAST_BLOCK_ROWS = 1 << 11
#: Vectors on each side of one product.
TILE_ROWS = 2048
#: Pairs computed in full precision at a time.
_CHUNK = 1 << 16
#: Covers the rounding of 32-bit products.
_SLACK = 1e-5
#: Stands for a missing id, so that it comes after all others.
_NO_ID = (1 << 63) - 1


def is_comparable(vector: Column) -> Column:
    """True for vectors that have a direction: finite, complete and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The int8 codes of unit vectors, the scale of each, and the length of what rounding took from it."""
    scales = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scales[:, None]).astype(np.int8)
    return codes, scales, np.linalg.norm(units - codes * scales[:, None], axis=1)


def _sums(codes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Products of int8 vectors. Sums of 1,024 terms are exact in 32 bits."""
    total = np.zeros((len(codes), len(others)), dtype=np.float32)
    for k in range(0, codes.shape[1], 1024):
        total += codes[:, k:k + 1024].astype(np.float32) @ others[:, k:k + 1024].astype(np.float32).T
    return total


def linked_pairs(units: np.ndarray, left: slice, right: slice, quantised, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``left`` and ``right`` whose cosine is at least ``similarity``."""
    codes, scales, errors = quantised
    products = _sums(codes[left], codes[right]) * scales[right].astype(np.float32)
    least = (similarity - errors[left] - (1 + errors[left]) * errors[right].max() - _SLACK) / scales[left]
    a, b = np.nonzero(products >= least[:, None].astype(np.float32))
    cosine = products[a, b] * scales[left][a]
    a, b = a + left.start, b + right.start
    bound = errors[a] + (1 + errors[a]) * errors[b] + _SLACK
    linked = cosine - bound >= similarity
    unsure = np.flatnonzero(~linked & (cosine + bound >= similarity))
    for k in range(0, len(unsure), _CHUNK):
        some = unsure[k:k + _CHUNK]
        linked[some] = np.einsum("ij,ij->i", units[a[some]], units[b[some]]) >= similarity
    return a[linked], b[linked]


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of each ``a`` and ``b``. ``group`` names a member of every row's group."""
    a, b = group[a], group[b]
    while (differ := a != b).any():
        a, b = a[differ], b[differ]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group != group[group]).any():
            group = group[group]
        a, b = group[a], group[b]
    return group


def block_links(rows: pd.DataFrame, similarity: float = SIMILARITY) -> pd.DataFrame:
    """The links between two blocks, or within one.

    ``rows`` has ``block, other, id, hash, copies, embedding``, where ``other`` is the
    block that a row meets. Returns a row for each vector with links: how many rows it
    links to, and a vector that stands for its group.
    """
    rows = rows.sort_values("block", kind="stable", ignore_index=True)
    n, split = len(rows), int((rows["block"] == rows["block"].iloc[0]).sum())
    units = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
    units /= np.abs(units).max(axis=1, keepdims=True)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    quantised, copies = quantise(units), rows["copies"].to_numpy()
    links, group = np.zeros(n, dtype=np.int64), np.arange(n)
    alone = rows["block"].iloc[0] == rows["other"].iloc[0]
    for i in range(0, split, TILE_ROWS):
        for j in range(i if alone else split, n, TILE_ROWS):
            a, b = linked_pairs(units, slice(i, min(i + TILE_ROWS, split)), slice(j, min(j + TILE_ROWS, n)), quantised, similarity)
            if alone:
                a, b = a[a < b], b[a < b]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            group = join_groups(group, a, b)
    own = np.flatnonzero(links)
    ids, hashes = rows["id"].to_numpy(), rows["hash"].to_numpy()
    return pd.DataFrame({"id": ids[own], "hash": hashes[own], "links": links[own], "to_id": ids[group[own]], "to_hash": hashes[group[own]]})


def vector_links(nodes: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """:func:`block_links` of all pairs of blocks of ``nodes`` (``id, hash, copies, embedding``).

    Vectors of different lengths are never compared.
    """
    n, size = nodes.agg(F.count("*"), F.max(F.size("embedding"))).head()
    cores = nodes.sparkSession.sparkContext.defaultParallelism
    spread = min(math.ceil(n / LEAST_BLOCK_ROWS), math.ceil(math.sqrt(4 * cores)))
    blocks = max(1, spread, math.ceil(n * (size or 1) / BLOCK_VALUES))
    others = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    block, other = F.col("block"), F.col("other")
    return (
        nodes.withColumn("block", F.pmod(F.xxhash64("hash"), F.lit(blocks)).cast("int"))
        .withColumn("other", others)
        .select("block", "other", "id", "hash", "copies", "embedding", F.size("embedding").alias("length"),
                (F.least(block, other) * F.lit(blocks).cast("long") + F.greatest(block, other)).alias("pair"))
        .repartition(blocks * (blocks + 1) // 2, "length", "pair")
        .groupBy("length", "pair")
        .applyInPandas(lambda rows: block_links(rows, similarity), "id long, hash long, links long, to_id long, to_hash long")
    )


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per vector with its near-duplicate group.

    Returns ``vec_id, n_links`` (other rows whose cosine is at least ``similarity``),
    ``component_id`` (the smallest ``vec_id`` that can be reached over links) and
    ``kept`` (true for that one). Vectors that are null, empty or zero or hold null,
    NaN or infinite components link with nothing. Rows are vertices of their own even
    if they repeat a ``vec_id``; rows without one link like others, but come last in a
    group. Other columns are ignored.
    """
    rows = vectors.select("vec_id", "embedding")
    nodes = stored(
        rows.filter(is_comparable(F.col("embedding"))).groupBy("embedding")
        .agg(F.coalesce(F.min("vec_id"), F.lit(_NO_ID)).alias("id"), F.count("*").alias("copies"))
        .withColumn("hash", F.xxhash64("embedding")),
        "vectors",
    )
    links = stored(vector_links(nodes, similarity), "vector-links")
    node = F.struct("id", "hash")
    components = connected_components(links.select(node.alias("a"), F.struct(F.col("to_id").alias("id"), F.col("to_hash").alias("hash")).alias("b")))
    counts = links.groupBy(node.alias("node")).agg(F.sum("links").alias("links"))
    found = nodes.withColumn("node", node).join(counts, "node", "left").join(components, "node", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node")["id"].alias("component_id"))
    component = F.nullif(F.coalesce("component_id", "vec_id"), F.lit(_NO_ID))
    return rows.join(found, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"))
