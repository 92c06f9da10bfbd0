"""SimHash near-duplicates by tiled exact comparison of the fingerprints.

Fingerprints are compared tile by tile with numpy: exclusive-or, then a count of
the bits. A tile holds the distinct fingerprints that agree in two of ``radius +
2`` bit blocks and whose own bit counts lie in one range. Two fingerprints within
``radius`` bits agree in at least two blocks, and their bit counts differ by
``radius`` at most, so no link is missed and tiles beyond that are never paired.

Tasks return the links that join up each tile, not all pairs. Equal fingerprints
are one node, so a large group of copies costs no more than one document.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.components import connected_components
from postpulse.llm.tables import stored, whole_text

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 2
#: Width of the bit count ranges, at least the radius.
TILE_POPULATIONS = 8
#: Fingerprints on each side of one numpy comparison.
TILE_ROWS = 1024
#: Shingles whose bits are summed at a time.
_CHUNK = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as an unsigned number.

    Words are runs without ASCII white space, with A-Z in lower case. A bit is 1
    if it is set in over half of the shingles' XXH64 values (seed 42). A text of
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    n = max(1, len(words) - shingle_words + 1)
    starts = [0, *ends[: n - 1].tolist()]
    stops = (ends[len(words) - n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    totals = np.zeros(BITS, dtype=np.int64)
    for k in range(0, n, _CHUNK):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[k:k + _CHUNK], stops[k:k + _CHUNK])], dtype="<u8")
        totals += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(totals * 2 > n, bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text, its 64 bits held in a signed long."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(values.view(np.int64))

    return fingerprints(text)


def _tile_rows(nodes: DataFrame, radius: int) -> DataFrame:
    """A row for each ``tile`` that a fingerprint belongs to."""
    blocks = radius + 2
    edges = [round(k * BITS / blocks) for k in range(blocks + 1)]
    fp = F.col("fingerprint")
    block = [F.shiftrightunsigned(fp, low).bitwiseAND(F.lit((1 << (high - low)) - 1)) for low, high in itertools.pairwise(edges)]
    ones = F.bit_count(fp)
    # The last counts of a range also meet the next range.
    ranges = F.array_distinct(F.array(F.floor(ones / TILE_POPULATIONS), F.floor((ones + radius) / TILE_POPULATIONS)))
    tiles = (F.xxhash64(F.lit(i), F.lit(j), block[i], block[j], "range") for i, j in itertools.combinations(range(blocks), 2))
    return (
        nodes.select("id", "fingerprint", F.explode(ranges).alias("range"))
        .select("id", "fingerprint", F.explode(F.array(*tiles)).alias("tile"))
    )


def tile_links(fingerprints: np.ndarray, radius: int = RADIUS, rows: int = TILE_ROWS) -> np.ndarray:
    """For each fingerprint, the index of the one that stands for its linked
    group. ``fingerprints`` (uint64) are ordered by their bit counts."""
    n, ones = len(fingerprints), np.bitwise_count(fingerprints)
    group = np.arange(n)
    for i in range(0, n, rows):
        left = fingerprints[i:i + rows, None]
        for j in range(i, n, rows):
            if int(ones[j]) - int(ones[min(i + rows, n) - 1]) > radius:
                break
            a, b = np.nonzero(np.bitwise_count(left ^ fingerprints[None, j:j + rows]) <= radius)
            a, b = group[a + i], group[b + j]
            while (differ := a != b).any():
                a, b = a[differ], b[differ]
                np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
                while (group != group[group]).any():
                    group = group[group]
                a, b = group[a], group[b]
    return group


def _links(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links of the tiles in a partition that is ordered by tile and bit count."""
    rest = None

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        tile = rows["tile"].to_numpy()
        fps, ids = rows["fingerprint"].to_numpy().view(np.uint64), rows["id"].to_numpy()
        bounds = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1], True])
        sizes = np.diff(bounds)
        nodes, others = [], []
        for start, size in zip(bounds[:-1][sizes > 1], sizes[sizes > 1]):
            group = tile_links(fps[start:start + size], radius)
            own = np.flatnonzero(group != np.arange(size))
            nodes.append(ids[start + own])
            others.append(ids[start + group[own]])
        empty = np.empty(0, dtype=np.int64)
        return pd.DataFrame({"a": np.concatenate([empty, *nodes]), "b": np.concatenate([empty, *others])})

    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = rows["tile"].to_numpy() == rows["tile"].iloc[-1] if len(rows) else np.empty(0, bool)
        rest = rows[last]
        yield linked(rows[~last])
    if rest is not None and len(rest):
        yield linked(rest)


def fingerprint_links(nodes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` that connect all ``id`` whose distinct ``fingerprint`` are
    within ``radius`` bits, directly or through others."""
    return (
        _tile_rows(nodes, radius)
        .repartition("tile")
        .sortWithinPartitions("tile", F.bit_count("fingerprint"))
        .mapInPandas(lambda batches: _links(batches, radius), "a long, b long")
    )


def _grouped(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """``doc_id, text_hash, fingerprint`` and ``component_id`` of every document."""
    docs = stored(
        docs.select("doc_id", F.xxhash64(whole_text()).alias("text_hash"), simhash(whole_text(), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    nodes = stored(docs.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).filter("id is not null"), "fingerprint-nodes")
    components = connected_components(fingerprint_links(nodes, radius))
    groups = stored(
        nodes.join(components, nodes["id"] == components["node"], "left")
        .select("fingerprint", F.coalesce("component", "id").alias("component_id")),
        "fingerprint-groups",
    )
    return docs.join(groups, "fingerprint", "left")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per document with its near-duplicate group.

    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` that can be reached over links of at most ``radius``
    differing bits. A null text counts as empty; documents without words share
    fingerprint zero. Rows without a ``doc_id`` get the group of their
    fingerprint, if it has one, but link nothing. Other columns are ignored.
    """
    return _grouped(docs, shingle_words, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The documents with one of each near-duplicate group, all columns as they
    were. The smallest ``doc_id`` of a group stays, and so do rows without one.
    Rows that share a ``doc_id`` are told apart by their texts."""
    dropped = _grouped(docs, shingle_words, radius).filter("doc_id != component_id").select("doc_id", "text_hash").distinct()
    same = (docs["doc_id"] == dropped["doc_id"]) & (F.xxhash64(whole_text(docs["text"])) == dropped["text_hash"])
    return docs.join(dropped, same, "left_anti")
