"""Finds which of many terms stand in each of many texts.

Texts are searched a batch at a time. Each term is known by an anchor: a run of its
bytes, ``ANCHOR_BYTES`` long, that few other terms share, so links that begin alike
still differ. All places of the batch are looked up among the anchors at once,
and only terms whose anchor stands in a text are compared with it. Texts and terms
are UTF-8, where a term's bytes stand in a text exactly if its characters do.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

# Lengths of anchors. A term has the longest that fits into it.
ANCHOR_BYTES = (8, 5, 3, 1)
# Places of a term that its anchor is chosen from.
ANCHOR_PLACES = 32
# Places of the texts looked up at once, which bounds the memory for long texts.
PLACES = 1 << 17
_PAD = bytes(8)


def _pieces(padded: bytes, start: int, stop: int, size: int) -> np.ndarray:
    """The ``size`` bytes from each place on, as one number per place."""
    return np.ndarray(stop - start, "<u8", padded, start, (1,)) << np.uint64(64 - 8 * size)


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


class _Anchors:
    """The anchors of terms that are all at least ``size`` bytes long."""

    def __init__(self, terms: Sequence[bytes], numbers: np.ndarray, size: int):
        self.size = size
        lengths = np.array([len(terms[n]) for n in numbers])
        runs = np.minimum(lengths - size + 1, ANCHOR_PLACES)
        owner = np.repeat(np.arange(len(numbers)), runs)
        offset = np.arange(runs.sum()) - _starts(runs)[owner]
        joined = b"".join(terms[n] for n in numbers)
        pieces = _pieces(joined + _PAD, 0, len(joined), size)[_starts(lengths)[owner] + offset]
        _, same, count = np.unique(pieces, return_inverse=True, return_counts=True)
        rarest = np.lexsort((count[same], owner))[_starts(runs)]
        order = np.argsort(pieces[rarest], kind="stable")
        self.numbers, self.lengths, self.offsets = numbers[order], lengths[order], offset[rarest][order]
        self.keys, self.first, self.count = np.unique(pieces[rarest][order], return_index=True, return_counts=True)
        self.shift = np.uint64(64 - max(16, (16 * len(self.keys)).bit_length()))
        self.seen = np.zeros(1 << (64 - int(self.shift)), bool)
        self.seen[self._slots(self.keys)] = True

    def _slots(self, pieces: np.ndarray) -> np.ndarray:
        return (pieces * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def candidates(self, padded: bytes, start: int, stop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Terms whose anchor stands between two places: their numbers, and where they would start and end."""
        pieces = _pieces(padded, start, stop, self.size)
        at = np.flatnonzero(self.seen[self._slots(pieces)])
        key = np.minimum(np.searchsorted(self.keys, pieces[at]), len(self.keys) - 1)
        known = self.keys[key] == pieces[at]
        at, key = at[known], key[known]
        count = self.count[key]
        term = np.repeat(self.first[key] - _starts(count), count) + np.arange(count.sum())
        begin = np.repeat(at + start, count) - self.offsets[term]
        return self.numbers[term], begin, begin + self.lengths[term]


class TermFinder:
    """Finds the labels of terms, given as (term, label) pairs, in texts."""

    def __init__(self, pairs: Iterable[tuple[bytes, bytes]]):
        pairs = [(bytes(term), bytes(label)) for term, label in pairs]
        self.terms, self.labels = [t for t, _ in pairs], [label for _, label in pairs]
        sizes = np.array([next((k for k in ANCHOR_BYTES if len(t) >= k), 0) for t in self.terms], int)
        # An empty term stands in every text.
        self.everywhere = [self.labels[n] for n in np.flatnonzero(sizes == 0)]
        self.anchors = [_Anchors(self.terms, np.flatnonzero(sizes == k), k) for k in ANCHOR_BYTES if (sizes == k).any()]

    def add_labels(self, texts: Sequence[bytes | None], found: list[set[bytes]]) -> None:
        """Adds to each text's set the labels of the terms that it contains; a null contains none."""
        for text, labels in zip(texts, found):
            if text is not None:
                labels.update(self.everywhere)
        data = b"".join(text or b"" for text in texts)
        padded = data + _PAD
        ends = np.cumsum([len(text or b"") for text in texts])
        for start in range(0, len(data), PLACES):
            for anchors in self.anchors:
                term, begin, end = anchors.candidates(padded, start, min(start + PLACES, len(data)))
                row = np.searchsorted(ends, begin, side="right")
                inside = (begin >= 0) & (end <= ends[np.minimum(row, len(ends) - 1)])
                for n, b, r in zip(term[inside].tolist(), begin[inside].tolist(), row[inside].tolist()):
                    if data.startswith(self.terms[n], b):
                        found[r].add(self.labels[n])
