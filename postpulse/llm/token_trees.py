"""Token counts that follow edits without encoding whole documents again.

A document is cut at places no token can span into segments of about
``SEGMENT_CHARS`` characters. A binary tree over them holds the characters and
tokens below each node. An edit finds its segments by the character sums, encodes
those again with as much of their neighbours as a changed boundary needs, and
updates the sums on the way to the root.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.byte_bpe import encode, encoding, safe_chunks

SEGMENT_CHARS = 256

EDITS_TYPE = "array<struct<start:int,length:int,text:string>>"


class TokenTree:
    """Segments of one text with the sums of their characters and tokens."""

    def __init__(self, text: str, enc, segment_chars: int = SEGMENT_CHARS) -> None:
        self.enc, self.segment_chars = enc, segment_chars
        #: Characters encoded so far.
        self.encoded_chars = 0
        self._build(list(safe_chunks(text, segment_chars)))

    def _build(self, segments: list[str], tokens: list[int] | None = None) -> None:
        """``tokens``: counts that are known already."""
        self.leaves = 1 << (len(segments) - 1).bit_length()
        self.segments = segments + [""] * (self.leaves - len(segments))
        counts = [self._count(s) for s in segments] if tokens is None else tokens
        empty = [0] * (self.leaves - len(segments))
        self.chars = [0] * self.leaves + [len(s) for s in segments] + empty
        self.tokens = [0] * self.leaves + counts + empty
        for k in range(self.leaves - 1, 0, -1):
            self._sum(k)

    def _count(self, text: str) -> int:
        self.encoded_chars += len(text)
        return len(encode(self.enc, text))

    def _sum(self, k: int) -> None:
        self.chars[k] = self.chars[2 * k] + self.chars[2 * k + 1]
        self.tokens[k] = self.tokens[2 * k] + self.tokens[2 * k + 1]

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def text(self) -> str:
        return "".join(self.segments)

    def _find(self, position: int) -> tuple[int, int]:
        """The segment that holds a character, and the character's place in it."""
        k = 1
        while k < self.leaves:
            k *= 2
            if position >= self.chars[k] and self.chars[k + 1]:
                position -= self.chars[k]
                k += 1
        return k - self.leaves, position

    def edit(self, start: int, length: int, text: str) -> None:
        """Put ``text`` in place of ``length`` characters from ``start``; both are
        cut to the text's bounds."""
        start = min(max(start, 0), self.chars[1])
        length = min(max(length, 0), self.chars[1] - start)
        low, offset = self._find(start)
        high, end = self._find(start + length)
        before, after = self.segments[low][:offset], self.segments[high][end:]
        # A boundary holds as long as the characters on both sides of it stay.
        while low > 0 and not before:
            low -= 1
            before = self.segments[low]
        while high + 1 < self.leaves and not after:
            high += 1
            after = self.segments[high]
        self._replace(low, high, before + text + after)

    def _replace(self, low: int, high: int, text: str) -> None:
        """Encode ``text`` as the new content of the segments ``low`` to ``high``."""
        parts = list(safe_chunks(text, self.segment_chars))
        if len(parts) > high - low + 1:
            # More segments than before: a new tree, with the other counts as they are.
            kept = [k for k in range(self.leaves) if self.segments[k] and not low <= k <= high]
            left, right = [k for k in kept if k < low], [k for k in kept if k > high]
            self._build([self.segments[k] for k in left] + parts + [self.segments[k] for k in right],
                        [self.tokens[self.leaves + k] for k in left] + [self._count(p) for p in parts]
                        + [self.tokens[self.leaves + k] for k in right])
            return
        touched = set()
        for k, part in zip(range(low, high + 1), parts + [""] * (high - low + 1 - len(parts))):
            self.segments[k] = part
            self.chars[self.leaves + k], self.tokens[self.leaves + k] = len(part), self._count(part)
            touched.add((self.leaves + k) // 2)
        while touched and 0 not in touched:
            for k in touched:
                self._sum(k)
            touched = {k // 2 for k in touched}


def count_edited(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Token counts of every document before and after its edits.

    ``docs`` has ``doc_id, text`` and ``edits``, an array of ``start, length,
    text`` in code points, applied in order, each to what the one before left.
    Returns ``doc_id, n_tokens, n_tokens_edited, n_chars_edited`` and
    ``chars_encoded_again``. Null texts count as empty, null edits as none; a null
    within an edit counts as 0 or as an empty text. Repeated rows are each counted;
    other columns are ignored.
    """

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc = encoding(ranks)
        for batch in batches:
            rows = []
            for doc_id, text, edits in zip(batch["doc_id"], batch["text"], batch["edits"]):
                tree = TokenTree(text, enc)
                before, encoded = tree.n_tokens, tree.encoded_chars
                for edit in edits:
                    tree.edit(edit["start"], edit["length"], edit["text"])
                rows.append((doc_id, before, tree.n_tokens, tree.chars[1], tree.encoded_chars - encoded))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "n_tokens_edited", "n_chars_edited", "chars_encoded_again"]).astype({"doc_id": "Int64"})

    edits = F.transform(F.coalesce("edits", F.array().cast(EDITS_TYPE)), lambda e: F.struct(
        F.coalesce(e["start"], F.lit(0)).alias("start"), F.coalesce(e["length"], F.lit(0)).alias("length"),
        F.coalesce(e["text"], F.lit("")).alias("text")))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), edits.alias("edits")).mapInPandas(
        counts, "doc_id long, n_tokens long, n_tokens_edited long, n_chars_edited long, chars_encoded_again long"
    )
