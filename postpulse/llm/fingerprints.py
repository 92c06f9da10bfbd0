"""Document fingerprints from closed syncmers.

A text is a row of pieces: its words, or of each run of more than ``WORD_CHARS``
characters without white space the ``PIECE_CHARS`` characters from every place on. Of
all runs of ``RUN_PIECES`` pieces, those are anchors whose smallest inner piece (by
hash) is the first or the last. Whether a run is an anchor depends on nothing around
it, so an edit changes only the anchors it touches. At least one run in any
``RUN_PIECES - 1`` neighbours is an anchor.

A fingerprint holds all anchors with their positions. Two texts are compared by
anchors that are followed by the same anchor at the same distance, so a passage they
share is found wherever it stands. Everything is a DataFrame expression.

Null texts count as empty and have an empty fingerprint. A text with fewer pieces
than a run has one anchor, itself. Texts that differ only in white space are alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import NOT_WHITE_SPACE

WORD_CHARS = 16
PIECE_CHARS = 8
RUN_PIECES = 3
_WORD = f"(?<!{NOT_WHITE_SPACE}){NOT_WHITE_SPACE}{{1,{WORD_CHARS}}}+(?!{NOT_WHITE_SPACE})"
#: The group is the piece. A match goes on to the end of a word, but only by one character in a longer run.
_PIECE = f"(?=({_WORD}|{NOT_WHITE_SPACE}{{{PIECE_CHARS}}}))(?:{_WORD}|{NOT_WHITE_SPACE})"


def fingerprint(text: Column) -> Column:
    """The anchors of a text in order, each a hash (upper 32 bits) and the position of its first piece."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_PIECE), F.lit(1))

    def of_hashes(h: Column) -> Column:
        def anchor(i):
            run = [h[i + k] for k in range(RUN_PIECES)]
            return F.when(F.least(run[0], run[-1]) <= reduce(F.least, run[1:-1]), F.shiftleft(F.xxhash64(*run), 32).bitwiseOR(i.cast("long")))

        return (
            F.when(F.size(h) >= RUN_PIECES, F.array_compact(F.transform(F.sequence(F.lit(0), F.size(h) - RUN_PIECES), anchor)))
            .when(F.size(h) > 0, F.array(F.shiftleft(F.xxhash64(h), 32)))
            .otherwise(F.array().cast("array<bigint>"))
        )

    # An array of one, so that the hashes are made once and not for each run.
    return F.transform(F.array(F.transform(pieces, lambda p: F.xxhash64(p))), of_hashes)[0]


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as text: for each anchor eight hex digits of its hash and eight of its position."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda a: F.lpad(F.hex(a), 16, "0")), ""))


def links(fingerprint: Column) -> Column:
    """For each anchor, a hash of it, of the next one and of the distance between them."""
    def position(anchor: Column) -> Column:
        return anchor.bitwiseAND(0xFFFFFFFF)

    def link(anchor: Column, i: Column) -> Column:
        following = F.get(fingerprint, i + 1)
        return F.xxhash64(F.shiftrightunsigned(anchor, 32), F.shiftrightunsigned(following, 32), position(following) - position(anchor))

    return F.transform(fingerprint, link)


def likeness(a: Column, b: Column) -> Column:
    """Share of the links of two texts that both have, 0 to 1."""
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / every)


def compare_versions(rows: DataFrame) -> DataFrame:
    """Fingerprint every text with an edited version and with another text.

    ``rows`` has ``doc_id, text, edited_text, other_text``. Returns ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited`` and
    ``near_other``. Repeated rows are each compared; other columns are ignored.
    """
    prints = {c: fingerprint(F.col(c)) for c in ("text", "edited_text", "other_text")}
    return rows.select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited_text", F.lit("")), 256).alias("edited_sha256"),
        *(p.alias(c) for c, p in prints.items()),
    ).select("*", *(links(F.col(c)).alias(f"{c}_links") for c in prints)).select(
        "doc_id", "n_chars", "edited_sha256",
        as_hex(F.col("text")).alias("fingerprint"),
        as_hex(F.col("edited_text")).alias("edited_fingerprint"),
        likeness(F.col("text_links"), F.col("edited_text_links")).alias("near_edited"),
        likeness(F.col("text_links"), F.col("other_text_links")).alias("near_other"),
    )
