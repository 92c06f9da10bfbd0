"""Repair the turn structure of conversations by weighted interval parsing.

A sound conversation is an optional system turn, then pairs of a user and an assistant
turn. A repair keeps each turn, gives it another role or deletes it, and may insert
empty turns. The grammar is in Chomsky normal form. Its symbols are pairs of states: the
symbol (a, b) derives the spans that take a conversation from state ``a`` to ``b``, by a
rule (a, b) -> (a, c) (c, b) for each ``c``. Every span has a cell for each symbol with
the least (cost, audit), where the audit is the edits' initials. Cells of single turns
are closed under insertions. They are combined bottom-up, doubling the span's length
each time. As these rules derive a span alike wherever it is split, one split does.

Edits are ordered by cost and then by audit. Neither of two audits of one span can
begin with the other, so a least cell is made of least cells.

A conversation may be longer than a task should hold. Turns are ordered over all
partitions and parsed in spans of ``SPAN_TURNS``, and only the spans' cells meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import stored

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a turn that breaks off costs, unless it is deleted.
TRUNCATED_COST = 5
#: Turns that are parsed together.
SPAN_TURNS = 1000

#: States of a conversation, named by its last turn's initial, and the state that each next turn leads to.
STATES = ("", "s", "u", "a")
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
_SYMBOLS = [(a, b) for a in STATES for b in STATES]

#: For each symbol that can derive a span: the least cost and audit.
Cells = dict[tuple[str, str], tuple[int, str]]


def _least(cells: Cells, symbol: tuple[str, str], cost: int, audit: str) -> None:
    if symbol not in cells or (cost, audit) < cells[symbol]:
        cells[symbol] = cost, audit


def combine(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans taken as one."""
    found: Cells = {}
    for (a, b), (cost, audit) in left.items():
        for (c, d), (more, rest) in right.items():
            if b == c and ((a, d) not in found or cost + more <= found[a, d][0]):
                _least(found, (a, d), cost + more, audit + rest)
    return found


def _insertions() -> Cells:
    """The cells of a span without turns: any number of inserted ones."""
    cells: Cells = {(a, a): (0, "") for a in STATES}
    for _ in STATES:
        for (a, b), (cost, audit) in list(cells.items()):
            for role in ROLES:
                if (b, role) in NEXT:
                    _least(cells, (a, NEXT[b, role]), cost + COSTS[INSERT], audit + INSERT)
    return cells


INSERTIONS = _insertions()


@lru_cache(4096)
def turn_cells(initial: str, deleted: bool, truncated: bool, copies: int = 1) -> Cells:
    """The cells of a turn and what is inserted before it. A turn that has to be
    ``deleted`` has no other edit. ``copies`` after the first have to be deleted."""
    edits: Cells = {(a, a): (COSTS[DELETE], DELETE) for a in STATES}
    if not deleted:
        for (a, role), b in NEXT.items():
            for edit in (KEEP,) * (role == initial) + (REROLE,) * (role in ROLES):
                _least(edits, (a, b), COSTS[edit] + TRUNCATED_COST * truncated, edit)
    cells = combine(INSERTIONS, edits)
    if copies > 1:
        half = turn_cells(initial, True, False, copies // 2)
        rest = turn_cells(initial, True, False, copies - 1 - copies // 2) if copies > 2 else None
        cells = combine(combine(cells, half), rest) if rest else combine(cells, half)
    return cells


def span_cells(spans: list[Cells]) -> Cells:
    """The cells of neighbouring spans taken as one, combined bottom-up."""
    while len(spans) > 1:
        spans = [combine(*spans[k:k + 2]) if k + 1 < len(spans) else spans[k] for k in range(0, len(spans), 2)]
    return spans[0]


def cheapest(cells: Cells) -> tuple[int, str]:
    """Cost and audit of the best repair of a whole conversation with these cells."""
    whole = combine(cells, INSERTIONS)
    return min(whole[symbol] for symbol in whole if symbol[0] == "" and symbol[1] in COMPLETE)


def _whole(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(" "))


def _turn_rows(turns: DataFrame) -> DataFrame:
    """The turns with a short key for each text."""
    return turns.select("conv_id", "turn", _whole("role").alias("role"), _whole("text").alias("text")).withColumns(
        {"hash": F.xxhash64("text"), "hash2": F.xxhash64(F.lit(1), "text")})


def distinct_turns(rows: DataFrame) -> DataFrame:
    """Each distinct turn once, without its text: how many ``copies`` it has, whether it
    is ``blank`` or ``open`` (breaks off), and whether an earlier turn says the same."""
    text = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    found = rows.groupBy("conv_id", "turn", "role", "hash", "hash2", (text == "").alias("blank"),
                         (~F.substring(text, -1, 1).isin(".", "!", "?")).alias("open")).agg(F.count("*").alias("copies"))
    found = found.withColumn("said", F.struct("conv_id", "role", "hash", "hash2")).withColumn("at", F.struct(F.col("turn").isNotNull(), "turn"))
    first = found.groupBy("said").agg(F.min("at").alias("at")).withColumn("first", F.lit(True))
    return found.join(first, ["said", "at"], "left").withColumn("repeated", F.col("first").isNull()).drop("said", "first")


def _batch(columns: dict[str, list], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[c], t) for c, t in types.items()], names=list(types))


_SPAN_TYPES = {
    "part": pa.int32(), "seq": pa.int64(), "n": pa.int64(), "illegal": pa.int64(), "first": pa.string(), "last": pa.string(),
    "costs": pa.list_(pa.int64()), "audits": pa.list_(pa.string()), "turn": pa.list_(pa.int64()), "role": pa.list_(pa.string()),
    "hash": pa.list_(pa.int64()), "hash2": pa.list_(pa.int64()), "copies": pa.list_(pa.int64()),
}
_SPAN_SCHEMA = ("part int, seq long, n long, illegal long, first string, last string, costs array<long>, audits array<string>, "
                "turn array<long>, role array<string>, hash array<long>, hash2 array<long>, copies array<long>")


def is_legal(initials: str) -> bool:
    return initials in ("su", "ua", "au")


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut ordered turns into spans of one conversation and parse each."""
    seq = 0
    for batch in batches:
        types = {"conv_id": batch.schema.field("conv_id").type} | _SPAN_TYPES
        out = {c: [] for c in types}
        for conv_id, rows in groupby(batch.to_pylist(), key=lambda r: r["conv_id"]):
            rows = list(rows)
            for k in range(0, len(rows), SPAN_TURNS):
                span = rows[k:k + SPAN_TURNS]
                cells = span_cells([turn_cells(r["role"][:1], r["blank"] or r["repeated"], r["open"], r["copies"]) for r in span])
                initials = [r["role"][:1] for r in span]
                pairs = sum(not is_legal(a + b) for a, b in zip(initials, initials[1:]))
                n = sum(r["copies"] for r in span)
                values = {"conv_id": conv_id, "part": span[0]["part"], "seq": seq, "n": n, "illegal": pairs + n - len(span),
                          "first": initials[0], "last": initials[-1], "costs": [cells.get(s, (None, None))[0] for s in _SYMBOLS],
                          "audits": [cells.get(s, (None, None))[1] for s in _SYMBOLS]}
                values |= {c: [r[c] for r in span] for c in ("turn", "role", "hash", "hash2", "copies")}
                for c in types:
                    out[c].append(values[c])
                seq += 1
        yield _batch(out, types)


_REPAIR_TYPES = {"part": pa.int32(), "seq": pa.int64(), "edits": pa.string(), "start": pa.int64(), "opened": pa.bool_(),
                 "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string()}
_REPAIR_SCHEMA = "part int, seq long, edits string, start long, opened boolean, illegal long, cost long, audit string"


def _repair(spans: list[dict]) -> Iterator[dict]:
    """The best repair of a conversation: its edits for each span, and the whole on the first."""
    def cells(span: dict) -> Cells:
        return {s: (cost, audit) for s, cost, audit in zip(_SYMBOLS, span["costs"], span["audits"]) if cost is not None}

    cost, audit = cheapest(span_cells([cells(s) for s in spans]))
    illegal = sum(s["illegal"] for s in spans) + sum(not is_legal(a["last"] + b["first"]) for a, b in zip(spans, spans[1:]))
    opened = (len(audit) - audit.count(DELETE)) % 2 == 1  # only a system turn makes the number of turns odd
    at = start = 0
    for k, span in enumerate(spans):
        end, left = at, span["n"]
        while left:
            left -= audit[end] != INSERT
            end += 1
        edits = audit[at:end] if k + 1 < len(spans) else audit[at:]
        yield {"part": span["part"], "seq": span["seq"], "edits": edits, "start": start, "opened": opened,
               "illegal": None if k else illegal, "cost": None if k else cost, "audit": None if k else audit}
        at, start = end, start + len(edits) - edits.count(DELETE)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repairs of the conversations whose spans come in order."""
    rest, types = [], None
    for batch in batches:
        types = {"conv_id": batch.schema.field("conv_id").type} | _REPAIR_TYPES
        groups = [list(g) for _, g in groupby([*rest, *batch.to_pylist()], key=lambda r: r["conv_id"])]
        rest = groups.pop() if groups else []
        yield _batch_of(groups, types)
    if rest:
        yield _batch_of([rest], types)


def _batch_of(groups: list[list[dict]], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    rows = [{"conv_id": g[0]["conv_id"]} | r for g in groups for r in _repair(g)]
    return _batch({c: [r[c] for r in rows] for c in types}, types)


_LINE_TYPES = {"position": pa.int64(), "role": pa.string(), "edit": pa.string(), "turn": pa.int64(), "old_role": pa.string(),
               "hash": pa.int64(), "hash2": pa.int64()}
_LINE_SCHEMA = "position long, role string, edit string, turn long, old_role string, hash long, hash2 long"


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that each span's edits leave, in their new roles and without their texts."""
    for batch in batches:
        types = {"conv_id": batch.schema.field("conv_id").type} | _LINE_TYPES
        out = {c: [] for c in types}
        for span in batch.to_pylist():
            position, turns = span["start"], zip(*(span[c] for c in ("turn", "role", "hash", "hash2", "copies")))
            left, key = 0, ()
            for edit in span["edits"]:
                if edit != INSERT:
                    if not left:
                        *key, left = next(turns)
                    left -= 1
                if edit != DELETE:
                    role = key[1] if edit == KEEP else ROLES["ua"[(position - span["opened"]) % 2]]
                    for c, value in zip(types, (span["conv_id"], position, role, edit, *(key if edit != INSERT else [None] * 4))):
                        out[c].append(value)
                    position += 1
        yield _batch(out, types)


class Repair(NamedTuple):
    """``report``: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``.
    ``turns``: ``conv_id, position, role, text, edit`` of the repaired conversations."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Find the faults of every conversation and its cheapest repair.

    ``turns`` has ``conv_id, turn, role, text``. Turns are taken in order of ``turn``,
    nulls first; those equal in it are ordered by role and then by a hash of the text, so
    that copies stand together. A null role or text counts as one space, and rows without
    a ``conv_id`` are one conversation. Other columns are ignored.

    A turn is blank, or a duplicate (an earlier one has the same role and text), or
    truncated (it doesn't end in ``.``, ``!`` or ``?``); its first fault counts. Blank
    and duplicate turns are deleted. ``gaps`` are numbers missing among the turns, and
    ``illegal`` counts neighbours that can't follow each other. Of repairs with the same
    cost, the one with the least audit is taken.
    """
    rows = _turn_rows(turns)
    kind = turns.schema["conv_id"].dataType.simpleString()
    found = stored(distinct_turns(rows), "distinct-turns")
    order = ["conv_id", "at", "role", "hash", "hash2"]
    spans = stored(
        found.repartitionByRange(*order).sortWithinPartitions(*order)
        .select("conv_id", "turn", "role", "hash", "hash2", "blank", "open", "repeated", "copies", F.spark_partition_id().alias("part"))
        .mapInArrow(_spans, f"conv_id {kind}, {_SPAN_SCHEMA}"),
        "parsed-spans",
    )
    repairs = stored(
        spans.select("conv_id", "part", "seq", "n", "illegal", "first", "last", "costs", "audits")
        .repartition("conv_id").sortWithinPartitions("conv_id", "part", "seq")
        .mapInArrow(_repairs, f"conv_id {kind}, {_REPAIR_SCHEMA}"),
        "repairs",
    )
    sound = ~F.col("blank")
    faults = found.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        F.sum(F.when(sound, 0).otherwise(F.col("copies"))).alias("blank"),
        F.sum(F.when(sound, F.col("copies") - (~F.col("repeated")).cast("long")).otherwise(0)).alias("duplicate"),
        F.count_if(sound & ~F.col("repeated") & F.col("open")).alias("truncated"),
    )
    best = repairs.filter("audit is not null").select(F.col("conv_id").alias("in_conv"), "illegal", "cost", "audit")
    report = faults.join(best, F.col("conv_id").eqNullSafe(F.col("in_conv"))).drop("in_conv")

    lines = spans.select("conv_id", "part", "seq", "turn", "role", "hash", "hash2", "copies").join(
        repairs.select("part", "seq", "edits", "start", "opened"), ["part", "seq"]).mapInArrow(_lines, f"conv_id {kind}, {_LINE_SCHEMA}")
    texts = rows.distinct().select(F.struct("conv_id", "turn", "role", "hash", "hash2").alias("key"), "text")
    lines = lines.withColumn("key", F.struct("conv_id", "turn", F.col("old_role").alias("role"), "hash", "hash2"))
    repaired = lines.join(texts, "key", "left").select("conv_id", "position", "role", F.coalesce("text", F.lit("")).alias("text"), "edit")
    return Repair(report, repaired)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation whose lines come in order. Holds one batch at a time."""
    def result(conv_id, digest) -> pa.RecordBatch:
        return _batch({"conv_id": conv_id, "sha256": [d.hexdigest() for d in digest]}, types)

    current, digest, types = None, None, None
    for batch in batches:
        types = {"conv_id": batch.schema.field("conv_id").type, "sha256": pa.string()}
        done = [], []
        for row in batch.to_pylist():
            if row["position"] == 0:
                if digest:
                    done[0].append(current), done[1].append(digest)
                current, digest = row["conv_id"], hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(row["line"].encode("utf-8", "surrogatepass"))
        yield result(*done)
    if digest:
        yield result([current], [digest])


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of :func:`repair_conversations` with a digest of each repaired conversation.

    ``repaired_sha256`` covers its lines ``role:text``, joined by line feeds. There is a
    row for each distinct ``conv_id`` of ``conversations``; those without turns have no
    faults, no cost and the digest of an empty text. The digest of a conversation is
    computed in one task, line after line.
    """
    repair = repair_conversations(turns)
    kind = turns.schema["conv_id"].dataType.simpleString()
    digests = (
        repair.turns.select("conv_id", "position", F.concat("role", F.lit(":"), "text").alias("line"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "position")
        .mapInArrow(_digests, f"conv_id {kind}, sha256 string")
    )

    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumn("key", F.struct("conv_id")).drop("conv_id")

    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    parts = [keyed(conversations.select("conv_id").distinct()), keyed(repair.report), keyed(digests)]
    return reduce(lambda a, b: a.join(b, "key", "left"), parts).select(
        "key.conv_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in numbers), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
