"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from postpulse.llm import conversation_repair as repair


def cheapest_by_search(rows):
    """Least (cost, audit) by a search over (turns read, turns written so far), and the repaired lines."""
    faults = []
    for k, (role, text) in enumerate(rows):
        words = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in rows[:k] else "" if words[-1] in ".!?" else "truncated")
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, k, last, lines = heapq.heappop(heap)
        if (k, last) in seen:
            continue
        seen.add((k, last))
        if k == len(rows) + 1:
            return cost, audit, lines, faults
        if k == len(rows) and last in ("", "a"):
            heapq.heappush(heap, (cost, audit, k + 1, "", lines))
        ways = [(5, "I", k, r, "") for r in ("user", "assistant")]
        if k < len(rows):
            role, text = rows[k]
            heapq.heappush(heap, (cost + 2, audit + "D", k + 1, last, lines))
            if faults[k] not in ("blank", "duplicate"):
                more = 5 * (faults[k] == "truncated")
                ways += [(more, "K", k + 1, role, text)] + [(more + 1, "R", k + 1, r, text) for r in ("user", "assistant")]
        for price, edit, at, role, text in ways:
            if role and last + role[0] in ("s", "u", "su", "ua", "au"):
                heapq.heappush(heap, (cost + price, audit + edit, at, role[:1], (*lines, f"{role}:{text}")))


def expected(rows):
    """The report row of one conversation of (turn, role, text) in order."""
    turns = [t for t, _, _ in rows if t is not None]
    said = [(" " if r is None else r, " " if x is None else x) for _, r, x in rows]
    cost, audit, lines, faults = cheapest_by_search(said)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(said))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    """Made-up conversations of all shapes, with missing roles, texts and turn numbers."""
    rng = random.Random(11)
    texts = ["Yes.", "No!", "Well", "Why? \n", " ", "", None, "Été.", "…", "a.b"]
    roles = ["user", "assistant", "system", "tool", "", None, "User", "umpire"]
    found = {}
    for conv_id in range(250):
        kinds = rng.choice((2, 3, 8))
        turns = sorted(rng.sample(range(60), rng.randrange(1, 10)))
        found[conv_id] = [(t, rng.choice(roles[:kinds]), rng.choice(texts) if rng.random() < 0.5 else f"Text {t}.") for t in turns]
    found[900] = [(None, "user", "Hello."), (3, "assistant", "Hi.")]
    found[901] = [(t, "ua"[t % 2].replace("u", "user").replace("a", "assistant"), f"Line {t}." * (1 + 20000 * (t == 3))) for t in range(70)]
    found[902] = [(1, "user", "Again.")] * 9 + [(2, "assistant", "Yes.")]
    found[None] = [(0, "assistant", "Lost.")]
    return found


@pytest.mark.parametrize("span", [repair.SPAN_TURNS, 3])
def test_repairs_equal_search(spark, conversations, monkeypatch, span):
    monkeypatch.setattr(repair, "SPAN_TURNS", span)
    rows = [(c, *r) for c, turns in conversations.items() for r in turns]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5).withColumns(
        {c: F.lit("x") for c in ("hash", "part", "key", "position", "edit")})
    ids = spark.createDataFrame([(c,) for c in [*conversations, 5000]], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair.repair_digests(table, ids).collect()}
    want = {c: expected(turns) for c, turns in conversations.items()}
    assert found == want | {5000: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}


def test_repaired_turns_are_sound(spark, conversations):
    table = spark.createDataFrame([(c, *r) for c, turns in conversations.items() for r in turns], "conv_id long, turn long, role string, text string")
    turns = sorted(repair.repair_conversations(table).turns.collect(), key=lambda r: (str(r.conv_id), r.position))
    for _, lines in itertools.groupby(turns, key=lambda r: r.conv_id):
        lines = list(lines)
        assert [r.position for r in lines] == list(range(len(lines)))
        assert re.fullmatch("s?(ua)+", "".join(r.role[0] for r in lines))
    assert repair.repair_digests(table.limit(0), table.limit(0)).collect() == []


@pytest.mark.parametrize("copies", [1, 2, 3, 4, 7, 100])
def test_copies_cost_as_much_as_turns(copies):
    one, deleted = repair.turn_cells("u", False, True), repair.turn_cells("u", True, False)
    assert repair.turn_cells("u", False, True, copies) == repair.span_cells([one] + [deleted] * (copies - 1))
