"""Recover the turns of chat transcripts with a hidden Markov model.

The hidden states are the roles, each as the first line of a turn and as a later
one. A line is observed by its speaker marker, its length, whether it asks something
and whether a blank line stands before it.
Viterbi's algorithm finds the likeliest roles of all lines together, so a line
without a marker gets its role from its form and its neighbours. Neighbouring lines
of one role are a turn, which is written in one canonical form. A marker is cut off
only where a turn starts: within one, "Answer: 42" is text.

A very long transcript comes in parts, decoded apart with the result of one pass
over the whole. First, each part gives the best score from every state before it to
every state at its end. These small tables settle the states at the ends of the
parts; with them fixed, each part finds its own lines.
"""

from __future__ import annotations

import dataclasses
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import stored

ROLES = ("system", "user", "assistant")
#: Role and whether the line starts a turn.
STATES = tuple((role, starts) for role in ROLES for starts in (True, False))
#: Names that speakers go by.
SPEAKERS = {
    "system": "system", "instructions": "system",
    "user": "user", "human": "user", "customer": "user", "question": "user", "q": "user",
    "assistant": "assistant", "bot": "assistant", "ai": "assistant", "agent": "assistant", "answer": "assistant", "a": "assistant",
}
#: A speaker's name in front of a line: "User:", "**Bot:**", "[human]", "### Assistant", "<|user|>".
_MARKER = re.compile(
    r"\s*(?:\*\*)?(?:(?P<a>{0})(?:\*\*)?\s*:(?:\*\*)?|\[(?P<b>{0})\]:?|#+\s*(?P<c>{0})\s*:?\s*$|<\|?(?P<d>{0})\|?>)\s*".format("|".join(SPEAKERS)), re.I)


class Line(NamedTuple):
    """A line as it stands, the length of its marker and the blank lines before it."""

    text: str
    marker: int
    blanks: list[str]


def observed_lines(text: str) -> list[tuple[Line, str]]:
    """The lines that aren't blank, each with its observation."""
    lines, blanks = [], []
    for line in re.split(r"\r\n|\r|\n", text):
        if not line.strip():
            blanks.append(line)
            continue
        marker = _MARKER.match(line)
        role = SPEAKERS[marker[marker.lastgroup].lower()] if marker else "none"
        rest = line[marker.end():] if marker else line
        blank = bool(lines and blanks)
        lines.append((Line(line, len(line) - len(rest), blanks), f"{role} {len(rest).bit_length() // 2} {rest.rstrip().endswith('?'):d} {blank:d}"))
        blanks = []
    return lines


@dataclasses.dataclass(frozen=True)
class TurnModel:
    """Log probabilities of first states, of changes and of observations."""

    first: np.ndarray
    change: np.ndarray
    seen: dict[str, np.ndarray]
    unseen: np.ndarray

    def walk(self, observations: list[str], before: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Best score of each state at the last line, and the way back to it.
        ``before``: the state of the line before, none at the start."""
        back = np.zeros((len(observations), len(STATES)), dtype=np.int8)
        score = None
        for i, o in enumerate(observations):
            if score is None:
                score = self.first if before is None else self.change[before]
            else:
                ways = score[:, None] + self.change
                back[i], score = ways.argmax(0), ways.max(0)
            score = score + self.seen.get(o, self.unseen)
        return score, back

    def decode(self, observations: list[str], before: int | None = None, last: int | None = None) -> list[int]:
        """The likeliest states, given those before the first line and at the last."""
        if not observations:
            return []
        score, back = self.walk(observations, before)
        states = [int(score.argmax()) if last is None else last]
        for i in range(len(observations) - 1, 0, -1):
            states.append(int(back[i, states[-1]]))
        return states[::-1]


def train(labelled: DataFrame, smoothing: float = 0.5) -> TurnModel:
    """Count over transcripts with known roles.

    ``labelled`` has ``text`` and ``roles``, one for each line that isn't blank.
    Rows where the two don't fit are left out. Only the counts reach the driver, as
    many as there are kinds of lines.
    """

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter()
            for text, roles in zip(batch["text"], batch["roles"]):
                lines = observed_lines(text)
                if len(lines) != len(roles) or not set(roles) <= set(ROLES):
                    continue
                states = [STATES.index((r, i == 0 or roles[i - 1] != r)) for i, r in enumerate(roles)]
                found.update(("change", str(a), b) for a, b in zip(states, states[1:]))
                found.update(("line", o, b) for (_, o), b in zip(lines, states))
                found.update(("first", "", b) for b in states[:1])
            yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["kind", "a", "b", "n"])

    rows = (
        labelled.select("text", "roles").dropna().mapInPandas(counts, "kind string, a string, b int, n long")
        .groupBy("kind", "a", "b").agg(F.sum("n").alias("n")).collect()
    )
    n = len(STATES)
    first, change, seen = np.full(n, smoothing), np.full((n, n), smoothing), {}
    for row in rows:
        if row["kind"] == "first":
            first[row["b"]] += row["n"]
        elif row["kind"] == "change":
            change[int(row["a"]), row["b"]] += row["n"]
        else:
            seen.setdefault(row["a"], np.full(n, smoothing))[row["b"]] += row["n"]
    totals = sum(seen.values(), np.full(n, smoothing))
    return TurnModel(np.log(first / first.sum()), np.log(change / change.sum(1, keepdims=True)),
                     {o: np.log(c / totals) for o, c in seen.items()}, np.log(smoothing / totals))


def render(role: str, text: str) -> str:
    """A turn in canonical form; tags within the text are broken up."""
    return f"<|{role}|>\n{text.replace('<|', '< |')}\n<|end|>"


def _ends(parts, model: TurnModel) -> list[tuple[int, int | None, int | None]]:
    """For each part in order: its row, the state before it and the one at its end."""
    score, ways, rows = None, [], []
    for part in parts:
        table = np.array(part["table"], dtype=float).reshape(-1, len(STATES)) if part["table"] is not None else None
        if table is None:  # no lines
            ways.append(None)
        elif score is None:
            score = table[-1]
            ways.append(np.full(len(STATES), -1))
        else:
            both = score[:, None] + table[:-1]
            ways.append(both.argmax(0))
            score = both.max(0)
    state = None if score is None else int(score.argmax())
    for part, way in zip(reversed(parts), reversed(ways)):
        if way is None:
            rows.append((part["row"], None, None))
            continue
        before = int(way[state])
        rows.append((part["row"], None if before < 0 else before, state))
        state = before
    return rows


def recover_turns(transcripts: DataFrame, model: TurnModel) -> DataFrame:
    """The turns of every transcript.

    ``transcripts`` has ``conv_id``, ``part`` (their order, for those that come in
    parts) and ``text``. Returns ``conv_id, part, turn`` (from 0 within the part),
    ``role, text, rendered`` and ``continued``, true where a part's first turn goes
    on from the part before. Null texts count as empty and have no turns. Null parts
    come first, rows that repeat a part follow each other, and rows without a
    ``conv_id`` are one transcript. Blank lines within a turn stay, those around it
    and at the end of a part don't. Other columns are ignored.
    """
    rows = stored(transcripts.select("conv_id", "part", F.coalesce("text", F.lit("")).alias("text"),
                                     F.monotonically_increasing_id().alias("row")), "transcripts")

    @F.pandas_udf("array<double>")
    def tables(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            seen = [o for _, o in observed_lines(text)]
            out.append(np.concatenate([model.walk(seen, b)[0] for b in (*range(len(STATES)), None)]) if seen else None)
        return pd.Series(out, dtype=object)

    @F.pandas_udf("array<struct<row:long,before:int,last:int>>")
    def ends(conversations: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("row", "before", "last"), r)) for r in _ends(list(parts), model)] for parts in conversations], dtype=object)

    @F.pandas_udf("array<struct<role:string,text:string,rendered:string,continued:boolean>>")
    def turns(texts: pd.Series, before: pd.Series, last: pd.Series) -> pd.Series:
        out = []
        for text, b, e in zip(texts, before, last):
            lines, found = observed_lines(text), []
            b, e = (None if pd.isna(x) else int(x) for x in (b, e))
            for (line, _), state in zip(lines, model.decode([o for _, o in lines], b, e)):
                role, starts = STATES[state]
                starts = starts or (found[-1][0] != role if found else b is None)
                if starts or not found:
                    found.append((role, [], not starts))
                found[-1][1].extend([line.text[line.marker:]] if starts else [*line.blanks, line.text])
            # What goes on from the part before keeps its first blank lines and indent.
            bodies = [(role, body.rstrip() if continued else body.strip(), continued)
                      for role, body, continued in ((r, "\n".join(lines), c) for r, lines, c in found)]
            out.append([{"role": r, "text": t, "rendered": render(r, t), "continued": c} for r, t, c in bodies])
        return pd.Series(out, dtype=object)

    settled = (
        rows.select("conv_id", F.struct("part", "row", tables("text").alias("table")).alias("part"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
        .select(F.explode(ends("parts")).alias("end")).select("end.*")
    )
    return (
        rows.join(settled, "row").select("conv_id", "part", F.posexplode(turns("text", "before", "last")).alias("turn", "found"))
        .select("conv_id", "part", "turn", "found.*")
    )
