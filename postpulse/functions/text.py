"""Column expressions over post text: cleaning, substring hits and tokens.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from .sqltext import balanced, quoted, sql_string

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_field(col: ColumnOrName) -> Column:
    """Make a free-text field printable inside a comma-joined line.

    Each ',' becomes one space, then each two-character LF CR sequence becomes
    one space, then each remaining LF becomes one space. A CR that does not
    follow an LF stays, so a Windows line break (CR LF) turns into CR and a
    space. Null stays null.
    """
    c = _col(col)
    no_commas = F.replace(c, F.lit(","), F.lit(" "))
    no_lf_cr = F.replace(no_commas, F.lit("\n\r"), F.lit(" "))
    return F.replace(no_lf_cr, F.lit("\n"), F.lit(" "))


def _balanced_or(conds: list[Column]) -> Column:
    if not conds:
        return F.lit(False)
    while len(conds) > 1:
        paired = [a | b for a, b in zip(conds[0::2], conds[1::2])]
        if len(conds) % 2:
            paired.append(conds[-1])
        conds = paired
    return conds[0]


def _contains_any_sql(name: str, terms: list[str]) -> str:
    lowered = f"lower({quoted(name)})"
    hits = [f"contains({lowered}, {sql_string(t)})" for t in terms]
    return f"coalesce({balanced('OR', hits, 'false')}, false)"


def lower_contains_any(col: ColumnOrName, terms: Iterable[str]) -> Column:
    """True when the lower-cased column contains any term as a literal substring.

    Terms are used exactly as given (not lower-cased or trimmed), so a term
    with a capital letter can never hit. A null column and an empty term list
    give False, never null. For a named column the test is one SQL expression
    however many terms there are.
    """
    distinct_terms = sorted(set(terms))
    if isinstance(col, str):
        return F.expr(_contains_any_sql(col, distinct_terms))
    lowered = F.lower(col)
    hit = _balanced_or([lowered.contains(F.lit(t)) for t in distinct_terms])
    return F.coalesce(hit, F.lit(False))


def text_or_tags_hit(text: ColumnOrName, hashtags: ColumnOrName, terms: Iterable[str]) -> Column:
    """Hit test used by both flags: the text and the hashtags are tested
    separately, so a match spread across the two columns does not count."""
    terms = sorted(set(terms))
    if isinstance(text, str) and isinstance(hashtags, str):
        return F.expr(f"({_contains_any_sql(text, terms)} OR {_contains_any_sql(hashtags, terms)})")
    return lower_contains_any(text, terms) | lower_contains_any(hashtags, terms)


def flag_value(hit: Column) -> Column:
    """Render a boolean hit as the report's flag text: 'SI' or 'NO'."""
    return F.when(hit, F.lit("SI")).otherwise(F.lit("NO"))


def has_tokens(col: ColumnOrName) -> Column:
    """True when the text yields at least one token.

    Null text and text made only of U+0020 spaces have none; the empty string
    has one (empty) token. Never null.
    """
    c = _col(col)
    # For null text the first conjunct is false, so the result is never null;
    # keeping it a plain conjunct lets Spark push "text IS NOT NULL" into the scan.
    return c.isNotNull() & ((c == F.lit("")) | (F.rtrim(c) != F.lit("")))


def tokens(col: ColumnOrName) -> Column:
    """Split text into the words the sentiment score counts.

    The raw text is split at every single U+0020 space. Empty pieces at the
    end are dropped while leading and inner empty pieces stay, so two spaces
    make one empty token. '' gives one empty token; null text and text of
    spaces only give an empty array. Tabs, line breaks and other spaces do not
    split, and case and punctuation stay on the token.
    """
    c = _col(col)
    trimmed = F.rtrim(c)
    empty = F.array().cast("array<string>")
    return F.when(has_tokens(c), F.split(trimmed, " ", -1)).otherwise(empty)
