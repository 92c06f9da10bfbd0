"""Helpers to state long expressions as one piece of Spark SQL.

Expressions with thousands of literals (word lists, term lists) are built as
SQL text and handed to Spark in one call, instead of one call per literal.
"""

from __future__ import annotations


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``.

    A dollar sign is written as an escape, since Spark would put the value of a
    setting in place of ``${name}`` before it parses the text.
    """
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024") + "'"


def quoted(name: str) -> str:
    """A Spark SQL identifier for a column name."""
    return "`" + name.replace("`", "``") + "`"


def balanced(op: str, parts: list[str], empty: str) -> str:
    """Join SQL boolean terms with ``op`` as a balanced tree, so long lists
    do not build a deeply nested expression."""
    if not parts:
        return empty
    while len(parts) > 1:
        paired = [f"({a} {op} {b})" for a, b in zip(parts[0::2], parts[1::2])]
        if len(parts) % 2:
            paired.append(parts[-1])
        parts = paired
    return parts[0]
