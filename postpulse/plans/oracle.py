"""Reference SQL for the jobs, as DuckDB statements over the same tables.

Each ``sql/<job>.sql`` file states in plain SQL what the job of the same name
returns, with the tables registered as views under their names. The files
are used to test the Spark jobs against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def sql_files() -> dict[str, str]:
    """Job name -> reference SQL text."""
    folder = resources.files(__package__).joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
