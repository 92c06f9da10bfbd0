"""Writing reports and tables.

Writers fail when the target exists unless told otherwise, so a job never
silently replaces earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                single_file: bool = False, **options: str) -> None:
    """Write a typed table to a new folder.

    ``single_file`` gathers the rows into one part file with ``repartition(1)``
    right before the write, so all upstream work stays parallel and only the
    final write runs in one task.
    """
    if single_file:
        df = df.repartition(1)
    writer = df.write.mode(mode).format(fmt).options(**options)
    if fmt == "csv":
        writer = (
            writer.option("header", "true")
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
        )
    writer.save(path)


def write_lines(lines: DataFrame, path: str, single_file: bool = True, mode: str = "errorifexists") -> None:
    """Write a one-column string DataFrame as text lines separated by LF only.

    A CR inside a line is kept as data. By default the output is one part
    file, as the line export is consumed as a single file.
    """
    if single_file:
        lines = lines.repartition(1)
    lines.write.mode(mode).option("lineSep", "\n").text(path)
