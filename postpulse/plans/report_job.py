"""The report job end to end: read, flag, score, write.

Reads the post table with its declared schema from any Spark source, loads
both word lists from their files, writes the typed report to a new folder
(and, on request, the comma-joined line export as one part file), and
returns the row counts it saw. The counts are gathered with an
``Observation`` during the write itself, so no extra pass over the posts is
made to count them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.sentiment import DEFAULT_MAX_LITERAL_WORDS, Scorer
from ..functions.text import has_tokens
from ..operators import report
from ..sources.lexicon import read_word_list
from ..sources.posts import read_posts
from ..sources.sinks import write_lines, write_table
from .catalog import DEFAULT_KEYWORD


def run_report_job(
    spark: SparkSession,
    posts_path: str | None,
    output_path: str,
    positive_path: str | None,
    negative_path: str | None,
    terms: Iterable[str],
    keyword: str = DEFAULT_KEYWORD,
    posts_format: str = "parquet",
    posts_options: dict[str, str] | None = None,
    word_list_format: str = "text",
    missing_lists_ok: bool = False,
    output_format: str = "parquet",
    single_file: bool = False,
    lines_path: str | None = None,
    max_literal_words: int = DEFAULT_MAX_LITERAL_WORDS,
) -> dict[str, int]:
    """Run the report and return {'total_posts', 'report_rows'}.

    Output folders must not exist. A missing word-list file raises unless
    ``missing_lists_ok``, in which case that list is empty.
    """
    posts = read_posts(spark, posts_path, fmt=posts_format, **(posts_options or {}))
    scorer = Scorer.from_word_lists(
        read_word_list(spark, positive_path, fmt=word_list_format, missing_ok=missing_lists_ok),
        read_word_list(spark, negative_path, fmt=word_list_format, missing_ok=missing_lists_ok),
        max_literal_words,
    )
    seen = Observation("posts")
    observed = posts.observe(
        seen, F.count(F.lit(1)).alias("total_posts"), F.count_if(has_tokens("text")).alias("report_rows")
    )
    rep = report.post_report(observed, scorer, keyword, list(terms))
    write_table(rep, output_path, fmt=output_format, single_file=single_file)
    counts = {k: int(v) for k, v in seen.get.items()}
    if lines_path is not None:
        write_lines(report.report_lines(spark.read.format(output_format).schema(rep.schema).load(output_path)),
                    lines_path)
    return counts


def report_of_written_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read back a report written by :func:`run_report_job`."""
    from ..streaming.jobs import REPORT_SCHEMA

    return spark.read.format(fmt).schema(REPORT_SCHEMA).load(path)
