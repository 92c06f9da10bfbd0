"""Post-table checks: repeated ids and texts, exact copies, untokenisable texts.

Repeats are counted with two-level aggregations (first by (id, row digest) or
by (text, id), then by the coarser key). Both levels are partial
aggregations, so a row copied millions of times or an id on a large share of
rows is combined on every executor before any shuffle; no group is ever
collected. Whole-row equality uses a SHA-256 digest of the row, so the
shuffles carry a few dozen bytes per row rather than the posts themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import post_digest
from ..functions.text import has_tokens
from ..sources.posts import POST_COLUMNS


def posts_without_tokens(posts: DataFrame) -> DataFrame:
    """Rows the report leaves out: text null or only U+0020 spaces."""
    return posts.where(~has_tokens("text")).select(*POST_COLUMNS)


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """One row per distinct posts row over all seven columns (null equals null)."""
    return posts.select(*POST_COLUMNS).dropDuplicates()


def _versions_by_id(posts: DataFrame) -> DataFrame:
    """Per id: its number of rows and of distinct rows (versions)."""
    copies = posts.groupBy("id", post_digest().alias("__row")).agg(F.count(F.lit(1)).alias("__copies"))
    return copies.groupBy("id").agg(F.sum("__copies").alias("rows"), F.count(F.lit(1)).alias("versions"))


def duplicate_ids(posts: DataFrame) -> DataFrame:
    """(id, rows, versions) for ids on more than one row."""
    return _versions_by_id(posts).where(F.col("rows") > 1)


def repeated_texts(posts: DataFrame) -> DataFrame:
    """(text, copies, distinct_ids) for non-null texts on more than one row."""
    per_text_id = posts.where(F.col("text").isNotNull()).groupBy("text", "id").agg(F.count(F.lit(1)).alias("__n"))
    per_text = per_text_id.groupBy("text").agg(
        F.sum("__n").alias("copies"), F.count(F.lit(1)).alias("distinct_ids")
    )
    return per_text.where(F.col("copies") > 1)


QUALITY_CHECKS = (
    "rows",
    "null_id",
    "null_date",
    "null_name",
    "null_text",
    "null_retweets",
    "null_country",
    "null_hashtags",
    "no_tokens",
    "repeated_id_rows",
    "duplicate_rows",
)


def posts_quality_check(posts: DataFrame) -> DataFrame:
    """One (check, rows) row per named check; nothing is dropped or raised.

    Null counts and untokenisable texts are summed over distinct rows with
    their copy counts, so the whole check is one scan and two partial
    aggregations.
    """
    null_flags = {f"null_{c}": F.col(c).isNull() for c in POST_COLUMNS}
    flags = posts.select(
        "id",
        post_digest().alias("__row"),
        *[cond.alias(name) for name, cond in null_flags.items()],
        (~has_tokens("text")).alias("no_tokens"),
    )
    # Copies share their flags, so any one of them speaks for the group.
    copies = flags.groupBy("id", "__row").agg(
        F.count(F.lit(1)).alias("__copies"), *[F.max(n).alias(n) for n in [*null_flags, "no_tokens"]]
    )
    per_row = copies.select(
        "id",
        "__copies",
        *[F.when(F.col(n), F.col("__copies")).otherwise(F.lit(0)).alias(n) for n in [*null_flags, "no_tokens"]],
    )
    per_id = per_row.groupBy("id").agg(
        F.sum("__copies").alias("__rows"),
        F.count(F.lit(1)).alias("__versions"),
        *[F.sum(n).alias(n) for n in [*null_flags, "no_tokens"]],
    )
    totals = per_id.agg(
        F.sum("__rows").alias("rows"),
        *[F.sum(n).alias(n) for n in [*null_flags, "no_tokens"]],
        F.sum(F.when(F.col("__rows") > 1, F.col("__rows")).otherwise(F.lit(0))).alias("repeated_id_rows"),
        F.sum(F.col("__rows") - F.col("__versions")).alias("duplicate_rows"),
    )
    stacked = ", ".join(f"'{c}', coalesce(cast({c} as bigint), 0L)" for c in QUALITY_CHECKS)
    return totals.select(F.expr(f"stack({len(QUALITY_CHECKS)}, {stacked})").alias("check", "rows"))
