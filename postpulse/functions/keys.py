"""Compact keys for whole-row equality."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def post_digest() -> Column:
    """A 32-byte SHA-256 digest of all seven post columns, null equal to null.

    Rows are serialised canonically (JSON with named fields, the timestamp as
    epoch microseconds) before hashing, so equal rows always get equal keys
    and distinct rows differ except with negligible probability (about
    2^-128 for a trillion distinct rows). Grouping or de-duplicating by the
    digest moves a few dozen bytes per row through a shuffle instead of the
    whole row.
    """
    canonical = F.to_json(
        F.struct(
            F.col("id"),
            F.unix_micros(F.col("date")).alias("date"),
            *[F.col(c) for c in ("name", "text", "retweets", "country", "hashtags")],
        )
    )
    return F.unhex(F.sha2(canonical, 256))
