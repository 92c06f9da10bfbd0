"""Approximate distinct counts and score quantiles.

HyperLogLog++ sketches and quantile summaries are mergeable partial
aggregates, so each executor sketches its own rows and only the small
sketches are shuffled, whatever the skew of the grouping key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import utc_day
from ..functions.sentiment import Scorer
from .summaries import scored_posts

# Relative standard deviation of the distinct-count sketches (1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_accounts_by_day(posts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC day (null dates: one group): estimated distinct non-null names."""
    return posts.groupBy(utc_day("date").alias("day")).agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("accounts")
    )


def approx_distinct_texts(posts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null texts and distinct non-null names."""
    return posts.agg(
        F.approx_count_distinct("text", rsd).cast("double").alias("texts"),
        F.approx_count_distinct("name", rsd).cast("double").alias("accounts"),
    )


def approx_score_quantiles_by_country(posts: DataFrame, scorer: Scorer,
                                      accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per country as stored: approximate median and 90th percentile score."""
    s = scored_posts(posts.select("country", "text"), scorer).where(F.col("scored"))
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return s.groupBy("country").agg(q.alias("__q")).select(
        "country", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90")
    )
