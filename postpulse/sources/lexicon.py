"""Word lists for sentiment scoring.

A word list is one entry per line (a text file) or per row (a table column).
Entries are lower-cased and deliberately not trimmed, so an entry with a
trailing space can never equal a token.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD_SCHEMA = T.StructType([T.StructField("word", T.StringType())])
LEXICON_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("polarity", T.IntegerType())])


def empty_word_list(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], WORD_SCHEMA)


def read_word_list(
    spark: SparkSession,
    path: str | None,
    fmt: str = "text",
    column: str = "word",
    missing_ok: bool = False,
) -> DataFrame:
    """Load one word list as a DataFrame of ``word`` (entries as read).

    ``fmt="text"`` reads one entry per line; other formats read ``column``.
    No path gives an empty list. A path that does not exist raises, unless
    ``missing_ok`` is set, in which case the list is empty.
    """
    if path is None:
        return empty_word_list(spark)
    try:
        if fmt == "text":
            df = spark.read.text(path).select(F.col("value").alias("word"))
        else:
            df = spark.read.format(fmt).load(path).select(F.col(column).cast("string").alias("word"))
        df.schema  # resolve now so a missing path surfaces here
    except AnalysisException as exc:
        if missing_ok and "PATH_NOT_FOUND" in (exc.getCondition() or str(exc)):
            return empty_word_list(spark)
        raise
    return df


def scoring_lexicon(positive: DataFrame, negative: DataFrame) -> DataFrame:
    """Merge two word lists into one (word, polarity) row per distinct entry.

    Entries are lower-cased (Unicode, locale-neutral) but not trimmed; null
    entries are ignored. A word in both lists is positive (+1).
    """
    pos = positive.select(F.lower("word").alias("word"), F.lit(1).alias("polarity"))
    neg = negative.select(F.lower("word").alias("word"), F.lit(-1).alias("polarity"))
    return (
        pos.unionByName(neg)
        .where(F.col("word").isNotNull())
        .groupBy("word")
        .agg(F.max("polarity").cast("int").alias("polarity"))
    )


def lexicon_conflicts(positive: DataFrame, negative: DataFrame) -> DataFrame:
    """Distinct lower-cased words present in both lists (they score positive)."""
    pos = positive.select(F.lower("word").alias("word"), F.lit(1).alias("side"))
    neg = negative.select(F.lower("word").alias("word"), F.lit(2).alias("side"))
    return (
        pos.unionByName(neg)
        .where(F.col("word").isNotNull())
        .groupBy("word")
        .agg(F.min("side").alias("lo"), F.max("side").alias("hi"))
        .where(F.col("lo") < F.col("hi"))
        .select("word")
    )
