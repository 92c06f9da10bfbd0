"""Helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.plans.catalog import new_run_dir

#: White space as the corpus operators see it: space, tab, LF, VT, FF, CR.
WHITE_SPACE = r"[\x20\x09-\x0D]"
NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_text(column: str | Column = "text") -> Column:
    """The text of a row; a missing text counts as an empty one."""
    return F.coalesce(column, F.lit(""))


def stored(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write ``df`` to the cluster's shared work folder and read it back.

    Later steps then start from files that survive the loss of an executor,
    values such as row numbers stay fixed, and the planner knows the size. With
    ``by``, each value of that column has its own folder, and is read alone.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path, partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
