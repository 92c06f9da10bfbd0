"""Reading the post table with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POST_COLUMNS = ("id", "date", "name", "text", "retweets", "country", "hashtags")

POST_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("retweets", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("hashtags", T.StringType()),
    ]
)

# Formats whose files carry their own types; others get POST_SCHEMA on read.
_SELF_DESCRIBING = {"parquet", "orc", "delta", "avro"}


def typed_posts(df: DataFrame) -> DataFrame:
    """Pick the seven post columns by name, in order, with their declared types.

    Values are not changed: no trimming, case change, zone shift or defaulting.
    Nulls pass through and no row is dropped.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in POST_SCHEMA.fields])


def read_posts(spark: SparkSession, path: str | None = None, fmt: str = "parquet", **options: str) -> DataFrame:
    """Full scan of a post table as typed posts.

    ``fmt`` and ``options`` go straight to ``spark.read``, so any Spark source
    works: files (parquet, orc, json, csv) by path, or a table connector such
    as Cassandra's (``fmt="org.apache.spark.sql.cassandra"`` with ``keyspace``
    and ``table`` options, no path). Text formats are read with the declared
    schema; self-describing formats are cast to it. Filters and projections
    applied afterwards are pushed into the scan by Catalyst.
    """
    reader = spark.read.format(fmt).options(**options)
    if fmt.lower() not in _SELF_DESCRIBING and "." not in fmt:
        reader = reader.schema(POST_SCHEMA)
    df = reader.load(path) if path is not None else reader.load()
    return typed_posts(df)
