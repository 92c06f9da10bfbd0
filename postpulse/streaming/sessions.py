"""Sessions of accounts: longest runs of posts with short pauses, kept from the message stream.

The dates of an account fall into slots as wide as the longest pause, so posts in one slot
always share a session. The stored table has one row for each account, slot and post id.
Storing a message again changes nothing: replays, repeated batches and messages in any
order give the same table, and a late one can still join two sessions. Sessions are found
from one row per account and slot, so an account that posts without end stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import utc_day
from ..sources.versioned import VersionedTable
from .jobs import decode_stream, run_until_idle

#: Longest pause within a session.
PAUSE_MINUTES = 30
_KEY = ["name", "slot", "id"]
SLOT_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("slot", T.TimestampType()), T.StructField("id", T.LongType()),
    T.StructField("first", T.TimestampType()), T.StructField("last", T.TimestampType()),
])


def slot_table(spark: SparkSession, path: str) -> VersionedTable:
    """The stored posts of each account and slot, by UTC day."""
    return VersionedTable(spark, path, SLOT_SCHEMA, utc_day("slot").cast("string"))


def _merged(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_KEY).agg(F.min("first").alias("first"), F.max("last").alias("last"))


def in_slots(posts: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """The posts with a name and date, one row for each account, slot and id."""
    micros = F.unix_micros("date")
    slot = F.timestamp_micros(micros - F.pmod(micros, F.lit(pause_minutes * 60_000_000)))
    dated = posts.where(F.col("name").isNotNull() & F.col("date").isNotNull())
    return _merged(dated.select("name", slot.alias("slot"), "id", F.col("date").alias("first"), F.col("date").alias("last")))


def add_posts(table: VersionedTable, posts: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> None:
    """Merge posts into the stored slots. Only the days at hand are read and rewritten."""
    rows = in_slots(posts, pause_minutes).persist()
    try:
        days = table.parts_of(rows)
        if days:
            table.commit(_merged(table.read(days).unionByName(rows)), days)
    finally:
        rows.unpersist()


def sessions(slots: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """(name, session_start, session_end, posts) from stored slots; ``posts`` counts distinct ids."""
    in_order = Window.partitionBy("name").orderBy("slot")
    spans = slots.groupBy("name", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.when(F.coalesce(pause > pause_minutes * 60_000_000, F.lit(True)), F.col("first"))
    spans = spans.withColumn("begins", begins).select("name", "slot", F.max("begins").over(in_order).alias("session_start"))
    return slots.join(spans, ["name", "slot"]).groupBy("name", "session_start").agg(
        F.max("last").alias("session_end"), F.count_distinct("id").alias("posts")
    ).select("name", "session_start", "session_end", "posts")


def stream_sessions(messages: DataFrame, table: VersionedTable, checkpoint: str, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Keep the stored slots current from a message stream, and return the sessions."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        add_posts(table, decode_stream(batch), pause_minutes)
        table.drop_own_unused()

    run_until_idle(messages.writeStream.foreachBatch(write_batch), checkpoint)
    return sessions(table.read(), pause_minutes)
