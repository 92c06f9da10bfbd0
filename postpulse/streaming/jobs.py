"""Structured Streaming jobs over the message log and over growing post folders.

Every job reads with ``readStream``, keeps its progress in a checkpoint and
writes with an exactly-once pattern, so a stopped or failed run can simply be
started again:

* stateless outputs (decoded posts, the report, de-duplicated posts) go to
  the file sink, whose commit log drops files of unfinished batches;
* ``foreachBatch`` outputs are written to a folder named after the batch id
  with overwrite, so a batch replayed after a restart replaces itself;
* running totals are counted per batch and added up when they are read.

No watermark drops data: counts include every post however late it arrives.
Jobs are run with ``trigger(availableNow=True)`` so each call processes what
is there and stops; the same plans run continuously with a processing-time
trigger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from ..functions.dates import utc_day
from ..functions.keys import post_digest
from ..functions.sentiment import Scorer, ratio
from ..operators.partitioning import spread_if_narrow
from ..operators.flags import keyword_hit, with_topic_hit
from ..operators.report import post_report
from ..operators.scoring import with_score
from ..operators.summaries import topic_daily_counts
from ..operators.term_join import TermTable
from ..sources.messages import MESSAGE_SCHEMA, good_posts, quarantine, with_decoded_post
from ..sources.posts import POST_COLUMNS, POST_SCHEMA, typed_posts

BATCH_COLUMN = "batch_id"


def stream_glob(path: str) -> str:
    """A glob that matches exactly ``path``, whether it is one file or a folder.

    The file stream source only accepts a folder or a glob; turning the last
    character into a one-character class lets a single table file be
    streamed too, without copying it.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_message_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                        max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """The message log as a stream with the broker's columns.

    Any file format works by path; a broker source works by passing its
    format (e.g. ``kafka``) and options, as it delivers the same columns.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if fmt != "kafka":
        reader = reader.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path) if path is not None else reader.load()


def run_until_idle(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Start a stream over everything available now and wait for it to stop."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path is not None else writer.start()
    query.awaitTermination()


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by per-batch ``foreachBatch`` writes, without the batch column."""
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    return _read_or_empty(spark, path, with_batch).select(*schema.fieldNames())


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH_COLUMN}={batch_id}"


# --- stateless jobs -------------------------------------------------------


def decode_stream(messages: DataFrame) -> DataFrame:
    """Good messages of a message stream as (partition, offset, post...)."""
    return with_decoded_post(messages).where(F.col("valid")).select("partition", "offset", *POST_COLUMNS)


def stream_decode_posts(spark: SparkSession, messages: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Append decoded good posts to a parquet table; bad messages give no row."""
    run_until_idle(decode_stream(messages).writeStream.format("parquet").outputMode("append"), checkpoint, sink)
    return spark.read.parquet(sink)


def stream_post_report(spark: SparkSession, messages: DataFrame, sink: str, quarantine_path: str,
                       checkpoint: str, scorer: Scorer, keyword: str, terms: Iterable[str] | TermTable) -> DataFrame:
    """The post report over a message stream, with bad messages quarantined.

    Each micro-batch is decoded once (persisted for its two writes); report
    rows and bad messages go to per-batch folders, so a replayed batch
    overwrites its own output and no row is lost or repeated.
    """
    terms = terms if isinstance(terms, TermTable) else list(terms)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = with_decoded_post(spread_if_narrow(batch)).persist()
        try:
            report = post_report(good_posts(decoded), scorer, keyword, terms)
            report.write.mode("overwrite").parquet(_batch_path(sink, batch_id))
            quarantine(decoded).write.mode("overwrite").parquet(_batch_path(quarantine_path, batch_id))
        finally:
            decoded.unpersist()

    run_until_idle(messages.writeStream.foreachBatch(write_batch), checkpoint)
    return read_batches(spark, sink, REPORT_SCHEMA)


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("hashtags", T.StringType()),
        T.StructField("topic_flag", T.StringType()),
        T.StructField("keyword_flag", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def incremental_post_report(spark: SparkSession, posts_dir: str, report_dir: str, checkpoint: str,
                            scorer: Scorer, keyword: str, terms: Iterable[str] | TermTable, fmt: str = "parquet",
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Report only the post files that arrived since the last run.

    The file stream source remembers processed files in the checkpoint and
    each batch has a report folder of its own, so repeated runs append exactly
    the new files' rows, a run with no new files adds nothing, and a failed run
    can be repeated. Returns the whole report table so far.
    """
    terms = terms if isinstance(terms, TermTable) else list(terms)
    reader = spark.readStream.format(fmt).schema(POST_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        report = post_report(typed_posts(batch), scorer, keyword, terms)
        report.write.mode("overwrite").parquet(_batch_path(report_dir, batch_id))

    run_until_idle(reader.load(posts_dir).writeStream.foreachBatch(write_batch), checkpoint)
    return read_batches(spark, report_dir, REPORT_SCHEMA)


POST_KEY = "__post_key"


def post_content_key() -> F.Column:
    """Whole-post key for de-duplication state: one short digest per distinct
    post instead of the whole row."""
    return post_digest()


def stream_dedupe_messages(spark: SparkSession, messages: DataFrame, sink: str, checkpoint: str,
                           within: str | None = None) -> DataFrame:
    """Append each distinct decoded post once; replays and redeliveries collapse.

    Versions of one id that differ in any column all stay. The seen keys
    live in the streaming state, so a restart adds no repeats. By default a
    key is kept forever, so a copy is dropped however late it comes. With
    ``within`` (e.g. ``"2 days"``), keys expire once the log's receive time
    has moved that far past them, which bounds the state; copies received
    later than that are then treated as late and dropped too.
    """
    decoded = with_decoded_post(messages).where(F.col("valid")).select("timestamp", *POST_COLUMNS)
    keyed = decoded.withColumn(POST_KEY, post_content_key())
    if within:
        distinct = keyed.withWatermark("timestamp", within).dropDuplicatesWithinWatermark([POST_KEY])
    else:
        distinct = keyed.dropDuplicates([POST_KEY])
    out = distinct.select(*POST_COLUMNS)
    run_until_idle(out.writeStream.format("parquet").outputMode("append"), checkpoint, sink)
    return _read_or_empty(spark, sink, POST_SCHEMA)


# --- keyed upsert ---------------------------------------------------------

_VERSION = "__version"


def _latest_by_id(rows: DataFrame) -> DataFrame:
    version = F.struct("timestamp", "offset", *POST_COLUMNS)
    return rows.groupBy("id").agg(F.max(version).alias(_VERSION)).select(
        *[F.col(f"{_VERSION}.{c}").alias(c) for c in ("timestamp", "offset", *POST_COLUMNS)]
    )


CHANGE_SCHEMA = T.StructType(
    [T.StructField("timestamp", T.TimestampType()), T.StructField("offset", T.LongType()), *POST_SCHEMA.fields]
)


def current_posts(changes: DataFrame) -> DataFrame:
    """The keyed post table from a change log: the latest version per id."""
    return _latest_by_id(changes).select(*POST_COLUMNS)


def stream_upsert_posts(spark: SparkSession, messages: DataFrame, changelog: str, checkpoint: str) -> DataFrame:
    """Keep a keyed post table current from the message stream.

    Each micro-batch is reduced to the latest version per id and written to
    its own change-log folder (overwrite, so replays are idempotent). The
    keyed table is the latest version per id over the log, by log timestamp
    then offset, whatever the batch sizes and arrival order.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest = _latest_by_id(good_posts(with_decoded_post(spread_if_narrow(batch))))
        latest.write.mode("overwrite").parquet(_batch_path(changelog, batch_id))

    run_until_idle(messages.writeStream.foreachBatch(write_batch), checkpoint)
    return current_posts(read_batches(spark, changelog, CHANGE_SCHEMA))


# --- running aggregations ---------------------------------------------------


def run_counts(messages: DataFrame, count: Callable[[DataFrame], DataFrame], keys: list[str],
               folder: str, checkpoint: str) -> DataFrame:
    """Count each micro-batch on its own and return the sums over all batches.

    ``count`` turns messages into one row per group: the ``keys`` and numbers
    that add up. Each batch writes these to a folder of its own (overwrite, so
    a replayed batch replaces itself) and nothing written before is touched, so
    readers always find whole counts. Batches may use any batch operator, joins
    with long term lists included, and no state is kept.
    """
    spark = messages.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        count(batch).write.mode("overwrite").parquet(_batch_path(folder, batch_id))

    run_until_idle(messages.writeStream.foreachBatch(write_batch), checkpoint)
    schema = count(spark.createDataFrame([], messages.schema)).schema
    counts = read_batches(spark, folder, schema)
    return counts.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in schema.fieldNames() if c not in keys))


def run_updates(spark: SparkSession, aggregated: DataFrame, folder: str, checkpoint: str,
                keys: list[str]) -> DataFrame:
    """Run a streaming aggregation in update mode: each batch writes only the
    groups it changed, to its own folder (overwrite, so a replayed batch
    replaces itself). The current result is the latest row per key.

    With a watermark on the aggregation, state of groups older than the
    lateness bound is dropped, so state stays bounded on an endless stream.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(folder, batch_id))

    run_until_idle(aggregated.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)
    return latest_updates(_read_or_empty(
        spark, folder, T.StructType([*aggregated.schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    ), keys)


def latest_updates(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The latest written row per key of an update log with a batch column."""
    values = [c for c in updates.columns if c not in keys and c != BATCH_COLUMN]
    latest = F.max(F.struct(F.col(BATCH_COLUMN), *[F.col(c) for c in values])).alias("__latest")
    return updates.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in values])


def _with_lateness(posts: DataFrame, lateness: str | None) -> DataFrame:
    """Bound how late a post may arrive (by its date) and still be counted;
    None counts every post however late, keeping all group state."""
    return posts.withWatermark("date", lateness) if lateness else posts


def keyword_window_counts(messages: DataFrame, keyword: str, window: str = "1 hour",
                          lateness: str | None = None) -> DataFrame:
    """Per event-time window of the post's date: posts and keyword hits."""
    posts = _with_lateness(decode_stream(messages).where(F.col("date").isNotNull()), lateness)
    agg = posts.groupBy(F.window("date", window).alias("w")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(keyword_hit(keyword)).alias("keyword_posts")
    )
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "posts", "keyword_posts")


def stream_keyword_windows(messages: DataFrame, keyword: str, folder: str, checkpoint: str,
                           window: str = "1 hour") -> DataFrame:
    """Per window of the post's date: posts and keyword hits, however late they come."""
    return run_counts(messages, lambda batch: keyword_window_counts(batch, keyword, window),
                      ["window_start", "window_end"], folder, checkpoint)


def stream_sentiment_by_day(messages: DataFrame, scorer: Scorer, folder: str, checkpoint: str) -> DataFrame:
    """Per UTC day of the post's date: posts, scored posts and mean score."""

    def count(batch: DataFrame) -> DataFrame:
        posts = with_score(decode_stream(batch).select("date", "text"), scorer, scored="scored")
        return posts.groupBy(utc_day("date").alias("day")).agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if(F.col("scored")).alias("scored_posts"),
            F.sum(F.when(F.col("scored"), F.col("score"))).alias("score_sum"),
        )

    return run_counts(messages, count, ["day"], folder, checkpoint).select(
        "day", "posts", "scored_posts", ratio(F.col("score_sum"), F.col("scored_posts")).alias("mean_score"))


def stream_match_summary(messages: DataFrame, keyword: str, terms: Iterable[str] | TermTable,
                         folder: str, checkpoint: str) -> DataFrame:
    """Running totals: messages, good posts, keyword and topic hits among them."""
    terms = terms if isinstance(terms, TermTable) else list(terms)

    def count(batch: DataFrame) -> DataFrame:
        good = F.col("valid")
        decoded = with_decoded_post(batch).select("valid", "text", "hashtags")
        return with_topic_hit(decoded, terms).agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(good).alias("good_posts"),
            F.count_if(good & keyword_hit(keyword)).alias("keyword_posts"),
            F.count_if(good & F.col("__topic_hit")).alias("topic_posts"),
        )

    return run_counts(messages, count, [], folder, checkpoint).select(
        *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("messages", "good_posts", "keyword_posts", "topic_posts")),
        ratio(F.col("keyword_posts"), F.col("good_posts")).alias("keyword_share"),
        ratio(F.col("topic_posts"), F.col("good_posts")).alias("topic_share"),
    )


def stream_topic_counts(messages: DataFrame, topics: Mapping[str, Iterable[str]] | TermTable,
                        folder: str, checkpoint: str) -> DataFrame:
    """Per UTC day of the post's date and topic: posts and topic hits."""

    def count(batch: DataFrame) -> DataFrame:
        posts = decode_stream(batch).where(F.col("date").isNotNull())
        return topic_daily_counts(posts, topics).drop("share")

    return run_counts(messages, count, ["day", "topic"], folder, checkpoint)


__all__ = [
    "REPORT_SCHEMA",
    "current_posts",
    "decode_stream",
    "incremental_post_report",
    "keyword_window_counts",
    "read_batches",
    "read_message_stream",
    "latest_updates",
    "run_counts",
    "run_updates",
    "run_until_idle",
    "stream_decode_posts",
    "stream_dedupe_messages",
    "stream_glob",
    "stream_keyword_windows",
    "stream_match_summary",
    "stream_post_report",
    "stream_sentiment_by_day",
    "stream_topic_counts",
    "stream_upsert_posts",
]
