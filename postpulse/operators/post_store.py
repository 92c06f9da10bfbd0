"""Stored post tables that are kept current by id.

``merge_latest`` brings a table of the latest post of each id up to date: messages that
are no newer than the stored post change nothing, so the same input can be merged again.
Each merge keeps what it changed, and ``update_report`` recomputes the report for these
ids alone. ``merge_history`` keeps every version of each post, however late its messages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import post_digest
from ..sources.posts import POST_COLUMNS, POST_SCHEMA
from ..sources.versioned import VersionedTable, in_buckets

#: Where a post was seen in the message log; all null for posts that come from a table.
PLACE = ("seen_at", "offset", "partition", "topic")
PLACE_FIELDS = [T.StructField("seen_at", T.TimestampType()), T.StructField("offset", T.LongType()),
                T.StructField("partition", T.IntegerType()), T.StructField("topic", T.StringType())]
STORED_POST = T.StructType([*POST_SCHEMA.fields, *PLACE_FIELDS])
#: Stands for the first merge among the changes.
WHOLE_TABLE = "all"
#: Buckets of a table; choose them so that one holds some hundred MB.
BUCKETS = 16


def post_table(spark: SparkSession, path: str, buckets: int = BUCKETS) -> VersionedTable:
    return VersionedTable(spark, path, STORED_POST, in_buckets("id", buckets))


def seen_posts(decoded: DataFrame) -> DataFrame:
    """Good messages as posts with their place in the log."""
    return decoded.where(F.col("valid")).select(*POST_COLUMNS, F.col("timestamp").alias("seen_at"), "offset", "partition", "topic")


def unseen_posts(posts: DataFrame) -> DataFrame:
    """Posts from a table; any message is newer."""
    return posts.select(*POST_COLUMNS, *(F.lit(None).cast(f.dataType).alias(f.name) for f in PLACE_FIELDS))


def _rank() -> Column:
    """Later places win; among posts without one, more retweets."""
    return F.struct(*PLACE, "retweets")


def latest_posts(rows: DataFrame) -> DataFrame:
    """The latest row of each id."""
    others = [c for c in STORED_POST.fieldNames() if c not in (*PLACE, "retweets")]
    best = rows.groupBy("id").agg(F.max(F.struct(*PLACE, "retweets", *others)).alias("best"))
    return best.select(*(F.col("best")[c].alias(c) for c in STORED_POST.fieldNames()))


def merge_latest(table: VersionedTable, rows: DataFrame, **notes) -> bool:
    """Merge ``rows`` into a :func:`post_table`; false if that changes nothing.

    Only the ids and places of the table are read to find what is newer, and only
    buckets with a newer post are written.
    """
    state = table.state()
    if not state["parts"]:
        table.commit(latest_posts(rows), changes=[WHOLE_TABLE], **notes)
        return bool(table.state()["parts"])
    known = table.read(state=state).select("id", _rank().alias("known"))
    newer = latest_posts(rows).join(known, "id", "left").where(F.col("known").isNull() | (_rank() > F.col("known"))).drop("known")
    changes = VersionedTable(table.spark, f"{table.path}/changes/{state['version'] + 1}", STORED_POST, table.part)
    changes.commit(newer, changes.state()["parts"])  # what a merge that was cut off has left gives way
    touched = list(changes.state()["parts"])
    if touched:
        newer = changes.read()
        table.commit(table.read(touched, state).join(newer, "id", "left_anti").unionByName(newer), touched,
                     changes=state["notes"].get("changes", []) + [changes.path], **notes)
    elif notes:
        table.note(**notes)
    return bool(touched)


def update_report(report: VersionedTable, posts: VersionedTable, make: Callable[[DataFrame], DataFrame]) -> int:
    """Bring a report table up to date with a post table; returns how many merges it caught up with.

    ``make`` turns posts into report rows. It gets only posts that changed since the
    report was last updated, also if an update in between was cut off.
    """
    state = posts.state()
    changes = state["notes"].get("changes", [])
    done = report.state()["notes"].get("merges", 0)
    if changes[done:done + 1] == [WHOLE_TABLE]:
        report.commit(make(posts.read(state=state).select(*POST_COLUMNS)), report.state()["parts"], merges=len(changes))
    elif len(changes) > done:
        ids = _changed_ids(posts, changes[done:])
        touched = posts.parts_of(ids)
        changed = posts.read(touched, state).join(ids, "id", "left_semi")
        kept = report.read(touched).join(ids, "id", "left_anti")
        report.commit(kept.unionByName(make(changed.select(*POST_COLUMNS))), touched, merges=len(changes))
    return len(changes) - done


def _changed_ids(posts: VersionedTable, changes: Iterable[str]) -> DataFrame:
    parts = [VersionedTable(posts.spark, path, STORED_POST, posts.part).read().select("id") for path in changes]
    ids = parts[0]
    for more in parts[1:]:
        ids = ids.unionByName(more)
    return ids.distinct()


# --- history ---------------------------------------------------------------------------

STORED_VERSION = T.StructType([*STORED_POST.fields, T.StructField("version", T.IntegerType()), T.StructField("valid_to", T.TimestampType())])


def history_table(spark: SparkSession, path: str, buckets: int = BUCKETS) -> VersionedTable:
    return VersionedTable(spark, path, STORED_VERSION, in_buckets("id", buckets))


def with_versions(seen: DataFrame) -> DataFrame:
    """Number the versions of each post: ``version`` and ``valid_to`` are set on the
    message that starts one and null on those that repeat the post before them.

    An id may have very many messages. They are compared day by day, and only one row
    for each id and day meets the others of its id.
    """
    place = F.struct(*PLACE)
    rows = seen.select("id", place.alias("place"), F.to_date("seen_at").alias("day"), post_digest().alias("post"))
    in_day = Window.partitionBy("id", "day").orderBy("place")
    by_day = Window.partitionBy("id").orderBy("day")
    days = rows.groupBy("id", "day").agg(F.max(F.struct("place", "post"))["post"].alias("last"))
    days = days.select("id", "day", F.lag("last").over(by_day).alias("before"))
    starts = (
        rows.join(days, ["id", "day"])
        .withColumn("previous", F.coalesce(F.lag("post").over(in_day), F.col("before")))
        .where(~F.col("post").eqNullSafe(F.col("previous")))
        .select("id", "day", "place", F.row_number().over(in_day).alias("number"), F.lead("place").over(in_day)["seen_at"].alias("next"))
    )
    later = by_day.rowsBetween(1, 1)
    counts = starts.groupBy("id", "day").agg(F.count("*").alias("n"), F.min("place")["seen_at"].alias("first")).select(
        "id", "day", (F.sum("n").over(by_day) - F.col("n")).alias("earlier"), F.first("first").over(later).alias("next_day"))
    versions = starts.join(counts, ["id", "day"]).select(
        "id", "place", (F.col("earlier") + F.col("number")).cast("int").alias("version"), F.coalesce("next", "next_day").alias("valid_to"))
    return seen.drop("version", "valid_to").withColumn("place", place).join(versions, ["id", "place"], "left").select(*STORED_VERSION.fieldNames())


def merge_history(table: VersionedTable, seen: DataFrame) -> bool:
    """Merge messages (:func:`seen_posts`) into a :func:`history_table`; false if all are known.

    A late message can split a version, so every message stays in the table. Buckets
    without a new message aren't touched.
    """
    state = table.state()
    message = ["topic", "partition", "offset"]
    known = table.read(state=state).select(*message)
    staged = VersionedTable(table.spark, f"{table.path}/staged/{state['version'] + 1}", STORED_POST, table.part)
    staged.commit(seen.dropDuplicates(message).join(known, message, "left_anti"), staged.state()["parts"])
    touched = list(staged.state()["parts"])
    if touched:
        stored = table.read(touched, state).select(*STORED_POST.fieldNames())
        table.commit(with_versions(stored.unionByName(staged.read())), touched)
    return bool(touched)


def history(table: VersionedTable) -> DataFrame:
    """One row per id and version, with the time from which and until which it was current."""
    rows = table.read().where(F.col("version").isNotNull())
    return rows.select("id", "version", *POST_COLUMNS[1:], F.col("seen_at").alias("valid_from"), "valid_to")
