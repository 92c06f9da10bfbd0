"""Stored tables fed by the message stream: an archive by day and the latest posts.

Each micro-batch can be repeated: what it has already stored is recognised by the
messages' places in the log or by the batch's number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import utc_day
from ..operators.post_store import STORED_POST, latest_posts, merge_latest, post_table, seen_posts
from ..sources.messages import MESSAGE_SCHEMA, with_decoded_post
from ..sources.versioned import VersionedTable, delete_folder, folder_names
from .jobs import read_batches, run_until_idle

ARCHIVED_MESSAGE = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("day", T.DateType())])
MESSAGE_KEY = ["topic", "partition", "offset"]
#: Batches whose changes a reader goes through besides the snapshot.
FOLD_EVERY = 20


def archive_table(spark: SparkSession, path: str) -> VersionedTable:
    """The raw messages by UTC day of their timestamp."""
    return VersionedTable(spark, path, ARCHIVED_MESSAGE, F.col("day").cast("string"))


def archive_messages(table: VersionedTable, messages: DataFrame) -> None:
    """Add the messages that the archive doesn't have yet, exactly as read.

    A message is known by its topic, partition and offset. Copies share a timestamp, so
    only the keys of the days at hand are looked through.
    """
    rows = messages.select(*MESSAGE_SCHEMA.fieldNames(), utc_day("timestamp").alias("day")).dropDuplicates(MESSAGE_KEY)
    known = table.read(table.parts_of(rows)).select(*MESSAGE_KEY)
    table.commit(rows.join(known, MESSAGE_KEY, "left_anti"))


def stream_archive(messages: DataFrame, table: VersionedTable, checkpoint: str) -> DataFrame:
    """Archive a message stream and merge the files of all days but the last.

    A later run with the same table and checkpoint goes on where this one ended.
    """
    run_until_idle(messages.writeStream.foreachBatch(lambda batch, _: archive_messages(table, batch)), checkpoint)
    table.merge_files(parts=sorted(table.state()["parts"])[:-1])
    table.drop_own_unused()
    return table.read()


class StreamedPosts:
    """The latest post of each id, kept as a snapshot and the changes since.

    A micro-batch only writes its own changes. Every ``fold_every`` batches these are
    folded into the snapshot, whose new version says up to which batch, so a reader finds
    each id once at any time and never goes through more than these batches.
    """

    def __init__(self, spark: SparkSession, folder: str, fold_every: int = FOLD_EVERY):
        self.spark, self.folder, self.fold_every = spark, folder, fold_every
        self.snapshot = post_table(spark, f"{folder}/snapshot")
        self._made: list[str] = []

    def _changes(self, folded: int) -> str:
        """Changes after batch ``folded``. Each fold begins a new folder, so none grows for ever."""
        return f"{self.folder}/changes/after={folded}"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        folded = self.snapshot.state()["notes"].get("folded", -1)
        if batch_id > folded:  # a batch repeated after its fold has nothing to add
            path = f"{self._changes(folded)}/batch_id={batch_id}"
            latest_posts(seen_posts(with_decoded_post(batch))).write.mode("overwrite").parquet(path)
            self._made.append(path)
            if batch_id - folded >= self.fold_every:
                self.fold(batch_id)

    def fold(self, last: int | None = None) -> None:
        """Fold the changes into the snapshot. One that was cut off can be repeated."""
        folded = self.snapshot.state()["notes"].get("folded", -1)
        if last is None:
            batches = [n for n in folder_names(self.spark, self._changes(folded)) if n.startswith("batch_id=")]
            last = max([folded, *(int(n.removeprefix("batch_id=")) for n in batches)])
        if last > folded:
            merge_latest(self.snapshot, read_batches(self.spark, self._changes(folded), STORED_POST), folded=last)
            self.snapshot.drop_own_unused()
            for path in [p for p in self._made if f"after={folded}/" not in p]:  # readers may still be at the last fold's changes
                delete_folder(self.spark, path)
                self._made.remove(path)

    def read(self) -> DataFrame:
        """The seven post columns and place in the log of each id's latest post."""
        state = self.snapshot.state()
        changes = read_batches(self.spark, self._changes(state["notes"].get("folded", -1)), STORED_POST)
        return latest_posts(self.snapshot.read(state=state).unionByName(changes))


def stream_post_table(messages: DataFrame, posts: StreamedPosts, checkpoint: str) -> DataFrame:
    """Keep ``posts`` current from a message stream and fold what is left at its end."""
    run_until_idle(messages.writeStream.foreachBatch(posts.write_batch), checkpoint)
    posts.fold()
    return posts.read()
