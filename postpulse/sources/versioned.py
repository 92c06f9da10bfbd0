"""Stored tables that change part by part and switch to a new version at once.

A table is a folder on storage that all executors share. Its rows lie in parts, such as
days or buckets of an id. A change writes only the parts it touches, into a folder of its
own, and then one small file that lists the folders of every part. That file appears as
a whole or not at all, so a reader always finds one whole version, a write that is cut
off leaves the table as it was, and it can be repeated.

One job at a time may write to a table; any number may read it meanwhile.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Names the part of a row in the written folders.
PART = "part"


def _folder(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    files, place = _folder(spark, path)
    return [f.getPath().getName() for f in files.listStatus(place)] if files.exists(place) else []


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself."""
    files, place = _folder(spark, path)
    files.delete(place, True)


def in_buckets(key: str, buckets: int) -> Column:
    """The bucket of a row by its key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string")


class VersionedTable:
    """Rows of ``schema`` in the parts that the expression ``part`` names."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, part: Column):
        self.spark, self.path, self.schema, self.part = spark, path.rstrip("/"), schema, part
        self._made: list[str] = []

    def state(self) -> dict:
        """The latest version: its number, the folders of each part and the notes of its writer."""
        versions = sorted((int(n) for n in folder_names(self.spark, f"{self.path}/versions")), reverse=True)
        for n in versions:
            if "_SUCCESS" in folder_names(self.spark, f"{self.path}/versions/{n}"):
                return json.loads(self.spark.read.text(f"{self.path}/versions/{n}").head()[0])
        return {"version": 0, "parts": {}, "notes": {}}

    def read(self, parts: Iterable[str] | None = None, state: dict | None = None) -> DataFrame:
        """The rows of the latest version, or only those of some parts."""
        known = (state or self.state())["parts"]
        chosen = known if parts is None else [p for p in parts if p in known]
        paths = [f"{folder}/{PART}={p}" for p in chosen for folder in known[p]]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def parts_of(self, rows: DataFrame) -> list[str]:
        """The parts that hold the keys of ``rows``."""
        return [r[0] for r in rows.select(self.part).distinct().collect()]

    def commit(self, rows: DataFrame, replaced: Iterable[str] = (), **notes) -> None:
        """Add ``rows``, which take the place of all rows in the ``replaced`` parts.

        Files grow with what is written, not with the number of tasks. ``notes`` are
        kept with the version; earlier ones stay unless they are given anew.
        """
        state = self.state()
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        rows = rows.select(*self.schema.fieldNames(), self.part.alias(PART))
        rows.hint("rebalance", PART).write.partitionBy(PART).parquet(folder)
        self._made.append(folder)
        written = [n.removeprefix(f"{PART}=") for n in folder_names(self.spark, folder) if n.startswith(f"{PART}=")]
        if not (written or replaced or notes):
            return
        parts = {p: f for p, f in state["parts"].items() if p not in set(replaced)}
        for p in written:
            parts[p] = [*parts.get(p, []), folder]
        self._switch({"parts": parts, "notes": state["notes"] | notes})

    def note(self, **notes) -> None:
        """Keep ``notes`` in a new version with the same rows."""
        state = self.state()
        self._switch({"parts": state["parts"], "notes": state["notes"] | notes})

    def _switch(self, state: dict) -> None:
        number = max([0, *(int(n) for n in folder_names(self.spark, f"{self.path}/versions"))]) + 1
        line = json.dumps(state | {"version": number})
        self.spark.range(1).select(F.lit(line)).coalesce(1).write.text(f"{self.path}/versions/{number}")

    def merge_files(self, most: int = 1, parts: Iterable[str] | None = None) -> list[str]:
        """Rewrite the parts that lie in more than ``most`` folders; returns them."""
        known = self.state()["parts"]
        split = [p for p in (known if parts is None else parts) if len(known.get(p, [])) > most]
        if split:
            self.commit(self.read(split), split)
        return split

    def unused_folders(self) -> list[str]:
        """Folders of earlier versions that the latest one doesn't need, to be deleted when no reader uses them."""
        used = {f.rsplit("/", 1)[-1] for folders in self.state()["parts"].values() for f in folders}
        return [f"{self.path}/data/{n}" for n in folder_names(self.spark, f"{self.path}/data") if n not in used]

    def drop_own_unused(self, keep: int = 2) -> None:
        """Delete what this object wrote and no longer needs, but for the last ``keep`` folders, which readers may still use."""
        unused = set(self.unused_folders())
        for folder in [f for f in self._made if f in unused][:-keep or None]:
            delete_folder(self.spark, folder)
            self._made.remove(folder)
