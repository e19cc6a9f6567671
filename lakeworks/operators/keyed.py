"""A stored table that takes changes batch by batch and rewrites only the part of
it that they concern.

Rows lie in buckets by the hash of their key. A merge reads the buckets that its
changes fall into, combines them and writes these buckets under its own number; the
files of all others stay as they are. A small contents file names the merge that
wrote each bucket last. It appears once all files are complete, so readers see a
merge as a whole or not at all.

A merge always starts from the table as it was before its number. Used with the
batch id of a stream, a batch that is run again after a failure gives the same table,
also for changes that add up.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"


@dataclass(frozen=True)
class KeyedTable:
    """``buckets`` is fixed for the table's life; choose it so that a bucket stays
    below some hundred megabytes. A null key is a key like any other."""

    spark: SparkSession
    path: str
    schema: T.StructType
    keys: tuple[str, ...]
    buckets: int = 16

    def _place(self, *parts: str):
        place = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, *parts))
        return place, place.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _names(self, *pattern: str) -> list[str]:
        place, files = self._place(*pattern)
        return sorted(f.getPath().getName() for f in files.globStatus(place) or [])

    def merges(self) -> list[int]:
        """The numbers of all merges."""
        return sorted(int(name.removesuffix(".json")) for name in self._names("_contents", "*.json"))

    def contents(self, before: int | None = None) -> dict[int, int]:
        """For each bucket the merge that wrote it last, of all merges or of those
        with a lower number than ``before``."""
        done = [n for n in self.merges() if before is None or n < before]
        if not done:
            return {}
        place, files = self._place("_contents", f"{max(done):09d}.json")
        stream = files.open(place)
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return {int(bucket): merge for bucket, merge in json.loads(text).items()}

    def _publish(self, number: int, contents: dict[int, int]) -> None:
        begun, files = self._place("_contents", f"_{number:09d}")
        stream = files.create(begun, True)
        try:
            stream.write(bytearray(json.dumps(contents).encode()))
        finally:
            stream.close()
        place, _ = self._place("_contents", f"{number:09d}.json")
        if not files.rename(begun, place) and not files.exists(place):
            raise OSError(f"merge {number} of {self.path} could not be published")

    def _read(self, contents: dict[int, int]) -> DataFrame:
        if not contents:
            return self.spark.createDataFrame([], self.schema)
        folders = [os.path.join(self.path, f"merge={merge}", f"{BUCKET}={bucket}") for bucket, merge in sorted(contents.items())]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def rows(self, merge: int | None = None) -> DataFrame:
        """The whole table as it is now, or as it was after a merge."""
        return self._read(self.contents(None if merge is None else merge + 1))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def merge(self, number: int, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], count: int = 1) -> None:
        """Replace the buckets that hold keys of ``changes`` by ``combine(stored
        rows of these buckets, changes)``, which must keep each row's key. If it does
        several merges at once, ``count`` numbers are taken from ``number`` on."""
        changes = changes.persist()
        try:
            before = self.contents(number)
            touched = {r[0] for r in changes.select(self._bucket()).distinct().collect()}  # at most one row a bucket
            stored = self._read({b: m for b, m in before.items() if b in touched})
            inside = F.when(self._bucket().isin(touched), self._bucket()).otherwise(F.raise_error(F.lit("a merge must keep the keys of its rows")).cast("int"))
            self._write(number, combine(stored, changes), {b: m for b, m in before.items() if b not in touched}, inside, count)
        finally:
            changes.unpersist()

    def _write(self, number: int, rows: DataFrame, kept: dict[int, int], bucket: Column, count: int = 1) -> None:
        placed = rows.select(*self.schema.fieldNames(), bucket.alias(BUCKET))
        # buckets are written by one task each, or by several where they are large
        placed.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(os.path.join(self.path, f"merge={number}"))
        written = {int(name.partition("=")[2]) for name in self._names(f"merge={number}", f"{BUCKET}=*")}
        for merge in range(number, number + count):
            self._publish(merge, kept | dict.fromkeys(sorted(written), number))

    def load(self, rows: DataFrame) -> None:
        """Fill a new table, as merge 0."""
        self._write(0, rows, {}, self._bucket())

    def change(self, number: int, hit: Column, change: Callable[[DataFrame], DataFrame]) -> None:
        """Update or delete rows: only buckets with a row that meets ``hit`` are
        replaced, by ``change(their rows)``. The fewer buckets the hits share, the
        less is written, so choose keys that keep them together."""
        self.merge(number, self.rows().where(hit).select(*self.keys), lambda stored, _: change(stored))
