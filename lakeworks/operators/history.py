"""A keyed table with its history: reading earlier versions, restoring and
expiring them, and clones that follow their source.

A history is two Parquet tables. ``rows`` holds each state of a key once, with the
version that brought it (``valid_from``) and the one that ended it (``valid_to``,
null if it still holds). ``versions`` holds one row per version. Operations write
both anew under another path and leave the old ones as they are. A
``GrowingHistory`` takes one more merge in place and rewrites only the buckets of the
keys that change.

Clones come in two kinds. A deep clone is a copy that ``resync`` brings up to date. A
``ShallowClone`` reads one version of its source and stores only its own changes.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.operators.keyed import KeyedTable
from lakeworks.operators.merge import delete_where, update_where
from lakeworks.session import path_exists
from lakeworks.sources.published import publish, published

FROM, TO = "valid_from", "valid_to"
DELETED = "_deleted"
RETENTION = dt.timedelta(days=7)
PIN = T.StructType([T.StructField("version", T.LongType()), T.StructField("owner", T.StringType())])
VERSIONS = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("committed", T.TimestampType()),
    T.StructField("operation", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("readable", T.BooleanType()),
    *[T.StructField(c, T.LongType()) for c in ("num_inserted", "num_updated", "num_deleted", "num_rows")],
])


class VersionNotReadable(Exception):
    """The version doesn't exist or has expired."""


class RetentionTooShort(Exception):
    """The expiry would remove versions younger than the retention."""


def _valid_at(version: int) -> Column:
    return (F.col(FROM) <= version) & (F.col(TO).isNull() | (F.col(TO) > version))


@dataclass(frozen=True)
class History:
    spark: SparkSession
    path: str

    @property
    def rows(self) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.path, "rows"))

    @property
    def versions(self) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.path, "versions"))

    def pin(self, version: int, owner: str) -> None:
        """Keep a version readable, whatever expires. ``owner`` tells who needs it."""
        self.spark.createDataFrame([(version, owner)], PIN).write.mode("append").parquet(os.path.join(self.path, "pins"))

    def pins(self) -> DataFrame:
        path = os.path.join(self.path, "pins")
        return self.spark.read.schema(PIN).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], PIN)

    def latest(self) -> int:
        return self.versions.agg(F.max("version")).first()[0]

    def version_at(self, time: dt.datetime) -> int | None:
        """The latest version committed at or before ``time``."""
        return self.versions.where(F.col("committed") <= F.lit(time)).agg(F.max("version")).first()[0]

    def snapshot(self, version: int | None = None) -> DataFrame:
        """The table as it was at a version, by default the latest."""
        version = self.latest() if version is None else version
        if self.versions.where((F.col("version") == version) & F.col("readable")).isEmpty():
            raise VersionNotReadable(f"version {version} of {self.path}")
        return self.rows.where(_valid_at(version)).drop(FROM, TO)

    def _store(self, rows: DataFrame, versions: DataFrame, path: str) -> History:
        rows.write.parquet(os.path.join(path, "rows"))
        versions.write.parquet(os.path.join(path, "versions"))
        self.pins().write.parquet(os.path.join(path, "pins"))
        return History(self.spark, path)

    def restore(self, version: int, path: str, committed: dt.datetime) -> History:
        """The history with one more version, whose rows are those of ``version``."""
        new, old = self.latest() + 1, self.snapshot(version)
        ended = self.rows.withColumn(TO, F.coalesce(TO, F.lit(new).cast("bigint")))
        restored = old.withColumn(FROM, F.lit(new).cast("bigint")).withColumn(TO, F.lit(None).cast("bigint"))
        entry = old.agg(F.count("*").alias("num_rows")).select(
            F.lit(new).cast("bigint").alias("version"), F.lit(committed).alias("committed"), F.lit("RESTORE").alias("operation"),
            F.lit(True).alias("readable"), "num_rows",
        )
        return self._store(ended.unionByName(restored), self.versions.unionByName(entry, allowMissingColumns=True), path)

    def erase(self, keys: DataFrame, key: str, path: str) -> History:
        """The history as if the rows of ``keys`` had never been in any version. Row
        counts follow; the numbers of inserts, updates and deletes stay, as they name
        nobody. The old files still hold the rows until their owner removes them."""
        gone = _with_keys(self.rows, keys, key, "left_semi")
        change = gone.select(F.inline(F.array(
            F.struct(F.col(FROM).alias("version"), F.lit(1).alias("rows")), F.struct(F.col(TO).alias("version"), F.lit(-1).alias("rows")))))
        fewer = change.where("version is not null").groupBy("version").agg(F.sum("rows").alias("_fewer"))
        left = F.col("num_rows") - F.sum(F.coalesce("_fewer", F.lit(0))).over(Window.orderBy("version"))
        versions = self.versions.join(fewer, "version", "left").withColumn("num_rows", left).drop("_fewer")
        return self._store(_with_keys(self.rows, keys, key, "left_anti"), versions, path)

    def expirable(self, keep_from: int, pinned: Sequence[int] = ()) -> DataFrame:
        """The versions that ``expire`` would end; nothing is changed."""
        pinned = self._pinned(pinned)
        return self.versions.where((F.col("version") < keep_from) & F.col("readable") & ~F.col("version").isin(list(pinned)))

    def _pinned(self, more: Sequence[int]) -> list[int]:
        return sorted({*more, *(r[0] for r in self.pins().select("version").distinct().collect())})

    def expire(self, keep_from: int, path: str, now: dt.datetime, pinned: Sequence[int] = (), force: bool = False) -> History:
        """The history without versions before ``keep_from`` and without the rows
        that only they held. Pinned versions and those of shallow clones stay. Versions younger than a week
        are refused unless ``force`` is set."""
        pinned = self._pinned(pinned)
        going = self.expirable(keep_from, pinned)
        if not force and not going.where(F.col("committed") > F.lit(now - RETENTION)).isEmpty():
            raise RetentionTooShort(f"versions before {keep_from} are younger than {RETENTION}")
        needed = F.col(TO).isNull() | (F.col(TO) > keep_from)
        for version in pinned:
            needed = needed | _valid_at(version)
        readable = F.col("readable") & ((F.col("version") >= keep_from) | F.col("version").isin(list(pinned)))
        return self._store(self.rows.where(needed), self.versions.withColumn("readable", readable), path)


@dataclass(frozen=True)
class GrowingHistory(History):
    """A history that is stored in buckets of ``key`` and takes merges one by one.
    ``schema`` is that of the keyed table."""

    schema: T.StructType
    key: str
    buckets: int = 16

    def _table(self) -> KeyedTable:
        spans = [T.StructField(FROM, T.LongType()), T.StructField(TO, T.LongType())]
        return KeyedTable(self.spark, os.path.join(self.path, "rows"), T.StructType([*self.schema.fields, *spans]), (self.key,), self.buckets)

    @property
    def rows(self) -> DataFrame:
        return self._table().rows()

    @property
    def versions(self) -> DataFrame:
        return published(self.spark, os.path.join(self.path, "versions"))

    def create(self, committed: dt.datetime) -> None:
        """Version 0, the empty table."""
        first = self.spark.createDataFrame([(0, committed, "CREATE", None, True, 0, 0, 0, 0)], VERSIONS)
        publish(first, os.path.join(self.path, "versions"))

    def merge(self, version: int, changes: DataFrame, source: str, committed: dt.datetime) -> None:
        """Add one version. ``changes`` has at most one row per key, marked
        ``_deleted`` if it removes the key. The states of changed keys end, new ones
        begin, and all other rows stay as they are. The same version can be merged
        again after a failure."""
        counts = {}

        def combine(stored: DataFrame, changes: DataFrame) -> DataFrame:
            open_keys = stored.where(F.col(TO).isNull()).select(F.col(self.key).alias("_key"), F.lit(True).alias("_there"))
            marked = changes.join(open_keys, F.col(self.key).eqNullSafe(F.col("_key")), "left")
            there, gone = F.col("_there").isNotNull(), F.col(DELETED)
            counts.update(marked.agg(F.count_if(~there & ~gone).alias("num_inserted"), F.count_if(there & ~gone).alias("num_updated"),
                                     F.count_if(there & gone).alias("num_deleted")).first().asDict())
            changed = changes.select(F.col(self.key).alias("_key"), F.lit(True).alias("_ends"))
            ended = F.when(F.col("_ends") & F.col(TO).isNull(), F.lit(version)).otherwise(F.col(TO)).cast("long")
            kept = stored.join(changed, F.col(self.key).eqNullSafe(F.col("_key")), "left").withColumn(TO, ended).drop("_key", "_ends")
            begun = changes.where(~gone).select(*self.schema.fieldNames(), F.lit(version).cast("long").alias(FROM), F.lit(None).cast("long").alias(TO))
            return kept.unionByName(begun)

        self._table().merge(version, changes, combine)
        before = self.versions.where(F.col("version") < version)
        rows = before.where(F.col("version") == version - 1).first()["num_rows"] + counts["num_inserted"] - counts["num_deleted"]
        entry = (version, committed, "MERGE", source, True, counts["num_inserted"], counts["num_updated"], counts["num_deleted"], rows)
        publish(before.unionByName(self.spark.createDataFrame([entry], VERSIONS)), os.path.join(self.path, "versions"))


@dataclass(frozen=True)
class ShallowClone:
    """A table that starts as one version of ``source`` without copying its rows.

    Updates and deletes store only the rows that they change, under ``path``; the
    source never sees them. The version stays readable when the source expires
    others; a history written by ``expire`` or ``restore`` can take the source's
    place."""

    source: History
    version: int
    key: str
    path: str

    @classmethod
    def create(cls, source: History, version: int, key: str, path: str) -> ShallowClone:
        source.snapshot(version)  # raises if it can't be read
        source.pin(version, path)
        return cls(source, version, key, path)

    def _own(self) -> KeyedTable:
        schema = T.StructType([*self.source.snapshot(self.version).schema.fields, T.StructField(DELETED, T.BooleanType())])
        return KeyedTable(self.source.spark, self.path, schema, (self.key,), 4)

    def rows(self) -> DataFrame:
        own = self._own().rows()
        return _with_keys(self.source.snapshot(self.version), own, self.key, "left_anti").unionByName(delete_where(own, F.col(DELETED)).drop(DELETED))

    def _lay(self, changed: DataFrame) -> None:
        own = self._own()
        number = max(own.contents().values(), default=-1) + 1
        own.merge(number, changed, lambda stored, new: _with_keys(stored, new, self.key, "left_anti").unionByName(new))

    def update(self, condition: Column, assignments: Mapping[str, Column]) -> None:
        """Set columns where the condition holds; rows that it leaves as they were aren't stored."""
        old = self.rows()
        same = F.struct(*[F.col(c).eqNullSafe(e) for c, e in assignments.items()])
        changes = condition & (same != F.struct(*[F.lit(True)] * len(assignments)))
        self._lay(update_where(old.where(changes), F.lit(True), assignments).withColumn(DELETED, F.lit(False)))

    def delete(self, condition: Column) -> None:
        self._lay(self.rows().where(condition).withColumn(DELETED, F.lit(True)))

    def differences(self) -> DataFrame:
        """(old, new) for every row that differs from the source's version; ``new`` is null if it was deleted."""
        own, then = self._own().rows(), self.source.snapshot(self.version)
        new = F.when(~F.col(DELETED), F.struct(*then.columns)).alias("new")
        pairs = own.select(F.col(self.key).alias("_key"), new).join(
            then.select(F.col(self.key).alias("_then"), F.struct(*then.columns).alias("old")), F.col("_key").eqNullSafe(F.col("_then")))
        return pairs.select("old", "new").where(~F.col("old").eqNullSafe(F.col("new")))


def from_changes(changes: DataFrame, batches: DataFrame, batch: str, key: str, path: str, start: dt.datetime, step: dt.timedelta) -> History:
    """The history of merging batches in ascending order of column ``batch``.

    ``changes`` has at most one row per batch and key, marked ``_deleted`` if it
    removes the key; ``batches`` lists all batches, also those without changes.
    Version 0 is empty and version v, committed ``step`` after the one before,
    follows the v-th batch. A null key is a key like any other. All merges are
    computed in one job, from each key's own changes."""
    numbered = batches.select(batch).distinct().withColumn("version", F.row_number().over(Window.orderBy(batch)).cast("bigint"))
    own = Window.partitionBy(key).orderBy("version")
    there = ~F.coalesce(F.lag(DELETED).over(own), F.lit(True))
    states = (
        changes.join(numbered, batch).withColumn("_there", there)
        .withColumn(TO, F.lead("version").over(own)).withColumnRenamed("version", FROM)
    )
    spark = changes.sparkSession
    states.write.parquet(os.path.join(path, "states"))
    states = spark.read.parquet(os.path.join(path, "states"))
    states.where(~F.col(DELETED)).drop(DELETED, "_there", batch).write.parquet(os.path.join(path, "rows"))
    gone = F.col(DELETED)
    counts = states.groupBy(F.col(FROM).alias("version")).agg(
        F.count_if(~gone & ~F.col("_there")).alias("num_inserted"),
        F.count_if(~gone & F.col("_there")).alias("num_updated"),
        F.count_if(gone & F.col("_there")).alias("num_deleted"),
    )
    first = spark.range(1).select(F.lit(None).cast("string").alias(batch), F.col("id").alias("version"))
    (
        numbered.unionByName(first).join(counts, "version", "left").na.fill(0, ["num_inserted", "num_updated", "num_deleted"])
        .select(
            "version",
            F.timestamp_seconds(F.lit(start.replace(tzinfo=dt.timezone.utc).timestamp()) + F.col("version") * step.total_seconds()).alias("committed"),
            F.when(F.col("version") == 0, "CREATE").otherwise("MERGE").alias("operation"),
            F.col(batch).alias("source"), F.lit(True).alias("readable"), "num_inserted", "num_updated", "num_deleted",
            F.sum(F.col("num_inserted") - F.col("num_deleted")).over(Window.orderBy("version")).alias("num_rows"),
        ).write.parquet(os.path.join(path, "versions"))
    )
    return History(spark, path)


def _with_keys(rows: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    """Semi or anti join on a key that may be null."""
    other = keys.select(F.col(key).alias("_key")).distinct()
    return rows.join(other, F.col(key).eqNullSafe(F.col("_key")), how)


def resync(clone: DataFrame, edited: DataFrame, source: History, cloned_at: int, key: str) -> DataFrame:
    """A deep clone brought up to the source's latest version. Only keys that
    changed in the source since ``cloned_at``, or that were ``edited`` in the
    clone, are read from the source; the other rows are the clone's own."""
    changed = source.rows.where((F.col(FROM) > cloned_at) | (F.col(TO) > cloned_at)).select(key).unionByName(edited.select(key))
    return _with_keys(clone, changed, key, "left_anti").unionByName(_with_keys(source.snapshot(), changed, key, "left_semi"))
