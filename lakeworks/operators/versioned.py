"""A keyed table that merges many small changes one after the other, each as a
version of its own, without a job for each.

Every state of a key is stored once, with the version that brought it and the one that
ended it (null if it still holds). So a run over many changes reads and writes the
table once, and it can still be read as it was after each of them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.operators.keyed import KeyedTable

FROM, TO = "valid_from", "valid_to"


@dataclass(frozen=True)
class VersionedTable:
    spark: SparkSession
    path: str
    schema: T.StructType
    key: str
    buckets: int = 16

    def _table(self) -> KeyedTable:
        spans = [T.StructField(FROM, T.LongType()), T.StructField(TO, T.LongType())]
        return KeyedTable(self.spark, self.path, T.StructType([*self.schema.fields, *spans]), (self.key,), self.buckets)

    def versions(self) -> list[int]:
        return self._table().merges()

    def rows(self, version: int | None = None) -> DataFrame:
        """The table as it was after a merge, by default the latest."""
        version = max(self.versions(), default=0) if version is None else version
        holds = (F.col(FROM) <= version) & (F.col(TO).isNull() | (F.col(TO) > version))
        return self._table().rows(version).where(holds).drop(FROM, TO)

    def merge(self, first: int, count: int, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Add the versions from ``first`` on, ``count`` in all. ``valid_from`` tells for each row of
        ``changes`` with which version it comes. The same versions can be merged again after a failure."""
        self._table().merge(first, changes, combine, count)


def every_state(stored: DataFrame, changes: DataFrame, key: str, state: Mapping[str, Column]) -> DataFrame:
    """``stored`` after upserts whose result is an aggregate of all rows of a key so far.
    ``state`` has these aggregates by column; each must also hold over its own results,
    as a maximum does. A merge that leaves a key as it was adds no state."""
    merged = changes.groupBy(key, FROM).agg(*[value.alias(name) for name, value in state.items()])
    own = Window.partitionBy(key).orderBy(FROM)
    after = F.struct(*[value.over(own).alias(name) for name, value in state.items()])
    states = (
        stored.where(F.col(TO).isNull()).drop(TO).unionByName(merged).select(key, FROM, after.alias("_after"))
        .withColumn("_same", F.col("_after").eqNullSafe(F.lag("_after").over(own))).where("not _same")
        .select(key, "_after.*", FROM, F.lead(FROM).over(own).alias(TO))
    )
    return stored.where(F.col(TO).isNotNull()).unionByName(states)


def first_rows(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``stored`` after insert-only merges: each inserts its rows, repeats included,
    whose key no earlier version has."""
    arrivals = stored.select(F.col(key).alias("_key"), FROM).unionByName(changes.select(F.col(key).alias("_key"), FROM))
    first = arrivals.groupBy("_key").agg(F.min(FROM).alias("_first"))
    inserted = changes.join(first.hint("merge"), F.col(key).eqNullSafe(F.col("_key")) & (F.col(FROM) == F.col("_first")), "left_semi")
    return stored.unionByName(inserted.withColumn(TO, F.lit(None).cast("long")))
