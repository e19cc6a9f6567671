"""Neighbours in time: the next change of a key, and the change in force at a
given time.

Both work on blocks of time. Rows are shuffled by key and block, so a key with a
large share of the rows spreads over as many tasks as it has blocks; what passes
from one block to the next comes from a summary of one row per key and block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Length of a block in seconds (30 days).
BLOCK = 30 * 86400


def _block(at: str) -> Column:
    return F.floor(F.unix_micros(at) / (BLOCK * 1_000_000))


def with_next(changes: DataFrame, key: str, at: str, name: str) -> DataFrame:
    """Add the time of the key's next change, null for its last one. ``at`` is
    a timestamp column without repeats in a key; a missing time comes first."""
    rows = changes.withColumn("_block", _block(at))
    later = (
        rows.groupBy(key, "_block").agg(F.min(at).alias("_first"))
        .select(key, "_block", F.lead("_first").over(Window.partitionBy(key).orderBy("_block")).alias("_later"))
    )
    inside = F.lead(at).over(Window.partitionBy(key, "_block").orderBy(at))
    later = later.withColumnsRenamed({key: "_key", "_block": "_of"})
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col("_block").eqNullSafe(F.col("_of"))
    return (
        rows.withColumn("_inside", inside).join(later, same)
        .withColumn(name, F.coalesce("_inside", "_later")).drop("_block", "_inside", "_later", "_key", "_of")
    )


def as_of(rows: DataFrame, changes: DataFrame, key: str, rows_at: str, changes_at: str, name: str) -> DataFrame:
    """Add to each row, as struct ``name``, its key's latest change at or before
    the row's time; null if there is none or if the row's key or time is null.
    Repeated rows are kept."""
    known = F.col(key).isNotNull() & F.col(rows_at).isNotNull()
    change = F.struct(*changes.columns)
    both = (
        changes.select(key, F.col(changes_at).alias("_at"), F.lit(0).alias("_kind"), change.alias(name))
        .unionByName(
            rows.where(known).select(key, F.col(rows_at).alias("_at"), F.lit(1).alias("_kind"), F.struct(*rows.columns).alias("_row")),
            allowMissingColumns=True,
        )
        .withColumn("_block", _block("_at"))
    )
    before = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        both.groupBy(key, "_block").agg(F.max_by(name, F.when(F.col("_kind") == 0, F.col("_at"))).alias("_last"))
        .select(key, "_block", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    )
    so_far = Window.partitionBy(key, "_block").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    found = (
        both.withColumn("_inside", F.last(name, ignorenulls=True).over(so_far)).where("_kind = 1")
        .join(carried, [key, "_block"])
        .select("_row.*", F.coalesce("_inside", "_carried").alias(name))
    )
    return found.unionByName(rows.where(~known), allowMissingColumns=True)
