"""File layout jobs: compaction and multi-column clustering (Z-order).

Both publish the rewritten rows as the table's next version, so readers switch
from the old files to the new ones at once and never see a half-written layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.sources.published import publish

TARGET_FILE_BYTES = 128 * 1024 * 1024


def planned_files(rows: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Number of output files for ~``target_bytes`` each, from the sizes of
    the files that hold ``rows`` (file metadata only)."""
    sizes = rows.select("_metadata.file_path", "_metadata.file_size").distinct()
    total = sizes.agg(F.sum("file_size")).first()[0] or 0
    return max(1, -(-int(total) // target_bytes))


def compact(rows: DataFrame, table: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Publish a stored table's rows in fewer, larger files. ``coalesce`` merges
    partitions without a shuffle."""
    return publish(rows.coalesce(planned_files(rows, target_bytes)), table)


def rank_bucket(col: Column, quantiles: Sequence[float]) -> Column:
    """Approximate rank of a value: how many of the column's quantile points
    lie at or below it. Ranks spread evenly even when a few outliers
    stretch the value range."""
    points = F.array(*[F.lit(float(q)) for q in quantiles])
    return F.size(F.filter(points, lambda q: q <= col.cast("double")))


def z_value(buckets: Sequence[Column], bits: int) -> Column:
    """Interleave the low ``bits`` bits of each bucket number: rows close in
    every column get close Z-values."""
    z = F.lit(0).cast("long")
    k = len(buckets)
    for bit in range(bits):
        for i, b in enumerate(buckets):
            one = F.shiftright(F.coalesce(b, F.lit(0)).cast("long"), bit).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(one, bit * k + i))
    return z


def zorder(state: DataFrame, table: str, columns: Sequence[str], files: int, bits: int = 8) -> DataFrame:
    """Publish the rows clustered by the Z-order of ``columns`` in ``files``
    range partitions, sorted within each file.

    Each column is bucketed by 2^bits approximate quantiles (one small
    aggregate of mergeable sketches), the buckets are bit-interleaved, and
    ``repartitionByRange`` samples the Z-values for file boundaries, so no
    global sort of the data is needed."""
    probs = [(i + 1) / (1 << bits) for i in range((1 << bits) - 1)]
    stats = state.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, 10000).alias(f"q{i}") for i, c in enumerate(columns)]).first()
    buckets = [rank_bucket(F.col(c), [q for q in (stats[f"q{i}"] or []) if q is not None]) for i, c in enumerate(columns)]
    clustered = (
        state.withColumn("__z", z_value(buckets, bits))
        .repartitionByRange(files, "__z")
        .sortWithinPartitions("__z")
        .drop("__z")
    )
    return publish(clustered, table)


def file_ranges(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per data file: row count and min/max of each column - what a reader
    uses to skip files."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return rows.groupBy(F.col("_metadata.file_name").alias("file")).agg(*aggs)
