"""Profiling, deduplication and key checks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Row count and null count of every column, one output row per column.

    All counts come from a single aggregate over the input (one scan, partial
    counts per task), then a ``stack`` turns the one wide row into rows.
    """
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', `__null_{i}`" for i, c in enumerate(columns))
    return wide.selectExpr(
        f"stack({len(columns)}, {pairs}) AS (column_name, null_count)", "__total AS total_rows"
    ).select("column_name", "total_rows", F.col("null_count").cast("bigint").alias("null_count"))


def value_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For numeric columns, their values and sum, and the same for distinct values
    only: the gap shows how much of a column comes from repeated values."""
    figures = [df.agg(
        F.lit(c).alias("column_name"), F.count(c).alias("value_count"), F.count_distinct(c).alias("distinct_values"),
        F.sum(F.col(c).cast("double")).alias("total"), F.sum_distinct(F.col(c).cast("double")).alias("distinct_total"),
    ) for c in columns]
    return reduce(DataFrame.union, figures)


def dedupe_coalesce(df: DataFrame, keys: Sequence[str], latest: Sequence[str] = ()) -> DataFrame:
    """One row per key: every other column takes its greatest value, so a
    non-null value beats a null one. Values may come from different input
    rows. ``max`` combines map-side, so a hot key is reduced before the
    shuffle."""
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in others])


def pick_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The whole row with the greatest ``order`` tuple per key (a repeatable
    survivor, unlike ``dropDuplicates``). Implemented as ``max`` over a
    struct whose leading fields are the ordering, which aggregates map-side."""
    payload = [c for c in df.columns]
    best = F.max(F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)], F.struct(*payload).alias("__row")))
    return df.groupBy(*[F.col(k).alias(f"__k_{k}") for k in keys]).agg(best.alias("__best")).select("__best.__row.*")
