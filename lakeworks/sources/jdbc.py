"""Parallel range scans of database tables over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession


def read_jdbc_range(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    partitions: int,
    properties: Mapping[str, str],
    predicate: Column | None = None,
) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel range queries on
    ``column``. Bounds come from the database's own MIN/MAX and only set the
    stride: the first and last ranges are open, so no row is dropped. A
    ``predicate`` on plain columns is pushed into each range query."""
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b", properties=dict(properties)
    ).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        df = spark.read.jdbc(url, table, properties=dict(properties))
    else:
        df = spark.read.jdbc(
            url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
            numPartitions=partitions, properties=dict(properties),
        )
    return df.where(predicate) if predicate is not None else df
