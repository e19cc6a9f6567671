"""Read the named Parquet tables of a data folder with their declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakeworks.schemas import TABLES
from lakeworks.session import ensure_utc


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with the table's declared schema.

    Declaring the schema skips footer-based inference on a large folder and
    lets Catalyst prune columns and push filters into the Parquet scan.
    """
    ensure_utc(spark)
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def register_views(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[str]:
    """Register each table as a temporary view under its own name, with its
    declared schema, so the same queries can be written in SQL; both APIs
    give the same optimised plan."""
    from lakeworks.schemas import TABLES

    registered = []
    for name in names or list(TABLES):
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered
