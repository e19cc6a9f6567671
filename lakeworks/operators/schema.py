"""Schema enforcement and evolution for append-only Parquet tables.

The table's schema is stored next to its data (``_schema``), so readers
never infer it from file footers and a write is checked against it before
any file is written: extra columns are refused unless evolution is on, in
which case the stored schema widens and older files read the new columns
as null; missing columns are filled with nulls either way.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.session import path_exists

SCHEMA_LOG = T.StructType([T.StructField("seq", T.LongType()), T.StructField("schema", T.StringType())])


class SchemaMismatch(Exception):
    """The batch's columns do not fit the table and evolution is off."""


def stored_schema(spark: SparkSession, path: str) -> tuple[int, T.StructType] | None:
    log = os.path.join(path, "_schema")
    if not path_exists(spark, log):
        return None
    row = spark.read.schema(SCHEMA_LOG).parquet(log).orderBy(F.col("seq").desc()).first()
    if row is None:
        return None
    return row["seq"], T.StructType.fromJson(json.loads(row["schema"]))


def _store(spark: SparkSession, path: str, seq: int, schema: T.StructType) -> None:
    spark.createDataFrame([(seq, schema.json())], SCHEMA_LOG).coalesce(1).write.mode("append").parquet(
        os.path.join(path, "_schema")
    )


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with exactly ``schema``'s columns: missing ones as nulls."""
    return df.select(
        *[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    found = stored_schema(spark, path)
    if found is None:
        raise FileNotFoundError(path)
    return spark.read.schema(found[1]).parquet(os.path.join(path, "data"))


def append_with_schema(spark: SparkSession, df: DataFrame, path: str, evolve: bool = False) -> DataFrame:
    """Append ``df`` to the table at ``path`` (created on first use) and
    return the table. Raises ``SchemaMismatch`` before writing anything when
    ``df`` has columns the table lacks and ``evolve`` is off, or when a
    shared column changes type."""
    found = stored_schema(spark, path)
    if found is None:
        _store(spark, path, 0, df.schema)
        df.write.mode("append").parquet(os.path.join(path, "data"))
        return read_appended(spark, path)
    seq, schema = found
    current = {f.name: f for f in schema.fields}
    for f in df.schema.fields:
        if f.name in current and current[f.name].dataType != f.dataType:
            raise SchemaMismatch(f"column {f.name} is {current[f.name].dataType}, batch has {f.dataType}")
    extra = [f for f in df.schema.fields if f.name not in current]
    if extra and not evolve:
        raise SchemaMismatch(f"batch has columns the table lacks: {[f.name for f in extra]}")
    if extra:
        schema = T.StructType(schema.fields + extra)
        _store(spark, path, seq + 1, schema)
    conform(df, schema).write.mode("append").parquet(os.path.join(path, "data"))
    return read_appended(spark, path)
