"""Incremental file ingestion with Structured Streaming.

A file-source stream with a checkpoint records every file it has read, so
a rerun loads nothing twice and a restart after a stop reads only files
that arrived since. ``availableNow`` processes what is there and stops,
which suits scheduled runs; the same query can run continuously with a
processing-time trigger.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.sources.published import has_versions, publish, published


def file_stream(
    spark: SparkSession, source_dir: str, schema: T.StructType, fmt: str = "json",
    options: Mapping[str, str] | None = None, provenance: bool = True,
) -> DataFrame:
    """A streaming DataFrame over files landing in ``source_dir``, with load
    time and source path when ``provenance``."""
    stream = spark.readStream.schema(schema).format(fmt).options(**(options or {})).load(source_dir)
    if provenance:
        stream = stream.withColumn("_load_time", F.current_timestamp()).withColumn(
            "_source_path", F.col("_metadata.file_path")
        )
    return stream


def run_available(stream: DataFrame, target_dir: str, checkpoint_dir: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None) -> int:
    """Append everything that has landed and not yet been loaded into
    ``target_dir``, then stop. Returns the number of micro-batches run."""
    writer = stream.writeStream.format(fmt).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = writer.start(target_dir)
    query.awaitTermination()
    return len(query.recentProgress)


def copy_new_files(
    spark: SparkSession, source_dir: str, schema: T.StructType, target_dir: str, checkpoint_dir: str,
    fmt: str = "json", options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load files not loaded before from ``source_dir`` into the Parquet
    table at ``target_dir`` and return the table. Rerunning with no new files
    adds no rows."""
    stream = file_stream(spark, source_dir, schema, fmt, options, provenance=False)
    run_available(stream, target_dir, checkpoint_dir)
    return spark.read.schema(schema).parquet(target_dir)


def run_batches(stream: DataFrame, handle, checkpoint_dir: str) -> list[str]:
    """Run ``handle(batch_df, batch_id)`` on each micro-batch of new data,
    then stop. The batch id lets the handler make replays harmless. Returns the
    folders that the stream read, as it reports them."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    sources = [source.description for progress in query.recentProgress for source in progress.sources]
    return sorted({re.sub(r"^FileStreamSource\[(.*)\]$", r"\1", source) for source in sources})


def hinted_schema(
    spark: SparkSession, sample_dir: str | list[str], fmt: str, hints: Mapping[str, T.DataType] | None = None,
    options: Mapping[str, str] | None = None,
) -> T.StructType:
    """A schema for a file stream: inferred from all records already landed,
    with ``hints`` overriding the inferred type of named fields (so a field
    whose later values need a wider type can be pinned)."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "csv":
        reader = reader.option("inferSchema", True)
    inferred = reader.load(sample_dir).schema
    hints = dict(hints or {})
    missing = [T.StructField(n, t, True) for n, t in hints.items() if n not in inferred.fieldNames()]
    inferred = T.StructType(list(inferred.fields) + missing)
    return T.StructType([T.StructField(f.name, hints.get(f.name, f.dataType), True) for f in inferred.fields])


#: Numeric types from narrow to wide.
NUMBERS = [T.LongType(), T.DoubleType()]


def widen(one: T.DataType, other: T.DataType) -> T.DataType:
    """The narrowest type that holds the values of both; text holds everything."""
    if one == other:
        return one
    if isinstance(one, T.StructType) and isinstance(other, T.StructType):
        both = {f.name: f.dataType for f in one.fields}
        for f in other.fields:
            both[f.name] = widen(both[f.name], f.dataType) if f.name in both else f.dataType
        return T.StructType([T.StructField(name, kind) for name, kind in both.items()])
    if isinstance(one, T.ArrayType) and isinstance(other, T.ArrayType):
        return T.ArrayType(widen(one.elementType, other.elementType))
    if one in NUMBERS and other in NUMBERS:
        return max(one, other, key=NUMBERS.index)
    return T.StringType()


def growing_schema(spark: SparkSession, landing_dir: str, root: str, hints: Mapping[str, T.DataType] | None = None,
                   files_per_batch: int = 1000) -> T.StructType:
    """The schema of all JSON files that have landed, kept under ``root``.

    Types are inferred from files that are new since the last run and widen the
    stored schema, so old files are never read again and their values still fit.
    ``hints`` fix the types of named fields. A file that is read twice after a
    failure changes nothing."""
    stored = os.path.join(root, "schema")
    lines = T.StructType([T.StructField("value", T.StringType())])
    stream = file_stream(spark, landing_dir, lines, "text", {"maxFilesPerTrigger": str(files_per_batch)})

    def current() -> T.StructType:
        return T.StructType.fromJson(json.loads(published(spark, stored).first()["schema"]))

    def take(batch: DataFrame, _: int) -> None:
        files = [unquote(r[0]) for r in batch.select("_source_path").distinct().collect()]  # at most files_per_batch
        if files:
            found = hinted_schema(spark, files, "json", hints)
            if has_versions(spark, stored):
                found = widen(current(), found)
            fixed = T.StructType([T.StructField(f.name, (hints or {}).get(f.name, f.dataType)) for f in found.fields])
            publish(spark.createDataFrame([(fixed.json(),)], "schema string"), stored)

    run_batches(stream, take, os.path.join(root, "_stream"))
    return current() if has_versions(spark, stored) else T.StructType([])
