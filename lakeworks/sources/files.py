"""Delimited text, JSON lines, raw text and whole-file sources."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv_strict(
    spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",", header: bool = True
) -> DataFrame:
    """Delimited text bound to a declared schema by position. ``FAILFAST``
    makes any malformed line (wrong field count or a value that does not
    parse as its type) fail the read instead of yielding nulls. Only columns
    that a query reads are checked; ``load_csv_strict`` checks all."""
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", sep)
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .csv(path)
    )


def load_csv_strict(
    spark: SparkSession, path: str, schema: T.StructType | str, target: str, sep: str = ",", header: bool = True
) -> DataFrame:
    """Delimited text written as a Parquet table at ``target``, which is
    returned. Every value of every line is read, so one bad line fails the
    load and nothing is published."""
    rows = read_csv_strict(spark, path, schema, sep, header)
    rows.write.parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",", header: bool = True) -> DataFrame:
    """Delimited text with types inferred by a full pass over the data
    (opt-in: a declared schema avoids that extra pass)."""
    return spark.read.option("header", header).option("sep", sep).option("inferSchema", True).csv(path)


def file_inventory(spark: SparkSession, root: str, name_col: str | None = None) -> DataFrame:
    """One row per landed file below ``root``: its name, number of lines
    (read as raw text) and length in bytes (read as whole binary files,
    without loading contents into the result).

    The name is the file's path relative to ``root``, or the value of the
    partition column ``name_col`` when files were landed partitioned by it
    (one file per value)."""
    text = spark.read.option("recursiveFileLookup", name_col is None).text(root)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", name_col is None).load(root)
    prefix = F.lit(_uri_prefix(root))
    if name_col is None:
        line_key = F.expr("_metadata.file_path")
        lines = text.groupBy(line_key.alias("path")).agg(F.count(F.lit(1)).alias("lines"))
        sizes = files.select(F.col("path"), F.col("length").alias("bytes"))
        joined = sizes.join(lines, "path", "left")
        return joined.select(
            F.regexp_replace(F.col("path"), F.concat(F.lit("^"), prefix), F.lit("")).alias("arrival_file"),
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.col("bytes").cast("bigint").alias("bytes"),
        )
    lines = text.groupBy(F.col(name_col).alias("arrival_file")).agg(F.count(F.lit(1)).alias("lines"))
    sizes = files.groupBy(F.col(name_col).alias("arrival_file")).agg(F.sum("length").alias("bytes"))
    return sizes.join(lines, "arrival_file", "left").select(
        "arrival_file",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.col("bytes").cast("bigint").alias("bytes"),
    )


def _uri_prefix(root: str) -> str:
    path = root if "://" in root or root.startswith("file:") else "file:" + os.path.abspath(root)
    return path.rstrip("/") + "/"
