"""Tables that are replaced as a whole: each version is a folder of its own, and
readers take the newest one that is complete."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the complete versions, oldest first."""
    done = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(root, "v*", "_SUCCESS"))
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    return sorted(f.getPath().getParent().getName() for f in found or [])


def has_versions(spark: SparkSession, root: str) -> bool:
    return bool(_versions(spark, root))


def published(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version."""
    return spark.read.parquet(os.path.join(root, _versions(spark, root)[-1]))


def publish(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next version and return it as stored. Until it is
    complete, readers keep getting the version before; a run that was lost half
    way is written over."""
    spark = df.sparkSession
    done = _versions(spark, root)
    number = int(done[-1][1:]) + 1 if done else 1
    df.write.mode("overwrite").parquet(os.path.join(root, f"v{number:08d}"))
    return published(spark, root)
