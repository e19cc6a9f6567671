"""Apply landed batches to a written table one merge at a time.

Each batch (a landed file, a day) is merged into the table as it stands
after the previous batch, and the result is written as the next numbered
folder, so every step reads committed files rather than a growing lineage.
Only the list of batch names reaches the driver.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

Step = Callable[[DataFrame, DataFrame], DataFrame]


def batch_names(batches: DataFrame, batch_col: str) -> list:
    return [r[0] for r in batches.select(batch_col).distinct().orderBy(batch_col).collect()]


def apply_in_order(
    spark: SparkSession,
    batches: DataFrame,
    batch_col: str,
    step: Step,
    root: str,
    schema: T.StructType,
) -> DataFrame:
    """Fold ``step(table, batch)`` over the batches in ascending order of
    ``batch_col``, writing ``root/step=N`` after each. Returns the final
    table read from its folder."""
    current = spark.createDataFrame([], schema)
    for i, name in enumerate(batch_names(batches, batch_col), start=1):
        batch = batches.where(F.col(batch_col) == F.lit(name))
        path = os.path.join(root, f"step={i:06d}")
        step(current, batch).select(*schema.fieldNames()).write.mode("errorifexists").parquet(path)
        current = spark.read.schema(schema).parquet(path)
    return current
