"""Generated columns: computed when a write leaves them out, checked when it
supplies them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_generated(df: DataFrame, generated: Mapping[str, Column]) -> DataFrame:
    """Fill each generated column from its expression. When the batch
    already carries the column, a non-null value that differs from the
    expression makes the job that consumes the result raise, so a write of
    it aborts and publishes nothing (no separate validation pass)."""
    out = df
    for name, expr in generated.items():
        if name in df.columns:
            bad = F.col(name).isNotNull() & ~F.col(name).eqNullSafe(expr)
            out = out.where(
                F.when(bad, F.raise_error(F.lit(f"generated column {name} does not match its expression"))).otherwise(
                    F.lit(True)
                )
            ).withColumn(name, expr)
        else:
            out = out.withColumn(name, expr)
    return out
