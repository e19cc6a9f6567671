"""Masking and redaction expressions."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

REDACTED = "REDACTED"


def mask_suffix(col: Column | str) -> Column:
    """Hide all but the last two characters with '*', keeping the length.
    One- and two-character values stay as they are; null stays null."""
    s = F.col(col) if isinstance(col, str) else col
    return F.concat(F.repeat(F.lit("*"), F.greatest(F.length(s) - 2, F.lit(0))), F.right(s, F.lit(2)))


def register_mask_suffix(spark: SparkSession) -> None:
    """Make ``mask_suffix(s)`` callable from SQL. It is a SQL function, so the
    optimizer inlines it; the name avoids the built-in ``mask``, which would
    otherwise win."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION mask_suffix(s STRING) RETURNS STRING "
        "RETURN concat(repeat('*', greatest(length(s) - 2, 0)), right(s, 2))"
    )
