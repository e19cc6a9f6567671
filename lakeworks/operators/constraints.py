"""Table constraints: named rules checked before a write is published."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class ConstraintViolation(Exception):
    """Raised when a write would publish rows that break a rule."""

    def __init__(self, violations: dict[str, int]):
        super().__init__(f"constraint violations: {violations}")
        self.violations = violations


def violation_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row per rule with violating rows. A rule whose predicate is null
    counts as violated. All rules are counted in one aggregate pass."""
    wide = df.agg(*[F.count_if(~F.coalesce(p, F.lit(False))).alias(name) for name, p in rules.items()])
    body = ", ".join(f"'{name}', `{name}`" for name in rules)
    return wide.selectExpr(f"stack({len(rules)}, {body}) AS (rule, violations)").where(F.col("violations") > 0)


def checked_write(
    spark: SparkSession, df: DataFrame, rules: Mapping[str, Column], path: str, mode: str = "overwrite",
    raise_on_violation: bool = False,
) -> DataFrame:
    """Write ``df`` to ``path`` only when no rule is violated.

    Counts are computed first (a small aggregate collected to the driver);
    when any rule fails, nothing is written and the target stays as it was.
    Returns the violation report (empty when the write happened), or raises
    ``ConstraintViolation`` with it when ``raise_on_violation``."""
    found = {r["rule"]: r["violations"] for r in violation_counts(df, rules).collect()}
    if found and raise_on_violation:
        raise ConstraintViolation(found)
    if not found:
        df.write.mode(mode).parquet(path)
    return spark.createDataFrame(sorted(found.items()), "rule string, violations bigint")
