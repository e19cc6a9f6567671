"""Data-quality rules ("expectations") for batches and micro-batches.

A rule has a name, a predicate and an action: ``warn`` keeps failing rows
and counts them, ``drop`` removes them, ``fail`` aborts the run. A predicate
that evaluates to NULL counts as a failure. Every rule is counted on the
input before any row is dropped, in a single aggregate pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WARN, DROP, FAIL = "warn", "drop", "fail"


class ExpectationFailed(Exception):
    """A ``fail`` rule had violations; nothing was published."""


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: Column
    action: str = WARN

    def passed(self) -> Column:
        return F.coalesce(self.predicate, F.lit(False))


def rule_metrics(df: DataFrame, rules: Sequence[Rule], dataset: str) -> DataFrame:
    """Passed and failed row counts per rule: one aggregate, then one row per
    rule (dataset, rule, passed_records, failed_records)."""
    aggs = [F.count(F.lit(1)).alias("__n")] + [F.count_if(r.passed()).alias(f"__p{i}") for i, r in enumerate(rules)]
    wide = df.agg(*aggs)
    body = ", ".join(f"'{r.name}', `__p{i}`" for i, r in enumerate(rules))
    return wide.selectExpr(f"stack({len(rules)}, {body}) AS (rule, passed_records)", "__n").select(
        F.lit(dataset).alias("dataset"),
        "rule",
        F.col("passed_records").cast("bigint").alias("passed_records"),
        (F.col("__n") - F.col("passed_records")).cast("bigint").alias("failed_records"),
    )


def failed_rule_names(rules: Sequence[Rule]) -> Column:
    """Sorted names of the rules a row fails (empty array when none)."""
    flags = [F.when(~r.passed(), F.lit(r.name)) for r in rules]
    return F.array_sort(F.array_compact(F.array(*flags)))


def fail_guard(rules: Sequence[Rule]) -> Column | None:
    """A filter condition that is true for rows passing every ``fail`` rule and
    raises for the first row that breaks one. Used as a filter on the write
    of a refined table, so the write job aborts and publishes nothing."""
    fatal = [r for r in rules if r.action == FAIL]
    if not fatal:
        return None
    ok = F.lit(True)
    for r in fatal:
        ok = ok & r.passed()
    names = ", ".join(r.name for r in fatal)
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit(f"expectation failed: {names}")))


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows that pass every ``drop`` rule, with the ``fail`` guard attached.
    ``warn`` rules only count."""
    guard = fail_guard(rules)
    out = df.where(guard) if guard is not None else df
    for r in rules:
        if r.action == DROP:
            out = out.where(r.passed())
    return out


def rejected_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows removed by the ``drop`` rules, with every rule each one fails."""
    dropped = F.lit(False)
    for r in rules:
        if r.action == DROP:
            dropped = dropped | ~r.passed()
    return df.where(dropped).withColumn("failed_rules", failed_rule_names(rules))
