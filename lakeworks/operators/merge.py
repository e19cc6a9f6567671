"""Row-level changes on DataFrames: conditional merge, update, delete and
insert-only merge.

Each operator returns the new table as a DataFrame; the caller publishes
it (for example with ``sources.published.publish``). A merge is one
full outer join on the keys plus one projection; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

T_MARK, S_MARK, ACTION = "__in_target", "__in_source", "__action"


@dataclass(frozen=True)
class WhenMatched:
    """For a target row with a matching source row. ``delete`` removes it;
    otherwise ``set`` assigns columns (``None`` means every column from the
    source). Conditions and assignments see ``t.<col>`` and ``s.<col>``."""

    condition: Column | None = None
    delete: bool = False
    set: Mapping[str, Column] | None = None


@dataclass(frozen=True)
class WhenNotMatched:
    """For a source row with no matching target row: insert it (``values``
    ``None`` means the source row as is)."""

    condition: Column | None = None
    values: Mapping[str, Column] | None = field(default=None)


class MergeConflict(Exception):
    """Several source rows match one target row."""


def merge(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    clauses: Sequence[WhenMatched | WhenNotMatched],
    check_unique_source: bool = True,
) -> DataFrame:
    """Apply merge clauses; the first clause whose condition is true wins
    (NULL is not true) and a row that meets no clause is left as it was.
    Assignments read the old values. Null keys never match.

    With ``check_unique_source`` a small aggregate first checks that no
    target row is matched by more than one source row (``MergeConflict``
    otherwise); the count per key combines map-side, so a hot key is cheap."""
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"t.{c}") for c in cols], F.lit(True).alias(T_MARK))
    s = source.select(*[F.col(c).alias(f"s.{c}") for c in source.columns], F.lit(True).alias(S_MARK))
    cond = None
    for k in on:
        e = F.col(f"`t.{k}`") == F.col(f"`s.{k}`")
        cond = e if cond is None else cond & e
    joined = t.join(s, cond, "full")

    def resolve(expr: Column | None) -> Column:
        return F.lit(True) if expr is None else F.coalesce(expr, F.lit(False))

    matched = F.col(T_MARK).isNotNull() & F.col(S_MARK).isNotNull()
    only_source = F.col(T_MARK).isNull()
    action = F.when(F.col(S_MARK).isNull(), F.lit("keep"))
    for i, c in enumerate(clauses):
        if isinstance(c, WhenMatched):
            action = action.when(matched & resolve(c.condition), F.lit("delete" if c.delete else f"update{i}"))
        else:
            action = action.when(only_source & resolve(c.condition), F.lit(f"insert{i}"))
    action = action.when(only_source, F.lit("skip")).otherwise(F.lit("keep"))
    staged = joined.withColumn(ACTION, action)

    if check_unique_source:
        conflicts = (
            source.where(_all_not_null(on))
            .groupBy(*on)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .join(target.select(*on), list(on), "left_semi")
        )
        if conflicts.limit(1).count() > 0:
            raise MergeConflict("several source rows match one target row")

    out = []
    for name in cols:
        expr = F.col(f"`t.{name}`")
        for i, c in enumerate(clauses):
            if isinstance(c, WhenMatched) and not c.delete:
                value = c.set.get(name, F.col(f"`t.{name}`")) if c.set is not None else F.col(f"`s.{name}`")
                expr = F.when(F.col(ACTION) == f"update{i}", value).otherwise(expr)
            elif isinstance(c, WhenNotMatched):
                value = c.values.get(name, F.lit(None)) if c.values is not None else F.col(f"`s.{name}`")
                expr = F.when(F.col(ACTION) == f"insert{i}", value).otherwise(expr)
        out.append(expr.cast(target.schema[name].dataType).alias(name))
    return staged.where(~F.col(ACTION).isin("delete", "skip")).select(*out)


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE t SET c = e WHERE p``: one projection; a NULL condition
    changes nothing."""
    hit = F.coalesce(condition, F.lit(False))
    return df.select(
        *[
            (F.when(hit, assignments[c]).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c)
            for c in df.columns
        ]
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """``DELETE FROM t WHERE p``: a NULL condition deletes nothing."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def insert_only(target: DataFrame, source: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``source`` whose key is not yet in ``target`` (all of them,
    repeats within the source kept): an anti join, so only the keys of the
    target are read."""
    return source.join(target.select(*on).distinct(), list(on), "left_anti").select(*target.columns)
