"""Change data capture: keep the latest row per key (SCD type 1).

Changes are ordered per key by a sequence value plus tie-breakers. The
winner of a key is its greatest change *including deletes*; a key whose
winner is a delete is absent from the visible table. Keeping the delete
markers in the state is what stops a late, older update from reviving a
deleted key when changes arrive over several runs.

The winner is a ``max`` over a struct whose leading fields are the
ordering, so the aggregation is partial (map-side) and a hot key never
gathers all its changes in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.operators.cleaning import pick_latest

ORDER_COLUMNS = "__cdc_order"


def with_change_order(changes: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Attach the ordering tuple as one struct column."""
    return changes.withColumn(ORDER_COLUMNS, F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)]))


def latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the change with the greatest ordering struct (which must be
    attached with ``with_change_order``). Deletes are kept as markers."""
    return pick_latest(changes, keys, [F.col(ORDER_COLUMNS)])


def merge_state(state: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """New change-capture state after one batch: the latest change per key
    over the previous state and the batch. Associative and commutative, so
    the result does not depend on how changes are split into batches."""
    combined = batch if state is None else state.unionByName(batch)
    return latest_changes(combined, keys)


def visible(state: DataFrame, is_delete: Column, columns: Sequence[str]) -> DataFrame:
    """The table readers see: winners that are not deletes."""
    return state.where(~F.coalesce(is_delete, F.lit(False))).select(*columns)
