"""Tables that are kept up to date by merging files as they land, one after the other.

Each function runs over the files that landed since its last run and returns the
table. Files are merged in the order in which they landed, and only the buckets that
their keys fall into are read and rewritten (``operators.keyed``). After a failure they
are merged again from the same state, so nothing counts twice.

Tables of orders and spend keep the merge of each file as a version
(``operators.versioned``). One job does the merges of up to ``files_per_merge`` files, as a
job takes longer to start than a small file to merge.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.operators.keyed import KeyedTable
from lakeworks.operators.quality import apply_rules
from lakeworks.operators.versioned import FROM, VersionedTable, every_state, first_rows
from lakeworks.plans.carts import CART_EVENT, cart_events, carts, merge_carts
from lakeworks.plans.fulfilment import BOARD, board_changes, board_state, open_orders
from lakeworks.plans.orders import LATEST_STATUS, latest_status_changes, status_rules
from lakeworks.plans.shop import DAILY_PURCHASES, SPEND, spend_changes, spend_state
from lakeworks.schemas import EVENT_MESSAGE, ORDER_FEED, ORDER_STATUS
from lakeworks.streaming.ingest import file_stream, run_batches


#: Enough for tables of about a gigabyte; larger ones need more from their start.
BUCKETS = 4

#: Most files whose merges are done by one job.
BACKLOG = 1000


def merge_landed(landing_dir: str, landed: T.StructType, table: KeyedTable, combine: Callable[[DataFrame, DataFrame], DataFrame],
                 files_per_merge: int = 1, fmt: str = "json", changes: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> DataFrame:
    """Merge landed files into ``table`` with ``combine(stored rows, changes(landed rows))``.
    Several files a merge suit backlogs of many small files."""
    stream = file_stream(table.spark, landing_dir, landed, fmt, {"maxFilesPerTrigger": str(files_per_merge)}, provenance=False)
    run_batches(stream, lambda batch, number: table.merge(number, changes(batch), combine), os.path.join(table.path, "_stream"))
    return table.rows()


def merge_each_file(landing_dir: str, landed: T.StructType, table: VersionedTable, combine: Callable[[DataFrame, DataFrame], DataFrame],
                    changes: Callable[[DataFrame], DataFrame] = lambda batch: batch, files_per_merge: int = BACKLOG) -> DataFrame:
    """Merge landed JSON files into ``table``, one version for each. ``combine`` gets the
    stored rows and ``changes(landed rows)``; both have the version as ``valid_from``."""
    if not 0 < files_per_merge <= BACKLOG:
        raise ValueError(f"files_per_merge must be from 1 to {BACKLOG}")  # as many version numbers are set aside
    stream = file_stream(table.spark, landing_dir, landed, "json", {"maxFilesPerTrigger": str(files_per_merge)}, provenance=False)
    place = F.struct("_metadata.file_modification_time", "_metadata.file_path")

    def merge(batch: DataFrame, number: int) -> None:
        first = number * BACKLOG
        files = sorted(r[0] for r in batch.select("_file").distinct().collect())  # at most BACKLOG
        if files:
            numbered = T.StructType([batch.schema["_file"], T.StructField(FROM, T.LongType())])
            versions = batch.sparkSession.createDataFrame([(file, first + i) for i, file in enumerate(files)], numbered)
            table.merge(first, len(files), changes(batch.join(F.broadcast(versions), "_file").drop("_file")), combine)

    run_batches(stream.select("*", place.alias("_file")), merge, os.path.join(table.path, "_stream"))
    return table.rows()


def latest_order_status(spark: SparkSession, landing_dir: str, path: str, files_per_merge: int = BACKLOG, buckets: int = BUCKETS) -> DataFrame:
    """Each order's latest status."""
    latest = merge_each_file(
        landing_dir, ORDER_STATUS, VersionedTable(spark, path, LATEST_STATUS, "order_id", buckets),
        lambda stored, changes: every_state(stored, changes, "order_id", {"latest": F.max("latest")}),
        lambda landed: latest_status_changes(landed, FROM), files_per_merge)
    return latest.select("order_id", "latest.*").select(*ORDER_STATUS.fieldNames())


def first_landed_orders(spark: SparkSession, landing_dir: str, path: str, files_per_merge: int = BACKLOG, buckets: int = BUCKETS) -> DataFrame:
    """Orders as the first file that holds them has them; later ones are skipped."""
    table = VersionedTable(spark, path, ORDER_FEED, "order_id", buckets)
    return merge_each_file(
        landing_dir, ORDER_FEED, table, lambda stored, landed: first_rows(stored, landed, "order_id"), files_per_merge=files_per_merge)


def user_spend(spark: SparkSession, landing_dir: str, path: str, files_per_merge: int = BACKLOG, buckets: int = BUCKETS) -> DataFrame:
    """Orders and revenue of every email, from files of daily purchases."""
    return merge_each_file(
        landing_dir, DAILY_PURCHASES, VersionedTable(spark, path, SPEND, "email", buckets),
        lambda stored, changes: every_state(stored, changes, "email", spend_state()),
        lambda landed: spend_changes(landed, FROM), files_per_merge)


def open_order_board(spark: SparkSession, landing_dir: str, orders: DataFrame, path: str, files_per_merge: int = BACKLOG,
                     buckets: int = BUCKETS) -> DataFrame:
    """Orders that are neither delivered nor canceled, with their customer."""
    board = merge_each_file(
        landing_dir, ORDER_STATUS, VersionedTable(spark, path, BOARD, "order_id", buckets),
        lambda stored, changes: every_state(stored, changes, "order_id", board_state()),
        lambda landed: board_changes(apply_rules(landed, status_rules()), FROM), files_per_merge)
    return open_orders(board, orders)


def open_carts(spark: SparkSession, landing_dir: str, path: str, files_per_merge: int = BACKLOG, buckets: int = BUCKETS) -> DataFrame:
    """What lies in each user's cart, from Parquet files of bus messages. Carts don't
    depend on the order of messages, so many files are merged at once."""
    table = KeyedTable(spark, path, CART_EVENT, ("user_id",), buckets)
    return carts(merge_landed(landing_dir, EVENT_MESSAGE, table, merge_carts, files_per_merge, "parquet", cart_events))
