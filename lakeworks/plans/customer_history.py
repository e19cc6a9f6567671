"""The versioned customer table: one merge per landed change file, time
travel, history, restore, expiry and clones.

Each landed file is reduced to one change per customer (highest sequence;
ties: DELETE first, then the greater attribute tuple) and merged with three
clauses: a matched DELETE removes the row, any other matched change
replaces it, an unmatched non-DELETE inserts. Unlike change capture, a late
older change still overwrites a newer one: files apply in landing order.
Version 0 is the empty table and version v the state after the v-th file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.operators.cleaning import pick_latest
from lakeworks.operators.history import DELETED, GrowingHistory, History, ShallowClone, from_changes, resync
from lakeworks.operators.merge import WhenMatched, WhenNotMatched, merge
from lakeworks.plans.customer_periods import CUSTOMER_PERIODS_SQL, counting_changes
from lakeworks.plans.customers import ATTRIBUTES, CURRENT_COLUMNS, EMAIL_PATTERN, KEY, sequence_number
from lakeworks.schemas import CUSTOMER_FEED
from lakeworks.session import scratch_dir
from lakeworks.sources.tables import read_table

# Commit times for repeatable histories: one landed file per day.
START, STEP = dt.datetime(2023, 1, 1), dt.timedelta(days=1)


def file_changes(feed: DataFrame) -> DataFrame:
    """One change per (landed file, customer): the file's reduction step."""
    ops = feed.where(F.col("operation").isNotNull())
    best = pick_latest(
        ops,
        ["arrival_file", KEY],
        [sequence_number(), F.col("operation") == F.lit("DELETE"), F.struct(*[F.col(c) for c in ATTRIBUTES])],
    )
    return best.select(*CURRENT_COLUMNS, (F.col("operation") == F.lit("DELETE")).alias(DELETED), "arrival_file")


def build_history(spark: SparkSession, data_dir: str, path: str | None = None) -> History:
    """Merge the landed files in order."""
    feed = read_table(spark, data_dir, "customer_feed")
    path = path or scratch_dir(spark, "customer_history")
    return from_changes(file_changes(feed), feed, "arrival_file", KEY, path, START, STEP)


def merge_file(history: GrowingHistory, version: int, file: DataFrame, name: str) -> None:
    """Add the next landed change file to a stored history."""
    history.merge(version, file_changes(file).drop("arrival_file"), name, START + version * STEP)


def growing_history(spark: SparkSession, path: str) -> GrowingHistory:
    return GrowingHistory(spark, path, T.StructType([CUSTOMER_FEED[c] for c in CURRENT_COLUMNS]), KEY)


def customer_merge_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table after merging every landed change file in order."""
    return build_history(spark, data_dir).snapshot()


def customer_snapshot_as_of(
    spark: SparkSession, data_dir: str, version: int | None = None, timestamp: dt.datetime | None = None
) -> DataFrame:
    """The table as it was at a version (default: half the files merged) or
    at a commit time. A version beyond the latest raises."""
    table = build_history(spark, data_dir)
    if timestamp is not None:
        version = table.version_at(timestamp)
    return table.snapshot(table.latest() // 2 if version is None else version)


def customer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per version with its operation, merged file and key counts."""
    return build_history(spark, data_dir).versions.select(
        "version", "operation", F.col("source").alias("source_file"), "num_inserted", "num_updated", "num_deleted", "num_rows"
    )


def customer_restore_version(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Restore to an earlier version (default: half the files), recorded as
    a new RESTORE version; returns the rows of that new version."""
    table = build_history(spark, data_dir)
    latest = table.latest()
    version = latest // 2 if version is None else version
    return table.restore(version, scratch_dir(spark, "customers_restored"), START + (latest + 1) * STEP).snapshot()


def customer_history_expire(spark: SparkSession, data_dir: str, keep_from: int | None = None) -> DataFrame:
    """Expire versions before ``keep_from`` (default: half the files) and
    report which versions remain readable. The expiry runs a week after the
    last commit, so the seven-day retention rule is met."""
    table = build_history(spark, data_dir)
    latest = table.latest()
    keep_from = latest // 2 if keep_from is None else keep_from
    now = START + latest * STEP + dt.timedelta(days=7)
    return table.expire(keep_from, scratch_dir(spark, "customers_expired"), now).versions.select("version", "readable")


def customer_clone_sync(spark: SparkSession, data_dir: str, clone_at: int | None = None) -> DataFrame:
    """Copy the table as of ``clone_at`` (default: half the files), delete the
    copy's 'CA' rows, then bring it up to the source's latest version, which it
    equals afterwards. The source never sees the copy's change."""
    source = build_history(spark, data_dir)
    clone_at = source.latest() // 2 if clone_at is None else clone_at
    path = scratch_dir(spark, "customers_clone")
    source.snapshot(clone_at).write.parquet(path)
    clone = spark.read.parquet(path)
    in_state = F.coalesce(F.col("state") == "CA", F.lit(False))
    return resync(clone.where(~in_state), clone.where(in_state), source, clone_at, KEY)


def customer_cleanup_trial(spark: SparkSession, data_dir: str, clone_at: int | None = None) -> DataFrame:
    """Try an email clean-up on a shallow clone of the table as of ``clone_at``
    (default: half the files) and list what it changes. Repeated '@' become one, an
    email without '@' gets it in place of the first '.at.', and customers whose email
    is still malformed or missing are deleted. The source is not touched."""
    source = build_history(spark, data_dir)
    clone_at = source.latest() // 2 if clone_at is None else clone_at
    clone = ShallowClone.create(source, clone_at, KEY, scratch_dir(spark, "customers_trial"))
    once = F.regexp_replace("email", "@+", "@")
    spelled = F.regexp_replace("email", r"^(.*?)\.at\.", "$1@")
    clone.update(F.lit(True), {"email": F.when(F.contains("email", F.lit("@")), once).otherwise(spelled)})
    clone.delete(~F.coalesce(F.rlike("email", F.lit(EMAIL_PATTERN)), F.lit(False)))
    return clone.differences().select(
        f"old.{KEY}", F.when(F.col("new").isNull(), "delete").otherwise("update").alias("change"), F.col("old.email").alias("old_email"), F.col("new.email").alias("new_email")
    )


def customer_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the newest landed file will make of the customer table, without writing
    it: deletes, updates and inserts in one merge over the version before. Rows
    without an id can't be matched and are left out."""
    history = build_history(spark, data_dir)
    newest = history.versions.agg(F.max("source")).first()[0]
    table = history.snapshot(max(0, history.latest() - 1)).where(F.col(KEY).isNotNull())
    changes = file_changes(read_table(spark, data_dir, "customer_feed").where(F.col("arrival_file") == newest)).where(F.col(KEY).isNotNull())
    deleted = F.col(f"`s.{DELETED}`")
    return merge(table, changes, [KEY], [WhenMatched(deleted, delete=True), WhenMatched(), WhenNotMatched(~deleted)])


class NotErased(Exception):
    """A customer who is to be erased is still named somewhere."""


def deleted_customers(feed: DataFrame) -> DataFrame:
    """Ids of customers whose latest counting change deletes them."""
    return pick_latest(counting_changes(feed), [KEY], [F.col("valid_from")]).where("operation = 'DELETE'").select(KEY)


def erase_from_orders(orders: DataFrame, erased: DataFrame) -> DataFrame:
    """Orders without the ids of erased customers; the orders themselves stay."""
    ids = erased.select(F.col(KEY).alias("_erased"))
    return orders.join(ids, F.col(KEY) == F.col("_erased"), "left").withColumn(KEY, F.when(F.col("_erased").isNull(), F.col(KEY))).drop("_erased")


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted customers from the orders and from every version of the customer
    table, and return the orders. Fails if a trace of them is left in either."""
    built, kept, cleaned, listed = (scratch_dir(spark, name) for name in ("customers_built", "customers_kept", "orders_cleaned", "customers_erased"))
    history = build_history(spark, data_dir, built)
    deleted_customers(read_table(spark, data_dir, "customer_feed")).write.parquet(listed)
    erased = spark.read.parquet(listed)
    after = history.erase(erased, KEY, kept)
    erase_from_orders(read_table(spark, data_dir, "order_feed"), erased).write.parquet(cleaned)
    orders = spark.read.parquet(cleaned)
    for rows in (after.rows, orders):
        if not rows.join(erased, KEY, "left_semi").isEmpty():
            raise NotErased(f"{KEY} of a deleted customer")
    for folder in (built, listed):  # both written above; they name the erased customers
        place = spark._jvm.org.apache.hadoop.fs.Path(folder)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
    return orders


CUSTOMER_ERASURE_SQL = f"""
{CUSTOMER_PERIODS_SQL[:CUSTOMER_PERIODS_SQL.index("spans AS")].rstrip().rstrip(",")},
gone AS (SELECT customer_id FROM ranked WHERE rn = 1 GROUP BY customer_id HAVING arg_max(operation, COALESCE(changed, -1e300)) = 'DELETE')
SELECT order_id, order_timestamp, CASE WHEN customer_id NOT IN (SELECT customer_id FROM gone) THEN customer_id END AS customer_id,
       notifications, arrival_file FROM order_feed
"""
