"""Order and status feeds: refined tables with rules, daily counts,
subscriptions, notifications, per-file merges and table maintenance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.operators.cleaning import pick_latest
from lakeworks.operators.keyed import KeyedTable
from lakeworks.operators.merge import delete_where, insert_only, update_where
from lakeworks.operators.quality import DROP, FAIL, Rule, apply_rules
from lakeworks.operators.schema import append_with_schema
from lakeworks.plans.customers import customers_current
from lakeworks.schemas import ORDER_FEED, ORDER_STATUS
from lakeworks.session import scratch_dir
from lakeworks.sources.published import publish
from lakeworks.sources.tables import read_table

ORDER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ORDER_TIME_FLOOR = dt.datetime(2021, 1, 1)
# Status times at or before 2022-01-01 00:00:00 UTC are bogus.
STATUS_TIME_CUTOFF = 1640995200


def order_rules() -> list[Rule]:
    return [Rule("valid_date", F.col("order_timestamp") > F.lit(ORDER_TIME_FLOOR), FAIL)]


def landed_order_rules() -> list[Rule]:
    """The same rule on landed rows, whose order time is still text."""
    time = F.try_to_timestamp("order_timestamp", F.lit(ORDER_TIME_FORMAT))
    return [Rule("valid_date", time > F.lit(ORDER_TIME_FLOOR), FAIL)]


def refine_orders(bronze: DataFrame) -> DataFrame:
    """Typed order time and the file each row came from; a row failing the
    date rule aborts the job that writes the result."""
    typed = bronze.select(
        "order_id",
        F.try_to_timestamp("order_timestamp", F.lit(ORDER_TIME_FORMAT)).alias("order_timestamp"),
        "customer_id",
        "notifications",
        F.col("arrival_file").alias("source_file"),
    )
    return apply_rules(typed, order_rules())


def write_orders_silver(spark: SparkSession, data_dir: str) -> str:
    """Write the refined orders once; later tables read this copy."""
    path = scratch_dir(spark, "orders_silver")
    refine_orders(read_table(spark, data_dir, "order_feed")).write.mode("errorifexists").parquet(path)
    return path


def orders_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed order records with a typed order time; any row with an
    unparseable, missing or pre-2021 time fails the whole update and
    nothing is published."""
    return spark.read.parquet(write_orders_silver(spark, data_dir))


ORDERS_SILVER_SQL = """
SELECT order_id, strptime(order_timestamp, '%Y-%m-%d %H:%M:%S') AS order_timestamp, customer_id, notifications,
       arrival_file AS source_file
FROM order_feed
"""


def daily_orders(silver: DataFrame) -> DataFrame:
    return silver.groupBy(F.to_date("order_timestamp").alias("order_date")).agg(
        F.count(F.lit(1)).alias("total_daily_orders")
    )


def orders_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order counts over the refined orders, rewritten as a whole
    after each update so it always equals a full recompute."""
    silver = orders_silver(spark, data_dir)
    path = scratch_dir(spark, "orders_by_date")
    daily_orders(silver).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


ORDERS_BY_DATE_SQL = """
SELECT CAST(strptime(order_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS order_date, COUNT(*) AS total_daily_orders
FROM order_feed GROUP BY 1
"""


def subscriptions(silver: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Orders whose customer asked for notifications ('Y' exactly), with the
    customer's current email; deleted customers are absent from the current
    table and so drop out."""
    wanted = silver.where(F.col("notifications") == F.lit("Y")).select("customer_id", "order_id")
    return wanted.join(current_customers.select("customer_id", "email"), "customer_id")


def subscribed_order_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current email for each order whose customer asked for notifications."""
    return subscriptions(orders_silver(spark, data_dir), customers_current(spark, data_dir))


def status_rules() -> list[Rule]:
    return [Rule("valid_timestamp", F.col("status_timestamp") > F.lit(STATUS_TIME_CUTOFF), DROP)]


def refine_status(bronze: DataFrame) -> DataFrame:
    return apply_rules(bronze, status_rules()).select(
        "order_id", "order_status", "status_timestamp", F.col("arrival_file").alias("source_file")
    )


def status_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status rows after the cut-off, with the file each came from."""
    return refine_status(read_table(spark, data_dir, "order_status"))


STATUS_SILVER_SQL = f"""
SELECT order_id, order_status, status_timestamp, arrival_file AS source_file
FROM order_status WHERE status_timestamp > {STATUS_TIME_CUTOFF}
"""


def status_emails(status: DataFrame, subscribed: DataFrame) -> DataFrame:
    return status.join(subscribed, "order_id").select("order_id", "order_status", "status_timestamp", "email")


def email_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes after the cut-off, each with the subscriber email to
    notify; repeated rows on either side multiply."""
    status = status_silver(spark, data_dir)
    return status_emails(status, subscribed_order_emails(spark, data_dir))


def _status_order():
    return [F.col("status_timestamp"), F.col("arrival_file"), F.col("order_status")]


def upsert_latest_status(table: DataFrame, batch: DataFrame) -> DataFrame:
    """One file's upsert: per order the newer of the stored row and the
    file's best row (greatest time, then file, then status text)."""
    timed = batch.where(F.col("status_timestamp").isNotNull())
    return pick_latest(table.unionByName(timed), ["order_id"], _status_order())


#: An order's latest status as it is stored: the greatest struct is the latest.
LATEST_STATUS = T.StructType([
    ORDER_STATUS["order_id"], T.StructField("latest", T.StructType([ORDER_STATUS[c] for c in ("status_timestamp", "arrival_file", "order_status")])),
])


def latest_status_changes(status: DataFrame, *more: str) -> DataFrame:
    """Status rows that have a time as they are stored, with ``more`` of their columns."""
    return status.where("status_timestamp is not null").select("order_id", F.struct(*_status_order()).alias("latest"), *more)


def latest_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's latest status. The winner doesn't depend on how rows are
    split into files, so one aggregate over all landed rows equals merging them
    file by file with ``upsert_latest_status``."""
    status = read_table(spark, data_dir, "order_status")
    latest = pick_latest(status.where("status_timestamp is not null"), ["order_id"], _status_order())
    return publish(latest, scratch_dir(spark, "latest_order_status"))


LATEST_ORDER_STATUS_SQL = """
SELECT order_id, order_status, status_timestamp, arrival_file FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY status_timestamp DESC, arrival_file DESC,
                                                             order_status DESC) AS rn
  FROM order_status WHERE status_timestamp IS NOT NULL) WHERE rn = 1
"""


#: What customers read for each status.
PROGRESS = {
    "placed": "received",
    "packed": "in preparation",
    "shipped": "on its way",
    "out_for_delivery": "on its way",
}


def order_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's latest status in the words of the customer's order page; other
    statuses read as they are."""
    return latest_order_status(spark, data_dir).na.replace(PROGRESS, subset=["order_status"]).select(
        "order_id", F.col("order_status").alias("progress"), F.timestamp_seconds("status_timestamp").alias("since")
    )


ORDER_PROGRESS_SQL = f"""
SELECT order_id, CASE order_status {" ".join(f"WHEN '{status}' THEN '{text}'" for status, text in PROGRESS.items())} ELSE order_status END AS progress,
       make_timestamp(status_timestamp * 1000000) AS since
FROM ({LATEST_ORDER_STATUS_SQL})
"""


def insert_new_orders(table: DataFrame, batch: DataFrame) -> DataFrame:
    """One file's insert-only merge: the file's rows for orders not yet in
    the table (all of them, repeats included) are appended."""
    return table.unionByName(insert_only(table, batch, ["order_id"]))


def orders_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed orders merged file by file with insert-only semantics, so a
    re-landed order is skipped.

    A file inserts exactly the rows of orders it is the first to carry, so
    all merges are computed in one job: each order's first file comes from
    a partial aggregate (a hot order costs one row per task), and a semi
    join on (order, file) keeps those rows; AQE can split a skewed join
    partition, which a window could not. Equal to applying
    ``insert_new_orders`` file by file."""
    feed = read_table(spark, data_dir, "order_feed")
    firsts = feed.groupBy("order_id").agg(F.min("arrival_file").alias("arrival_file"))
    inserted = feed.join(firsts, ["order_id", "arrival_file"], "left_semi")
    return publish(inserted.select(*feed.columns), scratch_dir(spark, "orders_insert_only"))


ORDERS_INSERT_ONLY_SQL = """
SELECT o.* FROM order_feed o
JOIN (SELECT order_id, MIN(arrival_file) AS first_file FROM order_feed GROUP BY order_id) f
  ON o.order_id = f.order_id AND o.arrival_file = f.first_file
"""


def notifications_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders into a table, then set the lower-case notification flag 'y'
    to 'Y'. Only buckets that hold such an order are rewritten."""
    table = KeyedTable(spark, scratch_dir(spark, "orders_table"), ORDER_FEED, ("order_id",))
    table.load(read_table(spark, data_dir, "order_feed"))
    lower = F.col("notifications") == F.lit("y")
    table.change(1, lower, lambda rows: update_where(rows, lower, {"notifications": F.lit("Y")}))
    return table.rows()


NOTIFICATIONS_UPDATE_SQL = """
SELECT order_id, order_timestamp, customer_id,
       CASE WHEN notifications = 'y' THEN 'Y' ELSE notifications END AS notifications, arrival_file
FROM order_feed
"""


def status_purge_bogus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the status rows into a table, then delete rows at or before the 2022
    cut-off (null times stay). The table is laid out by month, so only months with
    such rows are rewritten."""
    schema = T.StructType([*ORDER_STATUS.fields, T.StructField("month", T.DateType())])
    table = KeyedTable(spark, scratch_dir(spark, "status_table"), schema, ("month",))
    month = F.trunc(F.timestamp_seconds("status_timestamp"), "month")
    table.load(read_table(spark, data_dir, "order_status").withColumn("month", month))
    bogus = F.col("status_timestamp") <= F.lit(STATUS_TIME_CUTOFF)
    table.change(1, bogus, lambda rows: delete_where(rows, bogus))
    return table.rows().drop("month")


STATUS_PURGE_BOGUS_SQL = f"""
SELECT * FROM order_status WHERE NOT COALESCE(status_timestamp <= {STATUS_TIME_CUTOFF}, FALSE)
"""


def order_day_overwrite(spark: SparkSession, data_dir: str, day: str = "2023-02-15") -> DataFrame:
    """A date-partitioned order table where one day's partition is replaced
    by that day's distinct rows with a dynamic partition overwrite; other
    days are untouched."""
    path = scratch_dir(spark, "orders_by_day")
    feed = read_table(spark, data_dir, "order_feed")
    rows = feed.select(
        "order_id",
        "order_timestamp",
        "customer_id",
        "notifications",
        F.to_date(F.try_to_timestamp("order_timestamp", F.lit(ORDER_TIME_FORMAT))).alias("order_date"),
    )
    # a day is written by one task, or by several if it is large
    rows.hint("rebalance", "order_date").write.mode("overwrite").partitionBy("order_date").parquet(path)
    table = spark.read.parquet(path)
    replacement = table.where(F.col("order_date") == F.lit(day).cast("date")).distinct()
    replacement_path = scratch_dir(spark, "orders_day_batch")
    replacement.write.parquet(replacement_path)
    batch = spark.read.parquet(replacement_path)
    (
        batch.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("order_date")
        .parquet(path)
    )
    return spark.read.parquet(path).select(
        "order_id", "order_timestamp", "customer_id", "notifications", "order_date"
    )


ORDER_DAY_OVERWRITE_SQL = """
WITH t AS (SELECT order_id, order_timestamp, customer_id, notifications,
                  CAST(try_strptime(order_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS order_date FROM order_feed)
SELECT * FROM t WHERE order_date IS DISTINCT FROM DATE '2023-02-15'
UNION ALL
SELECT DISTINCT * FROM t WHERE order_date = DATE '2023-02-15'
"""


def orders_schema_evolution(spark: SparkSession, data_dir: str, channel: str = "web") -> DataFrame:
    """Append the last landed file's orders, tagged with a new ``channel``
    column, to a table holding the earlier files. Without evolution the
    append is refused and the table is unchanged; with it the table widens
    and earlier rows read the new column as null."""
    from lakeworks.operators.schema import SchemaMismatch

    feed = read_table(spark, data_dir, "order_feed")
    last = feed.agg(F.max("arrival_file")).first()[0]
    path = scratch_dir(spark, "orders_evolving")
    append_with_schema(spark, feed.where(F.col("arrival_file") != F.lit(last)), path)
    batch = feed.where(F.col("arrival_file") == F.lit(last)).withColumn("channel", F.lit(channel))
    try:
        append_with_schema(spark, batch, path, evolve=False)
    except SchemaMismatch:
        pass
    return append_with_schema(spark, batch, path, evolve=True)


ORDERS_SCHEMA_EVOLUTION_SQL = """
SELECT *, CASE WHEN arrival_file = (SELECT MAX(arrival_file) FROM order_feed) THEN 'web' END AS channel
FROM order_feed
"""


SUBSCRIBED_ORDER_EMAILS_SQL = """
WITH cur AS ({current})
SELECT o.customer_id, o.order_id, c.email FROM order_feed o JOIN cur c ON o.customer_id = c.customer_id
WHERE o.notifications = 'Y'
"""

EMAIL_UPDATES_SQL = f"""
WITH subs AS ({{subs}})
SELECT st.order_id, st.order_status, st.status_timestamp, subs.email
FROM order_status st JOIN subs ON st.order_id = subs.order_id
WHERE st.status_timestamp > {STATUS_TIME_CUTOFF}
"""


def _compose_sql() -> tuple[str, str]:
    from lakeworks.plans.customers import CUSTOMERS_CURRENT_SQL

    subs = SUBSCRIBED_ORDER_EMAILS_SQL.format(current=CUSTOMERS_CURRENT_SQL)
    return subs, EMAIL_UPDATES_SQL.format(subs=subs)


SUBSCRIBED_ORDER_EMAILS_SQL, EMAIL_UPDATES_SQL = _compose_sql()
