"""Landed feeds: records without their counterpart, and how late records land."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.plans.customers import sequence_number
from lakeworks.plans.orders import ORDER_TIME_FORMAT, STATUS_TIME_CUTOFF
from lakeworks.sources.tables import read_table


def status_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status rows whose order never arrived in the order feed (anti join on
    order id; only the feed's key column is read)."""
    status = read_table(spark, data_dir, "order_status")
    orders = read_table(spark, data_dir, "order_feed").select("order_id")
    return status.join(orders, "order_id", "left_anti").select(
        "order_id", "order_status", "status_timestamp", "arrival_file"
    )


STATUS_ORPHANS_SQL = """
SELECT s.* FROM order_status s WHERE NOT EXISTS (SELECT 1 FROM order_feed o WHERE o.order_id = s.order_id)
"""


#: Waiting times to compare, in hours.
WAITS = [1, 24, 72, 168]


def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each feed and waiting time, how many rows land too late: their time is
    further behind the newest time of all earlier files than a job would wait.

    Only one row per file is sorted; rows are compared with their file's figure."""
    times = {
        "order_feed": F.unix_timestamp(F.try_to_timestamp("order_timestamp", F.lit(ORDER_TIME_FORMAT))),
        "customer_feed": sequence_number(),
        "order_status": F.when(F.col("status_timestamp") > STATUS_TIME_CUTOFF, F.col("status_timestamp")),
        "retail_orders": F.col("order_datetime").try_cast("double"),
        "recordings": F.col("time"),
    }
    feeds = [read_table(spark, data_dir, name).select(F.lit(name).alias("feed"), "arrival_file", time.cast("double").alias("at")) for name, time in times.items()]
    rows = reduce(DataFrame.union, feeds).where(F.col("at").isNotNull() & ~F.isnan("at"))
    before = Window.partitionBy("feed").orderBy("arrival_file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("feed", "arrival_file").agg(F.max("at").alias("newest")).withColumn("newest", F.max("newest").over(before))
    delay = F.col("newest") - F.col("at")
    counts = rows.join(files, ["feed", "arrival_file"]).groupBy("feed").agg(
        F.count("*").alias("total"), *[F.count_if(delay > hours * 3600).alias(f"late_{hours}") for hours in WAITS]
    )
    every = spark.createDataFrame([(name,) for name in times], "feed string").join(counts, "feed", "left").na.fill(0)
    lines = F.inline(F.array(*[F.struct(F.lit(h).alias("wait_hours"), F.col("total").alias("total_rows"), F.col(f"late_{h}").alias("late_rows")) for h in WAITS]))
    return every.select("feed", lines).withColumn("late_share", F.try_divide("late_rows", "total_rows"))


LANDING_DELAYS_SQL = f"""
WITH r AS (
  SELECT 'order_feed' AS feed, arrival_file, epoch(try_strptime(order_timestamp, '%Y-%m-%d %H:%M:%S')) AS ts FROM order_feed
  UNION ALL SELECT 'customer_feed', arrival_file, TRY_CAST(timestamp AS DOUBLE) FROM customer_feed
  UNION ALL SELECT 'order_status', arrival_file, status_timestamp FROM order_status WHERE status_timestamp > {STATUS_TIME_CUTOFF}
  UNION ALL SELECT 'retail_orders', arrival_file, TRY_CAST(order_datetime AS DOUBLE) FROM retail_orders
  UNION ALL SELECT 'recordings', arrival_file, time FROM recordings),
d AS (SELECT feed, MAX(ts) OVER (PARTITION BY feed ORDER BY arrival_file RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) - ts AS delay
      FROM r WHERE ts IS NOT NULL)
SELECT feed, CAST(h AS INTEGER) AS wait_hours, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE delay > h * 3600) AS late_rows,
       COUNT(*) FILTER (WHERE delay > h * 3600) / COUNT(*) AS late_share
FROM d, (SELECT unnest({WAITS}) AS h) GROUP BY feed, h
"""
