"""Order status over time: how long each stage takes, and the open orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.plans.orders import STATUS_TIME_CUTOFF, status_silver
from lakeworks.sources.tables import read_table

STAGES = ["placed", "packed", "shipped", "out_for_delivery", "delivered"]


def fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, mean and 90th percentile of the hours that orders take from one
    status to the next, per day of order.

    The percentile is exact: durations are counted per second and summed up in
    order, so a day's orders are never gathered in memory."""
    orders = status_silver(spark, data_dir).groupBy("order_id").agg(
        *[F.min(F.when(F.col("order_status") == s, F.col("status_timestamp"))).alias(s) for s in STAGES]
    )
    stages = F.array(*[
        F.struct(F.lit(a).alias("from_status"), F.lit(b).alias("to_status"), (F.col(b) - F.col(a)).alias("seconds"))
        for a, b in zip(STAGES, STAGES[1:])
    ])
    counted = (
        orders.where("placed is not null")
        .select(F.timestamp_seconds("placed").cast("date").alias("placed_date"), F.inline(stages)).where("seconds is not null")
        .groupBy("placed_date", "from_status", "to_status", "seconds").agg(F.count("*").alias("n"))
    )
    group = Window.partitionBy("placed_date", "from_status", "to_status")
    return (
        counted.withColumn("up_to", F.sum("n").over(group.orderBy("seconds"))).withColumn("all", F.sum("n").over(group))
        .groupBy("placed_date", "from_status", "to_status").agg(
            F.sum("n").alias("orders"),
            (F.sum(F.col("seconds") * F.col("n")) / F.sum("n") / 3600).alias("mean_hours"),
            (F.min(F.when(F.col("up_to") * 10 >= F.col("all") * 9, F.col("seconds"))) / 3600).alias("p90_hours"),
        )
    )


FULFILMENT_TIMES_SQL = f"""
WITH e AS (SELECT order_id, order_status, MIN(status_timestamp) AS at FROM order_status
           WHERE status_timestamp > {STATUS_TIME_CUTOFF} GROUP BY ALL),
steps(a, b) AS (VALUES ('placed', 'packed'), ('packed', 'shipped'), ('shipped', 'out_for_delivery'), ('out_for_delivery', 'delivered')),
d AS (SELECT CAST(make_timestamp(p.at * 1000000) AS DATE) AS placed_date, a AS from_status, b AS to_status, (y.at - x.at) / 3600 AS hours
      FROM steps JOIN e x ON x.order_status = a JOIN e y ON y.order_status = b AND y.order_id = x.order_id
      JOIN e p ON p.order_id = x.order_id AND p.order_status = 'placed')
SELECT placed_date, from_status, to_status, COUNT(*) AS orders, AVG(hours) AS mean_hours, quantile_disc(hours, 0.9) AS p90_hours
FROM d GROUP BY ALL
"""

CLOSED = ["delivered", "canceled"]

BOARD = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("closed", T.BooleanType()),
    T.StructField("latest", T.StructType([T.StructField("status_timestamp", T.LongType()), T.StructField("order_status", T.StringType())])),
    T.StructField("first", T.LongType()),
])


def board_changes(status: DataFrame, *more: str) -> DataFrame:
    """Status rows as changes of the board, with ``more`` of their columns."""
    change = F.struct("status_timestamp", "order_status")
    return status.select(
        "order_id", F.col("order_status").isin(CLOSED).alias("closed"), change.alias("latest"), F.col("status_timestamp").alias("first"), *more
    )


def board_state() -> dict[str, Column]:
    """What the board holds of an order: whether it was ever closed, its latest
    change and its first time. Closed orders stay in it, so a late change never
    reopens one; files may land in any order or twice."""
    return {"closed": F.max("closed"), "latest": F.max("latest"), "first": F.min("first")}


def merge_board(status: DataFrame, board: DataFrame | None = None) -> DataFrame:
    """The stored board after some more status rows."""
    rows = board_changes(status)
    rows = rows if board is None else board.unionByName(rows)
    return rows.groupBy("order_id").agg(*[value.alias(name) for name, value in board_state().items()])


def open_orders(board: DataFrame, orders: DataFrame) -> DataFrame:
    """What readers of the board see: open orders and their customer. Both grow with
    the shop, so neither is broadcast."""
    customers = orders.where("customer_id is not null").groupBy("order_id").agg(F.max("customer_id").alias("customer_id"))
    return board.where("not closed").join(customers.hint("merge"), "order_id", "left").select(
        "order_id", "customer_id", "latest.order_status", "latest.status_timestamp", F.timestamp_seconds("first").alias("open_since")
    )


def open_order_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order that is neither delivered nor canceled."""
    return open_orders(merge_board(status_silver(spark, data_dir)), read_table(spark, data_dir, "order_feed"))


OPEN_ORDER_BOARD_SQL = f"""
WITH s AS (SELECT * FROM order_status WHERE status_timestamp > {STATUS_TIME_CUTOFF}),
l AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY status_timestamp DESC, order_status DESC) AS rn,
             MIN(status_timestamp) OVER (PARTITION BY order_id) AS first FROM s),
c AS (SELECT order_id, MAX(customer_id) AS customer_id FROM order_feed GROUP BY order_id)
SELECT l.order_id, customer_id, order_status, status_timestamp, make_timestamp(first * 1000000) AS open_since
FROM l LEFT JOIN c ON l.order_id = c.order_id
WHERE rn = 1 AND l.order_id NOT IN (SELECT order_id FROM s WHERE order_status IN ('delivered', 'canceled'))
"""
