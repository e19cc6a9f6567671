"""What lies in each shop user's cart, from bus messages in any order.

The stored table holds what later messages may still change: each addition that no
removal has undone yet, the latest removal of each item and the latest purchase of
each user. A message that lands late is compared with these times, so it corrects
carts that are already written. Additions keep the key of their record, so a record
that is delivered again counts once, in whichever run it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.plans.messages import RECORD_KEY, decode_messages
from lakeworks.sources.tables import read_table

ADD, REMOVE, BUY = "add_item", "remove_item", "finalize"
CART_EVENT = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("at", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("line", T.IntegerType()),
])


def cart_events(messages: DataFrame) -> DataFrame:
    """One row per item that a message adds or removes, and one per purchase."""
    events = decode_messages(messages).select(*RECORD_KEY, "event.user_id", "event.event_name", F.col("event.event_timestamp").alias("at"), "event.items")
    listed = F.transform(F.filter("items", lambda i: i.item_id.isNotNull()), lambda i: F.struct(i.item_id.alias("item_id"), F.coalesce(i.quantity, F.lit(0)).alias("quantity")))
    whole_cart = F.array(F.struct(F.lit(None).cast("string").alias("item_id"), F.lit(0).cast("long").alias("quantity")))
    complete = F.col("user_id").isNotNull() & F.col("at").isNotNull()
    lines = F.when(complete, F.when(F.col("event_name") == BUY, whole_cart).otherwise(listed))
    return (
        # Filters move down to the text and parse it once for each condition, so there is only the one that drops most.
        events.where(F.col("event_name").isin(ADD, REMOVE, BUY))
        .select("*", F.posexplode(lines).alias("line", "item"))
        .select("user_id", "item.item_id", "event_name", "at", "item.quantity", *RECORD_KEY, "line")
    )


def merge_carts(stored: DataFrame, events: DataFrame) -> DataFrame:
    """The stored cart table with more events. Removals and purchases shrink to the
    latest of each, and additions up to that time go."""
    rows = stored.unionByName(events).distinct()
    bought = rows.where(F.col("event_name") == BUY).groupBy("user_id").agg(F.max("at").alias("at"))
    removed = rows.where(F.col("event_name") == REMOVE).groupBy("user_id", "item_id").agg(F.max("at").alias("at"))
    undone = F.greatest("bought", "removed")
    added = (
        rows.where(F.col("event_name") == ADD)
        .join(bought.withColumnRenamed("at", "bought"), "user_id", "left")
        .join(removed.withColumnRenamed("at", "removed"), ["user_id", "item_id"], "left")
        .where(undone.isNull() | (F.col("at") > undone)).select(*CART_EVENT.fieldNames())
    )
    return (
        added.unionByName(bought.withColumn("event_name", F.lit(BUY)), allowMissingColumns=True)
        .unionByName(removed.withColumn("event_name", F.lit(REMOVE)), allowMissingColumns=True)
    )


def carts(stored: DataFrame) -> DataFrame:
    """One row per user and item in a cart."""
    return stored.where(F.col("event_name") == ADD).groupBy("user_id", "item_id").agg(
        F.sum("quantity").alias("quantity"), F.timestamp_micros(F.max("at")).alias("last_added")
    )


def open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carts after all messages, computed at once."""
    return carts(merge_carts(spark.createDataFrame([], CART_EVENT), cart_events(read_table(spark, data_dir, "event_messages"))))


OPEN_CARTS_SQL = """
WITH m AS (SELECT decode(ANY_VALUE(value)) AS v FROM event_messages GROUP BY topic, partition, "offset"),
e AS (SELECT json_extract_string(v, '$.user_id') AS user_id, json_extract_string(v, '$.event_name') AS name,
             TRY_CAST(json_extract_string(v, '$.event_timestamp') AS BIGINT) AS ts, json_extract(v, '$.items[*]') AS items
      FROM m WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
i AS (SELECT user_id, name, ts, json_extract_string(item, '$.item_id') AS item_id,
             COALESCE(CAST(json_extract_string(item, '$.quantity') AS BIGINT), 0) AS quantity
      FROM (SELECT *, unnest(items) AS item FROM e WHERE name IN ('add_item', 'remove_item')))
SELECT user_id, item_id, CAST(SUM(quantity) AS BIGINT) AS quantity, make_timestamp(MAX(ts)) AS last_added
FROM i a WHERE name = 'add_item' AND user_id IS NOT NULL AND ts IS NOT NULL AND item_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM i r WHERE r.name = 'remove_item' AND r.user_id = a.user_id AND r.item_id = a.item_id AND r.ts >= a.ts)
  AND NOT EXISTS (SELECT 1 FROM e f WHERE f.name = 'finalize' AND f.user_id = a.user_id AND f.ts >= a.ts)
GROUP BY user_id, item_id
"""
