"""Raw message-bus records: decode, parse, path extraction, rescued fields
and per-user histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.messages import is_json, is_json_object, parse_event, value_text, with_rescued_fields
from lakeworks.schemas import WEB_EVENT
from lakeworks.session import scratch_dir
from lakeworks.sources.tables import read_table

RECORD_KEY = ["topic", "partition", "offset"]


def cart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the sorted distinct names of events that carried items and
    the sorted distinct item ids in them, straight from the raw bus records.

    Re-delivered copies need no de-duplication because the results are sets.
    Rows are exploded to (user, event, item) before grouping and the sets
    are combined map-side, so a hot user costs one small set per task."""
    messages = read_table(spark, data_dir, "event_messages")
    decoded = messages.select(value_text().alias("text")).where(is_json_object(F.col("text")))
    events = decoded.select(parse_event(F.col("text")).alias("e")).select("e.user_id", "e.event_name", "e.items")
    lines = events.where(F.col("user_id").isNotNull() & (F.size("items") > 0)).select(
        "user_id", "event_name", F.explode("items.item_id").alias("item_id")
    )
    return lines.groupBy("user_id").agg(
        F.sort_array(F.collect_set("event_name")).alias("event_history"),
        F.sort_array(F.collect_set("item_id")).alias("cart_history"),
    )


CART_HISTORY_SQL = """
WITH m AS (SELECT decode(value) AS v FROM event_messages),
     ok AS (SELECT v FROM m WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
     e AS (SELECT json_extract_string(v, '$.user_id') AS user_id, json_extract_string(v, '$.event_name') AS event_name,
                  json_array_length(v, '$.items') AS n_items,
                  json_extract_string(v, '$.items[*].item_id') AS item_ids FROM ok),
     lines AS (SELECT user_id, event_name, unnest(item_ids) AS item_id FROM e
               WHERE user_id IS NOT NULL AND n_items > 0)
SELECT user_id, list_sort(list_distinct(list(event_name))) AS event_history,
       list_sort(list_distinct(list(item_id))) AS cart_history
FROM lines GROUP BY user_id
"""


def message_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """A few nested fields pulled from each raw record by JSON path, without
    parsing the whole document into a struct. Malformed JSON gives nulls."""
    messages = read_table(spark, data_dir, "event_messages")
    text = F.when(is_json(value_text()), value_text())
    return messages.select(
        "partition",
        "offset",
        F.get_json_object(text, "$.user_id").alias("user_id"),
        F.get_json_object(text, "$.event_name").alias("event_name"),
        F.get_json_object(text, "$.geo.city").alias("city"),
        F.get_json_object(text, "$.ecommerce.purchase_revenue_in_usd").try_cast("double").alias("revenue"),
    )


MESSAGE_JSON_PATHS_SQL = """
WITH m AS (SELECT partition, "offset", decode(value) AS v FROM event_messages)
SELECT partition, "offset",
       CASE WHEN json_valid(v) THEN json_extract_string(v, '$.user_id') END AS user_id,
       CASE WHEN json_valid(v) THEN json_extract_string(v, '$.event_name') END AS event_name,
       CASE WHEN json_valid(v) THEN json_extract_string(v, '$.geo.city') END AS city,
       CASE WHEN json_valid(v) THEN TRY_CAST(json_extract_string(v, '$.ecommerce.purchase_revenue_in_usd') AS DOUBLE) END AS revenue
FROM m
"""


def decode_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct record with the raw text, a validity flag and
    the parsed event fields (null when malformed)."""
    text = value_text()
    decoded = messages.dropDuplicates(RECORD_KEY).select(
        *RECORD_KEY, "timestamp", text.alias("raw_text")
    )
    valid = is_json_object(F.col("raw_text"))
    return decoded.select(
        *RECORD_KEY,
        "timestamp",
        "raw_text",
        F.when(valid, F.lit("ok")).otherwise(F.lit("malformed")).alias("status"),
        F.when(valid, parse_event(F.col("raw_text"))).alias("event"),
    )


def messages_to_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed event rows from the bus records, once per (topic, partition,
    offset); malformed records go to a quarantine partition with their raw
    text and record key.

    One pass writes both: the output table is partitioned by ``status`` and
    readers of the typed events prune to ``status=ok``."""
    out_dir = out_dir or scratch_dir(spark, "messages_to_events")
    decoded = decode_messages(read_table(spark, data_dir, "event_messages"))
    staged = decoded.select(
        *[F.col("event")[f.name].alias(f.name) for f in WEB_EVENT.fields],
        *RECORD_KEY,
        F.timestamp_millis("timestamp").alias("bus_time"),
        F.when(F.col("status") == "malformed", F.col("raw_text")).alias("raw_text"),
        "status",
    )
    staged.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    events = spark.read.parquet(out_dir).where(F.col("status") == "ok")
    return events.select(*[f.name for f in WEB_EVENT.fields], *RECORD_KEY, "bus_time")


def quarantined_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The quarantine partition written by ``messages_to_events``."""
    return (
        spark.read.parquet(table_dir)
        .where(F.col("status") == "malformed")
        .select(*RECORD_KEY, "bus_time", "raw_text")
    )


def messages_rescued_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that do not fit the declared event layout, kept as a JSON object
    per record instead of being lost. Filtering comes before de-duplication
    so only the few records with rescued fields reach the shuffle."""
    messages = read_table(spark, data_dir, "event_messages")
    with_text = messages.select(*RECORD_KEY, value_text().alias("text"))
    rescued = with_rescued_fields(with_text, "text", "rescued_data")
    return rescued.where(F.col("rescued_data").isNotNull()).dropDuplicates(RECORD_KEY)

