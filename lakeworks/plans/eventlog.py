"""The event log of the incremental pipelines, and the reports read from it:
rule totals, latest updates, operator actions, lineage edges and their
transitive closure.

Each pipeline appends events as it runs. Every landed file is an update: who
started it, its rows and its rule counts. Every run replaces the pipeline's
definitions: the tables that it wrote and what it read for each. Events are keyed by
pipeline and batch, so a replayed update replaces its own events and never doubles a
count.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.operators.quality import Rule
from lakeworks.session import checkpoint_root

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField(
            "origin",
            T.StructType(
                [
                    T.StructField("pipeline_name", T.StringType()),
                    T.StructField("update_id", T.StringType()),
                    T.StructField("dataset", T.StringType()),
                ]
            ),
        ),
        T.StructField("details", T.StringType()),
    ]
)

EXPECTATION = T.ArrayType(
    T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("dataset", T.StringType()),
            T.StructField("passed_records", T.LongType()),
            T.StructField("failed_records", T.LongType()),
        ]
    )
)
PROGRESS = T.StructType(
    [
        T.StructField(
            "flow_progress",
            T.StructType(
                [
                    T.StructField("status", T.StringType()),
                    T.StructField("metrics", T.StructType([T.StructField("num_output_rows", T.LongType())])),
                    T.StructField(
                        "data_quality",
                        T.StructType(
                            [
                                T.StructField("dropped_records", T.LongType()),
                                T.StructField("expectations", EXPECTATION),
                            ]
                        ),
                    ),
                ]
            ),
        )
    ]
)
DEFINITION = T.StructType(
    [
        T.StructField(
            "flow_definition",
            T.StructType(
                [
                    T.StructField("output_dataset", T.StringType()),
                    T.StructField("input_datasets", T.ArrayType(T.StringType())),
                ]
            ),
        )
    ]
)

def _event(kind: str, dataset: str | None, details: Column) -> Column:
    return F.struct(F.lit(kind).alias("event_type"), F.lit(dataset).cast("string").alias("dataset"), F.to_json(F.struct(details.alias(kind))).alias("details"))


def update_events(landed: DataFrame, pipeline: str, batch_id: int, dataset: str, rules: Sequence[Rule]) -> DataFrame:
    """The events of a batch of landed rows: each file (``_source_path``) is one
    update, with the number of its rows and of those that pass and fail each rule."""
    counts = landed.groupBy("_source_path").agg(F.count("*").alias("rows"), *[F.count_if(r.passed()).alias(f"passed_{i}") for i, r in enumerate(rules)])
    counts = counts.withColumn("number", F.row_number().over(Window.orderBy("_source_path")))  # one row for each landed file
    expectations = F.array(*[
        F.struct(F.lit(r.name).alias("name"), F.lit(dataset).alias("dataset"), F.col(f"passed_{i}").alias("passed_records"),
                 (F.col("rows") - F.col(f"passed_{i}")).alias("failed_records"))
        for i, r in enumerate(rules)
    ])
    progress = F.struct(F.lit("COMPLETED").alias("status"), F.struct(F.col("rows").alias("num_input_rows")).alias("metrics"),
                        F.struct(expectations.alias("expectations")).alias("data_quality"))
    user = landed.sparkSession.sparkContext.sparkUser()
    events = F.explode(F.array(
        _event("create_update", None, F.struct(F.lit(batch_id).alias("batch_id"), F.col("_source_path").alias("file"))),
        _event("user_action", None, F.struct(F.lit("START").alias("action"), F.lit(user).alias("user_name"))),
        _event("flow_progress", dataset, progress),
    )).alias("e")
    update = F.format_string(f"{pipeline}-{batch_id:06d}-%06d", "number").alias("update_id")
    return counts.select(update, events).select(
        F.concat_ws(":", "update_id", "e.event_type", F.coalesce("e.dataset", F.lit(""))).alias("id"), F.current_timestamp().alias("timestamp"), "e.event_type",
        F.struct(F.lit(pipeline).alias("pipeline_name"), "update_id", "e.dataset").alias("origin"), "e.details",
    )


def definition_events(spark: SparkSession, pipeline: str, inputs: Mapping[str, Sequence[str]]) -> DataFrame:
    """The tables that a run of a pipeline wrote, each with the tables it read."""
    now = dt.datetime.now(dt.timezone.utc)
    events = [
        (f"{pipeline}:flow_definition:{table}", now, "flow_definition", (pipeline, None, table),
         json.dumps({"flow_definition": {"output_dataset": table, "input_datasets": list(read)}}))
        for table, read in inputs.items()
    ]
    return spark.createDataFrame(events, EVENT_SCHEMA)


def quality_report(log: DataFrame, update: str | None = None) -> DataFrame:
    """Rule totals per dataset and rule over all updates (or one update)."""
    progress = log.where(F.col("event_type") == "flow_progress")
    if update is not None:
        progress = progress.where(F.col("origin.update_id") == F.lit(update))
    parsed = progress.select(F.from_json("details", PROGRESS).alias("d"))
    rows = parsed.select(F.explode("d.flow_progress.data_quality.expectations").alias("e"))
    return rows.groupBy(F.col("e.dataset").alias("dataset"), F.col("e.name").alias("rule")).agg(
        F.sum("e.passed_records").alias("passing_records"), F.sum("e.failed_records").alias("failing_records")
    )


def latest_updates(log: DataFrame) -> DataFrame:
    """Id and start time of the newest update of each pipeline."""
    newest = F.max(F.struct("timestamp", "origin.update_id")).alias("newest")
    started = log.where(F.col("event_type") == "create_update").groupBy("origin.pipeline_name").agg(newest)
    return started.select("pipeline_name", "newest.update_id", "newest.timestamp")


def operator_actions(log: DataFrame) -> DataFrame:
    """Time, action and user of every operator action."""
    return log.where(F.col("event_type") == "user_action").select(
        "timestamp",
        F.get_json_object("details", "$.user_action.action").alias("action"),
        F.get_json_object("details", "$.user_action.user_name").alias("user_name"),
        F.col("origin.update_id").alias("update_id"),
    )


def lineage(log: DataFrame) -> DataFrame:
    """Each dataset with its direct inputs, as the newest run of its pipeline read them."""
    parsed = log.where(F.col("event_type") == "flow_definition").select(F.from_json("details", DEFINITION).alias("d"))
    return parsed.select(
        F.col("d.flow_definition.output_dataset").alias("dataset"),
        F.explode("d.flow_definition.input_datasets").alias("input_dataset"),
    )


def transitive_sources(edges: DataFrame) -> DataFrame:
    """Every (dataset, source) pair reachable by following edges towards
    inputs, with the least number of edges. Breadth-first: each round joins
    the newest frontier to the edges and keeps pairs not seen before; it
    stops when a round finds nothing. The frontier and
    result are written and re-read each round so lineage stays short."""
    checkpoint_root(edges.sparkSession)
    step = edges.select(F.col("dataset"), F.col("input_dataset").alias("via")).distinct().cache()
    reached = step.select("dataset", F.col("via").alias("source"), F.lit(1).alias("depth")).checkpoint()
    frontier = reached
    for depth in count(2):
        nxt = (
            frontier.select("dataset", F.col("source").alias("mid"))
            .join(step.withColumnRenamed("dataset", "mid"), "mid")
            .select("dataset", F.col("via").alias("source"))
            .distinct()
            .join(reached.select("dataset", "source"), ["dataset", "source"], "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        nxt = nxt.checkpoint()
        if nxt.limit(1).count() == 0:
            break
        reached = reached.unionByName(nxt)
        reached = reached.checkpoint()
        frontier = nxt
    return reached.select("dataset", "source", F.col("depth").cast("int").alias("depth"))


def _quality_sql() -> str:
    from lakeworks.plans.customers import CUSTOMER_RULE_METRICS_SQL

    return f"""
SELECT dataset, rule, passed_records AS passing_records, failed_records AS failing_records
FROM ({CUSTOMER_RULE_METRICS_SQL})
UNION ALL
SELECT 'orders_silver', 'valid_date',
       COUNT(*) FILTER (WHERE COALESCE(try_strptime(order_timestamp, '%Y-%m-%d %H:%M:%S') > TIMESTAMP '2021-01-01', FALSE)),
       COUNT(*) FILTER (WHERE NOT COALESCE(try_strptime(order_timestamp, '%Y-%m-%d %H:%M:%S') > TIMESTAMP '2021-01-01', FALSE))
FROM order_feed
UNION ALL
SELECT 'status_silver', 'valid_timestamp',
       COUNT(*) FILTER (WHERE COALESCE(status_timestamp > 1640995200, FALSE)),
       COUNT(*) FILTER (WHERE NOT COALESCE(status_timestamp > 1640995200, FALSE))
FROM order_status
"""


UPDATE_QUALITY_REPORT_SQL = _quality_sql()

# What the order, customer, status and notification pipelines read.
LINEAGE_EDGES_SQL = """
SELECT * FROM (VALUES
  ('orders_silver', 'orders_bronze'), ('orders_by_date', 'orders_silver'),
  ('customers_bronze_clean', 'customers_bronze'), ('customers_silver', 'customers_bronze_clean'),
  ('customer_counts_state', 'customers_silver'), ('subscribed_order_emails_v', 'orders_silver'),
  ('subscribed_order_emails_v', 'customers_silver'), ('status_silver', 'status_bronze'),
  ('email_updates', 'status_silver'), ('email_updates', 'subscribed_order_emails_v')) AS t(dataset, input_dataset)
"""

LINEAGE_CLOSURE_SQL = f"""
WITH RECURSIVE e AS ({LINEAGE_EDGES_SQL}),
r(dataset, source, depth) AS (
  SELECT dataset, input_dataset, 1 FROM e
  UNION
  SELECT r.dataset, e.input_dataset, r.depth + 1 FROM r JOIN e ON r.source = e.dataset WHERE r.depth < 64)
SELECT dataset, source, CAST(MIN(depth) AS INTEGER) AS depth FROM r GROUP BY dataset, source
"""
