"""Incremental pipelines over landed files: raw ingest (bronze), rules and
change capture (silver), and recomputed results (gold).

Each stage is a Structured Streaming query with its own checkpoint and an
``availableNow`` trigger, so a scheduled run processes exactly the files
that landed since the last run and a restart after a stop resumes where it
left off. Micro-batch handlers write their outputs keyed by batch id
(dynamic partition overwrite), so a replayed batch replaces its own output
instead of adding to it. Recomputed results are published as new versions
of their table, so a reader never sees one half-written.

Every run logs, for each table that it wrote, the tables that it read, as the
streams and query plans report them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.operators.keyed import KeyedTable
from lakeworks.operators.quality import DROP, WARN, Rule, apply_rules
from lakeworks.plans import customers as cust
from lakeworks.plans import eventlog
from lakeworks.plans import orders as ords
from lakeworks.schemas import CUSTOMER_FEED, ORDER_FEED, ORDER_STATUS, PATIENT, RECORDING
from lakeworks.sources.published import publish
from lakeworks.streaming.ingest import file_stream, run_batches

PROVENANCE = [T.StructField("_load_time", T.TimestampType()), T.StructField("_source_path", T.StringType())]


def _write_keyed(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's output under ``batch_id=<id>``; a replay of
    the same batch replaces it."""
    _replace_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("long")), path, "batch_id")


def _replace_partitions(df: DataFrame, path: str, *by: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


@dataclass
class Run:
    """One run of a pipeline whose tables lie under ``root``. It notes the inputs
    of every table as it is written; ``log`` adds them to the event log."""

    spark: SparkSession
    root: str
    pipeline: str
    inputs: dict[str, list[str]] = field(default_factory=dict)

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def _note(self, table: str, files: list[str]) -> None:
        under = self.root.removeprefix("file:").rstrip("/") + "/"
        read = {unquote(f).partition(under)[2].split("/")[0] for f in files}
        self.inputs[table] = sorted(read - {"", table})

    def stream(self, source: DataFrame, handle, table: str) -> None:
        """Write ``table`` from the new batches of a stream."""
        self._note(table, run_batches(source, handle, os.path.join(self.root, "_cp", table)))

    def publish(self, result: DataFrame, table: str) -> DataFrame:
        """Replace ``table`` by a recomputed result."""
        self._note(table, result.inputFiles())
        return publish(result, self.path(table))

    def log(self) -> None:
        events = eventlog.definition_events(self.spark, self.pipeline, self.inputs)
        _write_keyed(events, self.path(f"event_log/part={self.pipeline}-definitions"), 0)


def event_log(spark: SparkSession, root: str) -> DataFrame:
    """The events of all pipelines that keep their tables under ``root``."""
    return spark.read.schema(eventlog.EVENT_SCHEMA).parquet(os.path.join(root, "event_log"))


def ingest(run: Run, landing_dir: str, schema: T.StructType, table: str, dataset: str, rules: list[Rule],
           fmt: str = "json", options: dict[str, str] | None = None) -> DataFrame:
    """Add newly landed files to a raw table, with load time and source. Each file
    is logged as one update, with its rule counts under ``dataset``, the table that
    applies the rules. Counts cover every landed row, also if a rule stops that
    table later. Returns the raw table as a stream. ``options`` such as
    maxFilesPerTrigger limit how much one batch takes in."""
    target = run.path(table)
    stored = T.StructType([*schema.fields, *PROVENANCE, T.StructField("batch_id", T.LongType())])

    def land(batch: DataFrame, batch_id: int) -> None:
        _write_keyed(batch, target, batch_id)
        landed = batch.sparkSession.read.schema(stored).parquet(target).where(F.col("batch_id") == batch_id)
        events = eventlog.update_events(landed, run.pipeline, batch_id, dataset, rules)
        _write_keyed(events, run.path(f"event_log/part={run.pipeline}-{table}"), batch_id)

    run.stream(file_stream(run.spark, landing_dir, schema, fmt, options), land, table)
    return run.spark.readStream.schema(stored).parquet(target)


def ingest_orders(spark: SparkSession, landing_dir: str, root: str, run: Run | None = None) -> DataFrame:
    return ingest(run or Run(spark, root, "orders"), landing_dir, ORDER_FEED, "orders_bronze", "orders_silver", ords.landed_order_rules())


def ingest_customers(spark: SparkSession, landing_dir: str, root: str, run: Run | None = None) -> DataFrame:
    return ingest(run or Run(spark, root, "customers"), landing_dir, CUSTOMER_FEED, "customers_bronze", cust.RULES_DATASET, cust.customer_rules())


def ingest_status(spark: SparkSession, landing_dir: str, root: str, run: Run | None = None) -> DataFrame:
    return ingest(run or Run(spark, root, "status"), landing_dir, ORDER_STATUS, "status_bronze", "status_silver", ords.status_rules())


def customer_state(spark: SparkSession, root: str) -> KeyedTable:
    """The latest change of every customer, deletes included."""
    return KeyedTable(spark, os.path.join(root, "customers_silver"), CUSTOMER_FEED, (cust.KEY,))


def current_customers(spark: SparkSession, root: str) -> DataFrame:
    return cust.current_from_state(customer_state(spark, root).rows())


def run_customer_flow(spark: SparkSession, landing_dir: str, root: str) -> DataFrame:
    """One update of the customer pipeline; returns the current customers.

    Change records are ingested with every value as text. The refining stage drops
    the rows that the drop rules reject (a missing key aborts it). Clean changes are
    merged into the stored latest changes, of which only the buckets that they fall
    into are read and rewritten. The latest change wins whenever it lands, so late
    files count and a replayed batch changes nothing."""
    run = Run(spark, root, "customers")
    bronze = ingest_customers(spark, landing_dir, root, run)

    def refine(batch: DataFrame, batch_id: int) -> None:
        clean = apply_rules(batch.select(*CUSTOMER_FEED.fieldNames()), cust.customer_rules())
        _write_keyed(clean, run.path("customers_bronze_clean"), batch_id)

    def capture(batch: DataFrame, batch_id: int) -> None:
        state.merge(batch_id, batch, lambda stored, changes: cust.capture_changes(stored.unionByName(changes)))

    state = customer_state(spark, root)
    run.stream(bronze, refine, "customers_bronze_clean")
    run.stream(spark.readStream.schema(CUSTOMER_FEED).parquet(run.path("customers_bronze_clean")).select(*CUSTOMER_FEED.fieldNames()), capture, "customers_silver")
    silver = current_customers(spark, root)
    run.publish(silver.groupBy("state").agg(F.count(F.lit(1)).alias("customer_count")), "customer_counts_state")
    run.log()
    return silver


def customer_rule_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts summed over every landed file of customer changes."""
    totals = eventlog.quality_report(event_log(spark, root)).where(F.col("dataset") == cust.RULES_DATASET)
    return totals.withColumnsRenamed({"passing_records": "passed_records", "failing_records": "failed_records"})


def run_order_flow(spark: SparkSession, landing_dir: str, root: str) -> DataFrame:
    """One update of the order pipeline; returns the daily counts.

    New order files are ingested raw; each batch is refined under the
    valid_date rule (a violation fails the batch before anything of it is
    written) into the silver table keyed by batch id; the daily counts are
    then recomputed from all of silver and overwritten."""
    run = Run(spark, root, "orders")
    bronze = ingest_orders(spark, landing_dir, root, run)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_keyed(ords.refine_orders(batch), run.path("orders_silver"), batch_id)

    run.stream(bronze, handle, "orders_silver")
    silver = spark.read.parquet(run.path("orders_silver")).drop("batch_id")
    daily = run.publish(ords.daily_orders(silver), "orders_by_date")
    run.log()
    return daily


def run_status_flow(spark: SparkSession, landing_dir: str, root: str) -> DataFrame:
    """One update of the status pipeline: raw ingest, then each batch's
    failing rows dropped on the way into silver."""
    run = Run(spark, root, "status")
    bronze = ingest_status(spark, landing_dir, root, run)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_keyed(ords.refine_status(batch), run.path("status_silver"), batch_id)

    run.stream(bronze, handle, "status_silver")
    run.log()
    return spark.read.parquet(run.path("status_silver")).drop("batch_id")


def run_notification_flow(spark: SparkSession, root: str) -> DataFrame:
    """One update of the notifications, from what the order, customer and status
    pipelines hold: the subscribers' emails, then the status changes to mail, which
    are returned."""
    run = Run(spark, root, "notifications")
    orders, status = (spark.read.parquet(run.path(t)).drop("batch_id") for t in ("orders_silver", "status_silver"))
    emails = run.publish(ords.subscriptions(orders, current_customers(spark, root)), "subscribed_order_emails_v")
    updates = run.publish(ords.status_emails(status, emails), "email_updates")
    run.log()
    return updates


def run_retail_flow(
    spark: SparkSession, orders_landing: str, customers_csv: str, root: str, city: str = "Los Angeles"
) -> DataFrame:
    """One update of the retail pipeline; returns the cleaned sales orders.

    The customer master is read as CSV with a header. New order files are
    ingested raw; each batch drops (and counts) orders without a number and
    is left-joined to the master as it is at that moment, so rows already
    written keep the customer values they were joined with. The per-city
    daily sales are recomputed from the cleaned orders after the update."""
    from lakeworks.plans.retail import clean_sales_orders, sales_by_city
    from lakeworks.schemas import RETAIL_CUSTOMER, RETAIL_ORDER

    run = Run(spark, root, "retail")
    master = spark.read.option("header", True).schema(RETAIL_CUSTOMER).csv(customers_csv)
    rules = [Rule("valid_order_number", F.col("order_number").isNotNull(), DROP)]
    bronze = ingest(run, orders_landing, RETAIL_ORDER, "retail_orders_bronze", "sales_orders_cleaned", rules)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_keyed(clean_sales_orders(batch, master), run.path("sales_orders_cleaned"), batch_id)

    run.stream(bronze, handle, "sales_orders_cleaned")
    cleaned = spark.read.parquet(run.path("sales_orders_cleaned")).drop("batch_id")
    run.publish(sales_by_city(cleaned, city), "city_sales")
    run.log()
    return cleaned


ENRICHED = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("mrn", T.LongType()),
    T.StructField("heartrate", T.DoubleType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("name", T.StringType()),
])
DAILY_SUMS = T.StructType([
    T.StructField("mrn", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("hr_sum", T.DoubleType()),
    T.StructField("hr_n", T.LongType()),
])


def run_readings_flow(spark: SparkSession, recordings_landing: str, patients_landing: str, root: str) -> DataFrame:
    """One update of the heart-rate pipeline; returns the daily averages.

    Readings (JSON) and patients (CSV with header) are ingested as they land and
    joined on mrn between the stored tables: new readings with all patients, then
    new patients with the readings that were there before. So a reading can wait
    for its patient for ever without being kept in streaming state.

    Results are stored by the batches that their reading and their patient came
    with. Joining two batches again replaces what they gave before, so a run that
    was lost half way neither loses nor doubles a pair. Daily sums are stored in the
    same way, and the daily means are recomputed from them."""
    run = Run(spark, root, "readings")
    rules = [Rule("positive_heartrate", F.col("heartrate") > 0, DROP)]
    earlier = _batches(spark, run.path("readings_bronze"))
    new_readings = ingest(run, recordings_landing, RECORDING, "readings_bronze", "recordings_enriched", rules)
    known = [Rule("valid_mrn", F.col("mrn").isNotNull(), WARN)]
    new_patients = ingest(run, patients_landing, PATIENT, "patients_bronze", "patients_bronze", known, "csv", {"header": "true"})

    def stored(table: str, schema: T.StructType, batch: str) -> DataFrame:
        rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(run.path(table))
        return rows.withColumnRenamed("batch_id", batch)

    def join(wanted: Column) -> None:
        readings = apply_rules(stored("readings_bronze", RECORDING, "readings_batch"), rules)
        pairs = readings.join(stored("patients_bronze", PATIENT, "patients_batch"), "mrn").where(wanted)
        time = F.timestamp_seconds(F.col("time").cast("bigint")).alias("time")
        _replace_partitions(pairs.select("device_id", "mrn", "heartrate", time, "name", *PAIR), run.path("recordings_enriched"), *PAIR)
        joined = _by_pair(spark, run.path("recordings_enriched"), ENRICHED).where(wanted)
        sums = joined.groupBy("mrn", "name", F.to_date("time").alias("date"), *PAIR).agg(F.sum("heartrate").alias("hr_sum"), F.count("*").alias("hr_n"))
        _replace_partitions(sums, run.path("daily_sums"), *PAIR)

    def batches(batch: DataFrame) -> list[int]:
        return [r[0] for r in batch.select("batch_id").distinct().collect()]

    def join_readings(batch: DataFrame, _: int) -> None:
        join(F.col("readings_batch").isin(batches(batch)))

    def join_patients(batch: DataFrame, _: int) -> None:
        if earlier:
            join(F.col("patients_batch").isin(batches(batch)) & (F.col("readings_batch") <= max(earlier)))

    run.stream(new_readings, join_readings, "recordings_enriched")
    run.stream(new_patients, join_patients, "late_patients")
    run.inputs["recordings_enriched"] = sorted({*run.inputs["recordings_enriched"], *run.inputs.pop("late_patients")})
    daily = run.publish(daily_means(spark, root).drop("readings"), "daily_patient_avg")
    run.log()
    return daily


PAIR = ("readings_batch", "patients_batch")


def _by_pair(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, *[T.StructField(c, T.LongType()) for c in PAIR]])).parquet(path)


def _batches(spark: SparkSession, path: str) -> list[int]:
    """The batches that a table keyed by batch id holds."""
    place = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "batch_id=*"))
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place)
    return [int(f.getPath().getName().partition("=")[2]) for f in found or []]


def daily_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean heart rate and number of joined readings per patient and day, over
    all that the heart-rate pipeline has processed."""
    return _by_pair(spark, os.path.join(root, "daily_sums"), DAILY_SUMS).groupBy("mrn", "name", "date").agg(
        (F.sum("hr_sum") / F.sum("hr_n")).alias("avg_heartrate"), F.sum("hr_n").alias("readings")
    ).select("mrn", "name", "avg_heartrate", "date", "readings")


def enriched_readings(spark: SparkSession, root: str) -> DataFrame:
    return _by_pair(spark, os.path.join(root, "recordings_enriched"), ENRICHED).drop(*PAIR)
