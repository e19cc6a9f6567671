"""The streaming pipelines give the batch results, however the landed
files are split into runs, and a rerun with nothing new changes nothing."""

import glob
import os
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeworks.plans import customers, orders
from lakeworks.sources.published import published
from lakeworks.streaming import flows
from lakeworks.streaming.ingest import copy_new_files
from lakeworks.schemas import ORDER_STATUS

from .oracle import assert_same, duck


def write_in_order(rows, by, landing):
    """Write one JSON file for each value of ``by``; streams take files in order of their time."""
    before = set(glob.glob(f"{landing}/{by}=*/part-*"))
    rows.repartition(by).write.mode("append").partitionBy(by).json(landing)
    new = sorted(set(glob.glob(f"{landing}/{by}=*/part-*")) - before)
    now = time.time()
    for i, file in enumerate(new):
        os.utime(file, (now, now + (i - len(new)) / 100))


def land(spark, data_dir, table, landing, lo, hi):
    """Write files lo..hi (1-based, landing order) of a feed as JSON."""
    feed = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
    files = feed.select("arrival_file").distinct().withColumn("i", F.row_number().over(Window.orderBy("arrival_file")))
    chosen = files.where((F.col("i") >= lo) & (F.col("i") <= hi))
    rows = feed.join(chosen, "arrival_file", "left_semi")
    write_in_order(rows, "arrival_file", landing)


def test_customer_flow_in_runs_equals_batch(spark, sf0001, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "flow")
    land(spark, sf0001, "customer_feed", landing, 1, 2)
    flows.run_customer_flow(spark, landing, root)
    land(spark, sf0001, "customer_feed", landing, 3, 99)
    current = flows.run_customer_flow(spark, landing, root)
    con = duck(sf0001)
    assert_same(current, con, customers.CUSTOMERS_CURRENT_SQL)
    rerun = flows.run_customer_flow(spark, landing, root)
    assert_same(rerun, con, customers.CUSTOMERS_CURRENT_SQL)
    assert_same(flows.customer_rule_totals(spark, root), con, customers.CUSTOMER_RULE_METRICS_SQL)
    by_state = published(spark, os.path.join(root, "customer_counts_state"))
    assert_same(by_state, con, customers.CUSTOMERS_BY_STATE_SQL)


def test_order_flow_restart_reads_only_new_files(spark, sf0001, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "flow")
    land(spark, sf0001, "order_feed", landing, 1, 1)
    flows.run_order_flow(spark, landing, root)
    land(spark, sf0001, "order_feed", landing, 2, 99)
    daily = flows.run_order_flow(spark, landing, root)
    daily = flows.run_order_flow(spark, landing, root)
    assert_same(daily, duck(sf0001), orders.ORDERS_BY_DATE_SQL)
    bronze = spark.read.parquet(os.path.join(root, "orders_bronze"))
    assert bronze.count() == spark.read.parquet(os.path.join(sf0001, "order_feed.parquet")).count()
    assert bronze.where(F.col("_source_path").isNull() | F.col("_load_time").isNull()).count() == 0


def test_status_flow(spark, sf0001, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "flow")
    land(spark, sf0001, "order_status", landing, 1, 99)
    silver = flows.run_status_flow(spark, landing, root)
    assert_same(silver, duck(sf0001), orders.STATUS_SILVER_SQL)


def test_copy_new_files_twice_adds_nothing(spark, sf0001, tmp_path):
    landing, target, cp = (str(tmp_path / p) for p in ("landing", "t", "cp"))
    land(spark, sf0001, "order_status", landing, 1, 99)
    once = copy_new_files(spark, landing, ORDER_STATUS, target, cp).count()
    twice = copy_new_files(spark, landing, ORDER_STATUS, target, cp).count()
    assert once == twice == spark.read.parquet(os.path.join(sf0001, "order_status.parquet")).count()


def test_retail_flow_equals_batch(spark, sf0001, tmp_path):
    from lakeworks.plans import retail

    landing, root, csv = str(tmp_path / "landing"), str(tmp_path / "flow"), str(tmp_path / "customers_csv")
    master = spark.read.parquet(os.path.join(sf0001, "retail_customers.parquet"))
    master.write.options(header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(csv)
    land(spark, sf0001, "retail_orders", landing, 1, 1)
    flows.run_retail_flow(spark, landing, csv, root)
    land(spark, sf0001, "retail_orders", landing, 2, 99)
    cleaned = flows.run_retail_flow(spark, landing, csv, root)
    con = duck(sf0001)
    assert_same(cleaned.select(*retail.sales_orders_cleaned(spark, sf0001).columns), con, retail.SALES_ORDERS_CLEANED_SQL)
    assert_same(published(spark, os.path.join(root, "city_sales")), con, retail.CITY_SALES_SQL)


def test_hinted_schema_on_a_tiny_landing(spark, tmp_path):
    from pyspark.sql import types as T

    from lakeworks.streaming.ingest import hinted_schema

    folder = tmp_path / "one"
    folder.mkdir()
    # A made-up single reading for the test: a 10% sample may hold no record.
    (folder / "r.json").write_text('{"device_id": 1, "mrn": 2, "heartrate": 70.5, "time": 5}\n')
    schema = hinted_schema(spark, str(folder), "json", {"time": T.DoubleType(), "note": T.StringType()})
    assert schema["time"].dataType == T.DoubleType()
    assert set(schema.fieldNames()) == {"device_id", "mrn", "heartrate", "time", "note"}
