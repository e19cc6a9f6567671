"""Tables that merge files as they land, in several runs, against reference SQL."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from lakeworks.operators.versioned import VersionedTable
from lakeworks.plans import fulfilment, orders, shop
from lakeworks.schemas import ORDER_FEED
from lakeworks.sources.tables import read_table
from lakeworks.streaming import flows, merges

from .oracle import assert_same, duck
from .test_streaming_flows import land, write_in_order


def board(spark, landing, path):
    return merges.open_order_board(spark, landing, read_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001", "order_feed"), path)


@pytest.mark.parametrize("feed,run,sql", [
    ("order_status", merges.latest_order_status, orders.LATEST_ORDER_STATUS_SQL),
    ("order_feed", merges.first_landed_orders, orders.ORDERS_INSERT_ONLY_SQL),
    ("order_status", board, fulfilment.OPEN_ORDER_BOARD_SQL),
], ids=["latest_order_status", "first_landed_orders", "open_order_board"])
def test_a_second_run_merges_only_new_files(spark, sf0001, tmp_path, feed, run, sql):
    landing, path = str(tmp_path / "landing"), str(tmp_path / "table")
    land(spark, sf0001, feed, landing, 1, 2)
    run(spark, landing, path)
    merged = set(os.listdir(f"{path}/_contents"))
    assert len([f for f in merged if f.endswith(".json")]) == 2  # one merge a file
    land(spark, sf0001, feed, landing, 3, 99)
    for _ in range(2):
        assert_same(run(spark, landing, path), duck(sf0001), sql)
    files = read_table(spark, sf0001, feed).select("arrival_file").distinct().count()
    assert len([f for f in os.listdir(f"{path}/_contents") if f.endswith(".json")]) == files


def latest_status(rows):
    latest = F.max(F.struct("status_timestamp", "arrival_file", "order_status"))
    return rows.where("status_timestamp is not null").groupBy("order_id").agg(latest.alias("latest"))


def first_landed(rows):
    first = Window.partitionBy("order_id")
    return rows.withColumn("first", F.min("arrival_file").over(first)).where("arrival_file = first").drop("first")


@pytest.mark.parametrize("feed,run,schema,expected", [
    ("order_status", board, fulfilment.BOARD, lambda landed: fulfilment.merge_board(orders.refine_status(landed))),
    ("order_feed", merges.first_landed_orders, ORDER_FEED, first_landed),
    ("order_status", merges.latest_order_status, orders.LATEST_STATUS, latest_status),
], ids=["open_order_board", "first_landed_orders", "latest_order_status"])
def test_one_job_merges_many_files_and_keeps_each_merge(spark, sf001, tmp_path, feed, run, schema, expected):
    landing, path = str(tmp_path / "landing"), str(tmp_path / "table")
    land(spark, sf001, feed, landing, 1, 99)
    run(spark, landing, path)
    assert len([f for f in os.listdir(path) if f.startswith("merge=")]) == 1
    rows = read_table(spark, sf001, feed)
    files = sorted(r[0] for r in rows.select("arrival_file").distinct().collect())
    table = VersionedTable(spark, path, schema, "order_id", merges.BUCKETS)
    assert len(table.versions()) == len(files) > 3
    for version in (0, 2, len(files) - 1):
        assertDataFrameEqual(table.rows(version), expected(rows.where(F.col("arrival_file") <= files[version])))


def test_spend_grows_by_days(spark, sf0001, tmp_path):
    landing, path = str(tmp_path / "landing"), str(tmp_path / "table")
    days = shop.daily_spend(spark, sf0001).withColumn("month_day", F.date_format("day", "MM-dd"))
    for wave in (F.col("day") < "2023-03-01", F.col("day") >= "2023-03-01"):
        write_in_order(days.where(wave), "month_day", landing)
        spend = merges.user_spend(spark, landing, path, files_per_merge=20)
    assert_same(spend, duck(sf0001), shop.USER_SPEND_UPSERT_SQL)


def test_one_job_adds_up_many_days(spark, sf0001, tmp_path):
    landing, path = str(tmp_path / "landing"), str(tmp_path / "table")
    days = shop.daily_spend(spark, sf0001).withColumn("landed_day", F.col("day").cast("string"))
    write_in_order(days, "landed_day", landing)
    assert_same(merges.user_spend(spark, landing, path), duck(sf0001), shop.USER_SPEND_UPSERT_SQL)
    assert len([f for f in os.listdir(path) if f.startswith("merge=")]) == 1
    landed = sorted(r[0] for r in days.select("day").distinct().collect())
    after = VersionedTable(spark, path, shop.SPEND, "email", merges.BUCKETS).rows(20)
    assert after.agg(F.sum("order_count")).first()[0] == days.where(F.col("day") <= landed[20]).count()


def test_customers_of_other_buckets_are_left_alone(spark, tmp_path):
    # Made-up customers for the test.
    def change(i, stamp):
        return (f"c{i}", "INSERT", str(stamp), "Ann", "ann@example.com", "1 Road", "Town", "CA", "90000", "file")

    def run(changes):
        spark.createDataFrame(changes, flows.CUSTOMER_FEED).write.mode("append").json(f"{tmp_path}/landing")
        return {r.customer_id: r.timestamp for r in flows.run_customer_flow(spark, f"{tmp_path}/landing", f"{tmp_path}/flow").collect()}

    files = lambda: {f: f.stat().st_mtime_ns for f in (tmp_path / "flow/customers_silver").rglob("*.parquet")}
    run([change(i, 5) for i in range(200)])
    before = files()
    assert len(before) == 16
    assert run([change(3, 7), change(4, 1)]) == {f"c{i}": "7" if i == 3 else "5" for i in range(200)}
    after = files()
    assert before.items() <= after.items() and len(after) - len(before) in (1, 2)


def test_late_patients_meet_earlier_readings(spark, sf0001, tmp_path):
    readings, patients, root = (str(tmp_path / p) for p in ("readings", "patients", "flow"))
    people = spark.read.parquet(f"{sf0001}/patients.parquet").withColumn("wave", F.pmod(F.hash("mrn"), F.lit(3)))
    for wave, (first, last) in enumerate([(1, 2), (3, 4), (5, 99)]):
        land(spark, sf0001, "recordings", readings, first, last)
        people.where(F.col("wave") == wave).drop("wave").write.mode("append").option("header", True).csv(patients)
        flows.run_readings_flow(spark, readings, patients, root)
    sql = """
        SELECT r.mrn, name, AVG(heartrate) AS avg_heartrate, CAST(make_timestamp(CAST(floor(time) AS BIGINT) * 1000000) AS DATE) AS date, COUNT(*) AS readings
        FROM recordings r JOIN patients p ON r.mrn = p.mrn WHERE heartrate > 0 GROUP BY ALL"""
    assert_same(flows.daily_means(spark, root), duck(sf0001), sql)
    assert not any("state" in folder for folder in os.listdir(f"{root}/_cp/recordings_enriched"))
