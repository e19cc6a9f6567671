import pytest

from lakeworks.plans import eventlog, orders, shop
from lakeworks.sources.published import published
from lakeworks.streaming import flows

from .oracle import assert_same, duck
from .test_streaming_flows import land

FLOWS = {"order_feed": flows.run_order_flow, "customer_feed": flows.run_customer_flow, "order_status": flows.run_status_flow}


def test_generated_date_matches_reference_sql(spark, sf001):
    assert_same(shop.purchases_generated_date(spark, sf001), duck(sf001), shop.PURCHASES_GENERATED_DATE_SQL)


def test_pipelines_log_their_updates(spark, sf0001, tmp_path):
    root, files = str(tmp_path / "flow"), {}
    for first, last in [(1, 1), (2, 99), (100, 101)]:  # the last run finds nothing new
        for feed, run in FLOWS.items():
            landing = str(tmp_path / feed)
            land(spark, sf0001, feed, landing, first, last)
            run(spark, landing, root)
            files[feed] = len(list((tmp_path / feed).rglob("part-*.json")))
        flows.run_notification_flow(spark, root)
    log, con = flows.event_log(spark, root), duck(sf0001)
    assert_same(eventlog.quality_report(log), con, eventlog.UPDATE_QUALITY_REPORT_SQL)
    assert_same(eventlog.lineage(log), con, eventlog.LINEAGE_EDGES_SQL)
    assert_same(eventlog.transitive_sources(eventlog.lineage(log)), con, eventlog.LINEAGE_CLOSURE_SQL)
    assert_same(published(spark, f"{root}/email_updates"), con, orders.EMAIL_UPDATES_SQL)
    # each landed file is one update
    assert log.where("event_type = 'create_update'").count() == sum(files.values())
    latest = {r["pipeline_name"]: r["update_id"] for r in eventlog.latest_updates(log).collect()}
    assert latest == {p: f"{p}-000001-{files[f] - 1:06d}" for p, f in (("orders", "order_feed"), ("customers", "customer_feed"), ("status", "order_status"))}
    actions = eventlog.operator_actions(log).collect()
    assert len(actions) == sum(files.values()) and {(r["action"], r["user_name"]) for r in actions} == {("START", spark.sparkContext.sparkUser())}


def test_lineage_follows_what_a_run_reads(spark, tmp_path):
    # Made-up tables for the test.
    root = str(tmp_path / "flow")
    for table in ("a", "b"):
        spark.range(3).write.parquet(f"{root}/{table}")
    a, b = spark.read.parquet(f"{root}/a"), spark.read.parquet(f"{root}/b")

    def edges(steps):
        run = flows.Run(spark, root, "made_up")
        for table, result in steps.items():
            run.publish(result, table)
        run.log()
        return {tuple(r) for r in eventlog.lineage(flows.event_log(spark, root)).collect()}

    assert edges({"c": a.join(b, "id"), "d": a}) == {("c", "a"), ("c", "b"), ("d", "a")}
    assert edges({"c": b}) == {("c", "b")}


def test_closure_on_a_chain_with_a_shortcut(spark):
    # Made-up edges for the test.
    edges = spark.createDataFrame([("c", "b"), ("b", "a"), ("c", "a"), ("d", "c")], "dataset string, input_dataset string")
    got = sorted(tuple(r) for r in eventlog.transitive_sources(edges).collect())
    assert got == [("b", "a", 1), ("c", "a", 1), ("c", "b", 1), ("d", "a", 2), ("d", "b", 2), ("d", "c", 1)]


def test_generated_column_rejects_wrong_value(spark, tmp_path):
    from pyspark.sql import functions as F

    from lakeworks.operators.generated import with_generated

    # Made-up rows for the test; the second carries a wrong date.
    df = spark.createDataFrame([(1, 86_400_000_000, "1970-01-02"), (2, 0, "1999-01-01")], "id int, ts bigint, d string")
    df = df.withColumn("d", F.to_date("d"))
    gen = {"d": F.to_date(F.timestamp_micros("ts"))}
    with pytest.raises(Exception, match="generated column d"):
        with_generated(df, gen).write.parquet(str(tmp_path / "bad"))
    assert not (tmp_path / "bad" / "_SUCCESS").exists()
    ok = with_generated(df.drop("d"), gen).orderBy("id").collect()
    assert [str(r["d"]) for r in ok] == ["1970-01-02", "1970-01-01"]
