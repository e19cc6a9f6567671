"""Queries without a fixed SQL answer: checked against brute-force Python,
exact counts within the stated tolerance, or a plain JSON parser."""

import json
import math
import os

from pyspark.sql import functions as F

from lakeworks.plans import clickstream, messages, shop

from .oracle import duck

LAYOUT = ["device", "ecommerce", "event_name", "event_previous_timestamp", "event_timestamp", "geo", "items",
          "traffic_source", "user_first_touch_timestamp", "user_id"]


def _records(spark, data_dir):
    rows = spark.read.parquet(os.path.join(data_dir, "event_messages.parquet")).collect()
    out = {}
    for r in rows:
        key = (r["topic"], r["partition"], r["offset"])
        try:
            doc = json.loads(bytes(r["value"]).decode("utf-8"))
        except ValueError:
            doc = None
        out[key] = (doc if isinstance(doc, dict) else None, r["timestamp"], bytes(r["value"]).decode("utf-8", "replace"))
    return out


def test_messages_to_events_once_per_record(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    records = _records(spark, data_dir)
    events = messages.messages_to_events(spark, data_dir)
    got = {(r["topic"], r["partition"], r["offset"]): r for r in events.collect()}
    valid = {k: v for k, v in records.items() if v[0] is not None}
    assert set(got) == set(valid)
    for key, (doc, ts, _) in list(valid.items())[:500]:
        row = got[key]
        assert row["user_id"] == doc.get("user_id")
        assert row["event_timestamp"] == doc.get("event_timestamp")
        assert row["bus_time"].timestamp() * 1000 == ts
        assert [i["item_id"] for i in row["items"] or []] == [i["item_id"] for i in doc.get("items") or []]
        assert row["ecommerce"]["purchase_revenue_in_usd"] == (doc.get("ecommerce") or {}).get("purchase_revenue_in_usd")


def test_malformed_records_are_quarantined(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.1")
    records = _records(spark, data_dir)
    out = str(tmp_path / "events")
    messages.messages_to_events(spark, data_dir, out_dir=out)
    bad = messages.quarantined_messages(spark, out).collect()
    expected = {k for k, v in records.items() if v[0] is None}
    assert expected and {(r["topic"], r["partition"], r["offset"]) for r in bad} == expected
    assert all(r["raw_text"] for r in bad)


def test_rescued_fields_match_a_plain_parser(spark, sf001):
    records = _records(spark, sf001)
    got = {(r["topic"], r["partition"], r["offset"]): json.loads(r["rescued_data"])
           for r in messages.messages_rescued_fields(spark, sf001).collect()}
    want = {}
    for key, (doc, _, _) in records.items():
        if doc is None:
            continue
        extra = {k: v for k, v in doc.items() if k not in LAYOUT}
        if extra:
            want[key] = extra
    assert got == want


def test_rescued_fields_flag_ill_typed_values(spark):
    from lakeworks.functions.messages import with_rescued_fields

    # Made-up bus payloads for the test.
    df = spark.createDataFrame(
        [('{"user_id":"u","event_timestamp":"soon","x":[1,2]}',), ('{"user_id":"u","event_timestamp":12}',), ("{bad",)],
        "text string",
    )
    got = [r[0] for r in with_rescued_fields(df, "text", "rescued").select("rescued").collect()]
    assert json.loads(got[0]) == {"event_timestamp": "soon", "x": [1, 2]}
    assert got[1] is None and got[2] is None


def test_event_sample_is_repeatable_and_in_bounds(spark, sf001):
    n = duck(sf001).sql("SELECT COUNT(*) FROM web_events").fetchall()[0][0]
    f = 0.1
    a = clickstream.event_sample(spark, sf001, fraction=f, seed=7)
    b = clickstream.event_sample(spark, sf001, fraction=f, seed=7)
    rows_a = sorted(map(str, a.collect()))
    assert rows_a == sorted(map(str, b.collect()))
    assert abs(len(rows_a) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    assert a.columns == spark.read.parquet(os.path.join(sf001, "web_events.parquet")).columns


def test_daily_unique_users_within_tolerance(spark, sf001):
    exact = dict(duck(sf001).sql(clickstream.DAILY_UNIQUE_USERS_EXACT_SQL).fetchall())
    got = {r["event_date"]: r["approx_users"] for r in clickstream.daily_unique_users_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_purchase_revenue_summary(spark, sf001):
    con = duck(sf001)
    got = {r["statistic"]: r for r in shop.purchase_revenue_summary(spark, sf001).collect()}
    assert list(got) == ["count", "mean", "stddev", "min", "25%", "50%", "75%", "max"]
    for col in ["purchase_revenue_in_usd", "total_item_quantity"]:
        values = sorted(v for (v,) in con.sql(f"SELECT {col} FROM purchases WHERE {col} IS NOT NULL").fetchall())
        n = len(values)
        mean = sum(values) / n
        sd = math.sqrt(sum((v - mean) ** 2 for v in values) / (n - 1))
        for stat, exact in [("count", n), ("mean", mean), ("stddev", sd), ("min", values[0]), ("max", values[-1])]:
            assert math.isclose(got[stat][col], exact, rel_tol=1e-9)
        for stat, q in [("25%", 0.25), ("50%", 0.5), ("75%", 0.75)]:
            v = got[stat][col]
            assert v in values
            ranks = [i for i, x in enumerate(values) if x == v]
            target = q * (n - 1)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_device_events_newest_first(spark, sf001):
    rows = clickstream.device_events(spark, sf001).collect()
    ts = [r["event_timestamp"] for r in rows]
    assert ts == sorted(ts, reverse=True)
    n = duck(sf001).sql("SELECT COUNT(*) FROM web_events WHERE device = 'macOS'").fetchall()[0][0]
    assert len(rows) == n


def test_label_udfs_agree_with_sql_function(spark, sf001):
    from lakeworks.functions.labels import register_sale_label, sale_label_pandas, sale_label_udf

    fn = register_sale_label(spark)
    items = spark.read.parquet(os.path.join(sf001, "purchases.parquet")).select(F.explode("items").alias("i"))
    out = items.select(
        F.expr(f"{fn}(i.item_name, i.price_in_usd)").alias("sql"),
        sale_label_udf("i.item_name", "i.price_in_usd").alias("row"),
        sale_label_pandas("i.item_name", "i.price_in_usd").alias("arrow"),
    )
    assert out.where(~F.col("sql").eqNullSafe(F.col("row")) | ~F.col("sql").eqNullSafe(F.col("arrow"))).count() == 0
