"""Delays, carts, erasure and attribution against their reference SQL; forecasts
against what then happened."""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeworks.plans import carts, customer_history, feeds, forecasts, journeys
from lakeworks.plans.retail import product_sales
from lakeworks.schemas import CUSTOMER_FEED, EVENT_MESSAGE
from lakeworks.sources.tables import read_table
from lakeworks.streaming import merges

from .oracle import assert_same, duck

CASES = [
    (feeds.landing_delays, feeds.LANDING_DELAYS_SQL),
    (carts.open_carts, carts.OPEN_CARTS_SQL),
    (customer_history.customer_erasure, customer_history.CUSTOMER_ERASURE_SQL),
    (journeys.revenue_attribution, journeys.REVENUE_ATTRIBUTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, fn, sql):
    data_dir = os.path.join(data_root, folder)
    assert assert_same(fn(spark, data_dir), duck(data_dir), sql) > 0


def test_carts_from_messages_in_three_runs(spark, odd_dir, tmp_path):
    messages = read_table(spark, odd_dir, "event_messages")
    landing, path = f"{tmp_path}/landing", f"{tmp_path}/table"
    for part in (2, 0, 1):
        wave = messages.where(F.pmod("offset", F.lit(3)) == part)
        if part == 1:  # records of the first run are delivered again
            wave = wave.union(messages.where(F.pmod("offset", F.lit(3)) == 2))
        wave.write.mode("append").parquet(landing)
        found = merges.open_carts(spark, landing, path)
    assert_same(found, duck(odd_dir), carts.OPEN_CARTS_SQL)


def test_late_removals_and_late_additions(spark):
    # Made-up cart events for the test: (item, event, time, quantity).
    def events(*rows):
        return spark.createDataFrame([("u", i, e, t, q, "t", 0, t * 10 + len(e), 0) for i, e, t, q in rows], carts.CART_EVENT)

    table = carts.merge_carts(spark.createDataFrame([], carts.CART_EVENT), events(("a", "add_item", 5, 2), ("a", "add_item", 9, 1), ("b", "add_item", 5, 4)))
    table = carts.merge_carts(table, events(("a", "remove_item", 5, 1)))  # takes out the addition of the same time
    assert {(r.item_id, r.quantity) for r in carts.carts(table).collect()} == {("a", 1), ("b", 4)}
    table = carts.merge_carts(table, events((None, "finalize", 6, 0), ("a", "add_item", 4, 7), ("b", "add_item", 7, 3)))
    assert {(r.item_id, r.quantity) for r in carts.carts(table).collect()} == {("a", 1), ("b", 3)}


def test_only_complete_cart_events_count_and_others_are_parsed_once(spark):
    # Made-up messages for the test; the last record comes twice.
    texts = [
        '{"user_id":"u","event_name":"add_item","event_timestamp":1,"items":[{"item_id":"a"},{"quantity":2},{"item_id":"b","quantity":3}]}',
        '{"user_id":"u","event_name":"finalize","event_timestamp":2}', '{"user_id":"u","event_name":"remove_item","event_timestamp":3,"items":[]}',
        '{"event_name":"finalize","event_timestamp":4}', '{"user_id":"u","event_name":"finalize"}', '{"user_id":"u","event_timestamp":6}',
        '{"user_id":"u","event_name":"main","event_timestamp":7,"items":[{"item_id":"a"}]}', '{"user_id":"u","event_name":"finalize","event_timestamp":8} x', None, "",
        ' {"user_id":"v","event_name":"remove_item","event_timestamp":9,"items":[{"item_id":"a","quantity":1}]}',
    ]
    rows = [(None, i, 0, i, "t", None if text is None else text.encode()) for i, text in enumerate(texts)]
    found = carts.cart_events(spark.createDataFrame([*rows, rows[-1]], EVENT_MESSAGE))
    assert {(r.user_id, r.item_id, r.event_name, r.at, r.quantity, r.line) for r in found.collect()} == {
        ("u", "a", "add_item", 1, 0, 0), ("u", "b", "add_item", 1, 3, 1), ("u", None, "finalize", 2, 0, 0), ("v", "a", "remove_item", 9, 1, 0)}
    assert found.count() == 4
    # once to see which events concern carts, once more for these
    assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 2


def test_erased_customers_are_in_no_version(spark, tmp_path):
    # Made-up customers for the test: b is deleted, c comes back, a stays.
    def change(key, operation, time, file):
        details = (None,) * 6 if operation == "DELETE" else ("Ann", "ann@example.com", "1 Road", "Town", "CA", "90000")
        return (key, operation, str(time), *details, file)

    rows = [change("a", "INSERT", 1, "f1"), change("b", "INSERT", 1, "f1"), change("c", "INSERT", 1, "f1"), change("b", "UPDATE", 2, "f2"),
            change("c", "DELETE", 2, "f2"), change("b", "DELETE", 3, "f3"), change("c", "INSERT", 3, "f3")]
    feed = spark.createDataFrame(rows, CUSTOMER_FEED)
    feed.write.parquet(f"{tmp_path}/customer_feed.parquet")
    history = customer_history.build_history(spark, str(tmp_path))
    erased = customer_history.deleted_customers(feed)
    assert [r[0] for r in erased.collect()] == ["b"]
    after = history.erase(erased, "customer_id", f"{tmp_path}/after")
    for version in range(4):
        left = {tuple(r) for r in history.snapshot(version).where("customer_id <> 'b'").collect()}
        assert {tuple(r) for r in after.snapshot(version).collect()} == left
        assert after.versions.where(F.col("version") == version).first()["num_rows"] == len(left)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_week(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    sales = product_sales(spark, data_dir).groupBy("item_id", F.to_date("at").alias("day")).agg(F.sum("units").alias("units")).where("day is not null").toPandas()
    as_of = max(sales.day) - dt.timedelta(days=28)
    sold = {(r.item_id, r.day): r.units for r in sales.itertuples()}
    units = lambda item, start: sum(sold.get((item, start + dt.timedelta(days=d)), 0) for d in range(7))
    found = forecasts.demand_forecast(spark, data_dir, as_of).collect()
    assert len(found) == 4 * read_table(spark, data_dir, "products").count()
    assert {(r.week_start - as_of).days for r in found} == {1, 8, 15, 22}
    error = sum(abs(r.expected_units - units(r.item_id, r.week_start)) for r in found)
    assert error <= sum(abs(units(r.item_id, as_of - dt.timedelta(days=6)) - units(r.item_id, r.week_start)) for r in found)


def test_repeat_scores_hold_on_the_next_month(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    latest = read_table(spark, data_dir, "purchases").agg(F.timestamp_micros(F.max("transaction_timestamp"))).first()[0]
    as_of = latest - dt.timedelta(days=30)
    again = read_table(spark, data_dir, "purchases").where(F.timestamp_micros("transaction_timestamp") > F.lit(as_of)).select("email").distinct().withColumn("again", F.lit(1))
    scores = forecasts.repeat_purchase_scores(spark, data_dir, as_of).join(again, "email", "left").na.fill(0, ["again"]).toPandas()
    share = scores.again.mean()
    assert len(scores) > 1000 and scores.probability.between(0, 1).all()
    assert ((scores.probability - scores.again) ** 2).mean() <= share * (1 - share)
    by_count = scores.groupby("purchases").probability.agg(["min", "max"])
    assert (by_count["min"] == by_count["max"]).all() and by_count["min"].is_monotonic_increasing


def test_forecasts_without_sales(spark, sf0001, tmp_path):
    for name in ("products", "purchases", "retail_orders"):
        read_table(spark, sf0001, name).where(F.lit(name == "products")).write.parquet(f"{tmp_path}/{name}.parquet")
    assert {r.expected_units for r in forecasts.demand_forecast(spark, str(tmp_path)).collect()} == {0.0}
    assert forecasts.repeat_purchase_scores(spark, str(tmp_path)).count() == 0


def test_attribution_sends_no_table_through_the_driver(spark, sf0001):
    # The tables are tiny, so any join that may be broadcast would be.
    plan = journeys.revenue_attribution(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Broadcast" not in plan


def test_attribution_at_the_edges_of_thirty_days(spark, tmp_path):
    # Made-up visits and purchases for the test, on whole and odd hours around 1970; ids and rows repeat.
    rng, hour = random.Random(4), journeys.HOUR
    at = lambda: rng.choice([None, *[rng.randrange(-60, 100) * 24 * hour + rng.choice([-1, 0, 1, 5 * hour]) for _ in range(30)]])
    tables = {
        "web_users": {"user_id": [*"aabbcd", None], "email": ["A@example.com", "b@example.com", " b@example.com", "b@example.com", None, "d@example.com", "a@example.com"]},
        "web_events": {"user_id": [rng.choice([*"aabcd", None]) for _ in range(300)], "event_timestamp": [at() for _ in range(300)], "traffic_source": [rng.choice(["x", "y", "z", None]) for _ in range(300)]},
        "purchases": {"order_id": list(range(200)), "email": [rng.choice(["a@example.com ", "B@example.com", "d@example.com", "e@example.com", None]) for _ in range(200)],
                      "transaction_timestamp": [at() for _ in range(200)], "purchase_revenue_in_usd": [rng.choice([None, 2.0, 7.5]) for _ in range(200)]},
    }
    for name, columns in tables.items():
        table = pa.table(columns)
        pq.write_table(pa.concat_tables([table, table]) if name != "purchases" else table, f"{tmp_path}/{name}.parquet")
    assert assert_same(journeys.revenue_attribution(spark, str(tmp_path)), duck(str(tmp_path)), journeys.REVENUE_ATTRIBUTION_SQL) == 4


def test_attribution_shuffles_events_once(spark, sf0001):
    found = journeys.revenue_attribution(spark, sf0001)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert plan.count("web_events.parquet") == 1
