"""Order and status feed queries against their reference SQL, plus the
edge cases of the merge, schema and rule operators on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from lakeworks.operators.merge import (
    MergeConflict,
    WhenMatched,
    WhenNotMatched,
    delete_where,
    insert_only,
    merge,
    update_where,
)
from lakeworks.operators.schema import SchemaMismatch, append_with_schema
from lakeworks.plans import orders, shop

from .oracle import assert_same, duck

CASES = [
    (orders.orders_silver, orders.ORDERS_SILVER_SQL),
    (orders.orders_by_date, orders.ORDERS_BY_DATE_SQL),
    (orders.subscribed_order_emails, orders.SUBSCRIBED_ORDER_EMAILS_SQL),
    (orders.status_silver, orders.STATUS_SILVER_SQL),
    (orders.email_updates, orders.EMAIL_UPDATES_SQL),
    (orders.latest_order_status, orders.LATEST_ORDER_STATUS_SQL),
    (orders.orders_insert_only, orders.ORDERS_INSERT_ONLY_SQL),
    (orders.notifications_update, orders.NOTIFICATIONS_UPDATE_SQL),
    (orders.status_purge_bogus, orders.STATUS_PURGE_BOGUS_SQL),
    (orders.order_day_overwrite, orders.ORDER_DAY_OVERWRITE_SQL),
    (orders.orders_schema_evolution, orders.ORDERS_SCHEMA_EVOLUTION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), duck(sf001), sql)


def test_user_spend_upsert(spark, sf0001):
    assert_same(shop.user_spend_upsert(spark, sf0001), duck(sf0001), shop.USER_SPEND_UPSERT_SQL)


def test_bad_order_time_fails_the_update(spark, odd_dir):
    # The odd folder holds orders without a parseable time.
    with pytest.raises(Exception, match="valid_date"):
        orders.orders_silver(spark, odd_dir)


def test_merge_clauses_first_true_wins(spark):
    # Made-up rows for the test.
    target = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (4, "d", 4.0), (None, "n", 0.0)], "id int, name string, v double")
    source = spark.createDataFrame(
        [(2, "B", 20.0), (4, "D", None), (7, "g", 7.0), (11, "k", 11.0), (None, "m", 9.0)], "id int, name string, v double"
    )
    out = merge(
        target,
        source,
        ["id"],
        [
            WhenMatched(condition=F.col("`s.v`").isNull(), delete=True),
            WhenMatched(set={"v": F.col("`t.v`") + F.col("`s.v`")}),
            WhenNotMatched(condition=F.col("`s.id`") < 10),
        ],
    )
    got = sorted((r["id"] if r["id"] is not None else -1, r["name"], r["v"]) for r in out.collect())
    # The null-key source row meets no clause (its condition is NULL), so it is skipped.
    assert got == [(-1, "n", 0.0), (1, "a", 1.0), (2, "b", 22.0), (7, "g", 7.0)]


def test_merge_rejects_two_source_rows_for_one_target(spark):
    # Made-up rows for the test.
    target = spark.createDataFrame([(1, "a")], "id int, name string")
    source = spark.createDataFrame([(1, "x"), (1, "y")], "id int, name string")
    with pytest.raises(MergeConflict):
        merge(target, source, ["id"], [WhenMatched()])


def test_update_delete_insert_only_handle_nulls(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame([(1, "y"), (2, None), (3, "N")], "id int, flag string")
    upd = update_where(df, F.col("flag") == "y", {"flag": F.lit("Y")})
    assert sorted(upd.collect()) == sorted(spark.createDataFrame([(1, "Y"), (2, None), (3, "N")], df.schema).collect())
    assert delete_where(df, F.col("flag") == "N").count() == 2
    new = spark.createDataFrame([(3, "x"), (5, "z"), (5, "z")], df.schema)
    assert sorted(r["id"] for r in insert_only(df, new, ["id"]).collect()) == [5, 5]


def test_schema_evolution(spark, tmp_path):
    path = str(tmp_path / "t")
    # Made-up rows for the test.
    base = spark.createDataFrame([(1, "a")], "id int, name string")
    append_with_schema(spark, base, path)
    wide = spark.createDataFrame([(2, "b", "web")], "id int, name string, channel string")
    with pytest.raises(SchemaMismatch):
        append_with_schema(spark, wide, path)
    out = append_with_schema(spark, wide, path, evolve=True)
    assert sorted(out.collect(), key=lambda r: r["id"]) == [(1, "a", None), (2, "b", "web")]
    narrow = spark.createDataFrame([(3,)], "id int")
    assert append_with_schema(spark, narrow, path).where("id = 3").first()["name"] is None


def test_bulk_merges_equal_file_by_file_merges(spark, sf0001, tmp_path):
    from lakeworks.operators.incremental import apply_in_order
    from lakeworks.schemas import ORDER_FEED, ORDER_STATUS
    from lakeworks.sources.tables import read_table

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    status = read_table(spark, sf0001, "order_status")
    stepwise = apply_in_order(spark, status, "arrival_file", orders.upsert_latest_status, str(tmp_path / "a"), ORDER_STATUS)
    assert rows(stepwise) == rows(orders.latest_order_status(spark, sf0001))

    feed = read_table(spark, sf0001, "order_feed")
    stepwise = apply_in_order(spark, feed, "arrival_file", orders.insert_new_orders, str(tmp_path / "b"), ORDER_FEED)
    assert rows(stepwise) == rows(orders.orders_insert_only(spark, sf0001))

    days = shop.daily_spend(spark, sf0001)
    stepwise = apply_in_order(spark, days, "day", shop.merge_daily_spend, str(tmp_path / "c"), shop.SPEND)
    got = {r["email"]: r for r in shop.user_spend_upsert(spark, sf0001).collect()}
    for r in stepwise.collect():
        g = got.pop(r["email"])
        assert (g["order_count"], g["first_day"], g["last_day"]) == (r["order_count"], r["first_day"], r["last_day"])
        assert abs(g["total_revenue"] - r["total_revenue"]) < 1e-6
    assert not got


def test_rejected_write_leaves_target_unchanged(spark, tmp_path):
    from lakeworks.operators.constraints import ConstraintViolation, checked_write

    path = str(tmp_path / "t")
    rules = {"positive": F.col("v") > 0}
    # Made-up rows for the test; the second batch holds a null and a negative value.
    good = spark.createDataFrame([(1, 1.0), (2, 2.0)], "id int, v double")
    bad = spark.createDataFrame([(3, None), (4, -1.0), (5, 5.0)], "id int, v double")
    assert checked_write(spark, good, rules, path).count() == 0
    report = checked_write(spark, bad, rules, path)
    assert [tuple(r) for r in report.collect()] == [("positive", 2)]
    with pytest.raises(ConstraintViolation):
        checked_write(spark, bad, rules, path, raise_on_violation=True)
    assert sorted(r["id"] for r in spark.read.parquet(path).collect()) == [1, 2]
