"""Journeys, periods, stage times and sales reports against their reference SQL,
and what late data does to them."""

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeworks.plans import customer_periods as periods
from lakeworks.plans import fulfilment, retail
from lakeworks.schemas import CUSTOMER_FEED
from lakeworks.sources.tables import read_table

from .oracle import assert_same, duck


def test_late_changes_correct_written_periods(spark, odd_dir):
    feed = read_table(spark, odd_dir, "customer_feed")
    late = F.col("arrival_file") < "customers/000-000008.json"
    changes = periods.counting_changes(feed.where(late), periods.counting_changes(feed.where(~late)))
    assert_same(periods.periods(changes), duck(odd_dir), periods.CUSTOMER_PERIODS_SQL)


def test_board_ignores_the_order_of_files(spark, odd_dir):
    status = fulfilment.status_silver(spark, odd_dir)
    late = F.pmod(F.hash("source_file"), F.lit(2)) == 0
    board = fulfilment.merge_board(status.where(late), fulfilment.merge_board(status.where(~late)))
    board = fulfilment.merge_board(status.where(late), board)
    got = fulfilment.open_orders(board, read_table(spark, odd_dir, "order_feed"))
    assert_same(got, duck(odd_dir), fulfilment.OPEN_ORDER_BOARD_SQL)


def test_report_rerun_replaces_the_table(spark, sf0001):
    first = retail.monthly_product_sales(spark, sf0001).count()
    assert retail.monthly_product_sales(spark, sf0001).count() == first


def test_names_in_plain_capitals(spark):
    from lakeworks.functions.names import register_plain_capitals

    # Made-up names for the test; the last one has its accent as a separate character.
    names = spark.createDataFrame([("Chloé Øst-Łuk",), ("ñandú ç",), ("",), (None,), ("Jose\u0301",)], "name string")
    function = register_plain_capitals(spark)
    assert [r[0] for r in names.selectExpr(f"{function}(name)").collect()] == ["CHLOE OST-LUK", "NANDU C", "", None, "JOSE"]


def test_a_change_with_an_unreadable_time_is_kept(spark, tmp_path):
    # Made-up changes for the test.
    rows = [("c1", "INSERT", t, n, "a@example.com", "1 Road", "Town", "CA", "90000", "f") for t, n in (("soon", "Ann"), ("1670000000", "Bea"), ("1690000000", "Cay"))]
    pq.write_table(spark.createDataFrame(rows, CUSTOMER_FEED).toArrow(), f"{tmp_path}/customer_feed.parquet")
    got = periods.customer_periods(spark, str(tmp_path))
    assert got.count() == 3
    assert_same(got, duck(str(tmp_path)), periods.CUSTOMER_PERIODS_SQL)
