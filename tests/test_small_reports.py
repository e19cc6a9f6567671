"""Registers, previews and profiles, and schemas that widen as files land."""

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.functions.names import search_key
from lakeworks.plans import customer_history, customers, orders, shop
from lakeworks.sources.tables import read_table
from lakeworks.streaming.ingest import growing_schema

from .oracle import assert_same, duck

CASES = [
    (shop.warranty_register, shop.WARRANTY_REGISTER_SQL),
    (shop.purchase_value_profile, shop.PURCHASE_VALUE_PROFILE_SQL),
    (orders.order_progress, orders.ORDER_PROGRESS_SQL),
    (orders.order_day_overwrite, orders.ORDER_DAY_OVERWRITE_SQL),
    (shop.user_key_checks, shop.USER_KEY_CHECKS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, fn, sql):
    data_dir = os.path.join(data_root, folder)
    assert assert_same(fn(spark, data_dir), duck(data_dir), sql) > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_preview_is_what_the_merge_gives(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    preview = customer_history.customer_merge_preview(spark, data_dir)
    merged = customer_history.customer_merge_by_arrival(spark, data_dir).where("customer_id is not null").select(preview.columns)
    assert preview.count() > 0
    assert preview.exceptAll(merged).isEmpty() and merged.exceptAll(preview).isEmpty()


def test_names_are_found_however_they_are_typed(spark, sf0001):
    # Made-up names for the test.
    names = spark.createDataFrame([("López, Ana",), ("ANA  LOPEZ",), ("ana lópez",), ("",), (None,)], "name string")
    assert [r[0] for r in names.select(search_key("name")).collect()] == ["ana lopez"] * 3 + ["", None]
    found = customers.customer_search_keys(spark, sf0001)
    assert found.count() == customers.customers_current(spark, sf0001).where("name is not null").count() > 0


def test_a_day_is_written_as_one_file(spark, sf001):
    table = orders.order_day_overwrite(spark, sf001)
    days = table.select("order_date").distinct().count()
    assert len(table.inputFiles()) == days < read_table(spark, sf001, "order_feed").count()


def test_schema_widens_from_new_files_only(spark, tmp_path):
    landing, root = tmp_path / "landing files", str(tmp_path / "state")
    landing.mkdir()

    def land(name, **record):  # made-up readings for the test
        (landing / name).write_text(json.dumps(record) + "\n")
        return growing_schema(spark, str(landing), root, {"note": T.StringType()})

    kinds = lambda schema: {f.name: f.dataType.simpleString() for f in schema.fields}
    assert kinds(land("a.json", mrn=1, rate=70, at={"x": 1}, note=5)) == {"mrn": "bigint", "rate": "bigint", "at": "struct<x:bigint>", "note": "string"}
    (landing / "a.json").write_text("not read again\n")
    os.utime(landing / "a.json", (1, 1))
    schema = land("b.json", mrn="M2", rate=70.5, at={"y": True}, extra=[1])
    assert kinds(schema) == {"mrn": "string", "rate": "double", "at": "struct<x:bigint,y:boolean>", "note": "string", "extra": "array<bigint>"}
    assert growing_schema(spark, str(landing), root) == schema
