"""Rows and values that are easily lost: rare wide numbers, trailing text,
batches without changes, and results that depend on how a scan is split."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.functions.messages import is_json_object, with_rescued_fields
from lakeworks.operators.history import VersionNotReadable, from_changes, resync
from lakeworks.plans.clickstream import event_sample
from lakeworks.schemas import RETAIL_CUSTOMER
from lakeworks.sources.files import load_csv_strict
from lakeworks.streaming.ingest import hinted_schema

CHANGE = "id string, v string, _deleted boolean, batch string"


def test_one_wide_number_sets_the_type(spark, tmp_path):
    (tmp_path / "a.json").write_text("\n".join(['{"mrn": 5}'] * 400 + ['{"mrn": 6001000000000030}']))
    assert hinted_schema(spark, str(tmp_path), "json")["mrn"].dataType == T.LongType()


def test_text_after_an_object_is_no_json(spark):
    rows = [('{"user_id":"u"}', True), ('{"user_id":"u"} junk', False), ('{"a":1},{"a":2}', False), ("[1]", False), ('{"a":', False), (None, False),
            ("", False), ('"{}"', False), (' \t\r\n{}', True), ("\xa0{}", False), ('[{"a":1}]', False)]
    got = spark.createDataFrame(rows, "text string, ok boolean").select("ok", F.coalesce(is_json_object(F.col("text")), F.lit(False)).alias("found")).collect()
    assert [r.ok for r in got] == [r.found for r in got]


def test_values_the_parser_loses_are_rescued(spark):
    # Made-up messages: numbers sent as text, also inside an item.
    rows = [('{"user_id":"u","event_timestamp":"12"}', {"event_timestamp": "12"}), ('{"event_timestamp":12,"new":[1]}', {"new": [1]}),
            ('{"items":[{"item_id":"a","quantity":"3"}],"user_id":"u"}', {"items": [{"item_id": "a", "quantity": "3"}]}),
            ('{"items":[{"item_id":"a","quantity":3}],"ecommerce":{}}', None), ('{"event_timestamp":null}', None)]
    import json
    messages = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "i int, text string")
    found = with_rescued_fields(messages, "text", "rescued").where("rescued is not null or i >= 0")
    # three layouts, each parsed once, also below a filter
    assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 3
    got = found.orderBy("i").select("rescued").collect()
    assert [r[0] and json.loads(r[0]) for r in got] == [kept for _, kept in rows]


def test_sample_does_not_depend_on_splits(spark, sf001):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = []
    try:
        for size in ("128m", "200k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found.append(sorted(map(str, event_sample(spark, sf001).collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == found[1] and found[0]


def test_strict_load_fails_whatever_is_read(spark, tmp_path):
    # Made-up rows: the second has no number where one belongs.
    (tmp_path / "bad.csv").write_text(",".join(RETAIL_CUSTOMER.fieldNames()) + "\n1,A,CA,X,1.0,2.0,3,1\n2,B,CA,X,1.0,2.0,many,1\n")
    with pytest.raises(Exception):
        load_csv_strict(spark, str(tmp_path / "bad.csv"), RETAIL_CUSTOMER, str(tmp_path / "table")).count()


def test_batches_without_changes_are_versions(spark, tmp_path):
    changes = spark.createDataFrame([("1", "a", False, "f1"), (None, "b", False, "f3")], CHANGE)
    files = spark.createDataFrame([("f1",), ("f2",), ("f3",), ("f4",)], "batch string")
    start = dt.datetime(2023, 1, 1)
    table = from_changes(changes, files, "batch", "id", str(tmp_path / "t"), start, dt.timedelta(days=1))
    assert [table.snapshot(v).count() for v in range(5)] == [0, 1, 1, 2, 2]
    assert table.version_at(start + dt.timedelta(days=2, hours=1)) == 2
    nothing = table.snapshot(0)
    for cloned_at, clone in [(0, nothing), (4, table.snapshot()), (4, nothing)]:
        edited = table.snapshot() if clone is nothing and cloned_at else nothing
        found = resync(clone, edited, table, cloned_at, "id").collect()
        assert sorted(map(tuple, found), key=str) == [("1", "a"), (None, "b")]
    expired = table.expire(3, str(tmp_path / "e"), dt.datetime(2100, 1, 1), pinned=[1])
    assert expired.snapshot(1).count() == 1
    later = expired.expire(3, str(tmp_path / "l"), dt.datetime(2100, 1, 1), pinned=[2])
    with pytest.raises(VersionNotReadable):  # a pin doesn't bring an expired version back
        later.snapshot(2)
