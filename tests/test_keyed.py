"""Stored tables that take changes batch by batch."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.operators.keyed import KeyedTable

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("total", T.LongType())])


def add(stored, changes):
    return stored.unionByName(changes).groupBy("id").agg(F.sum("total").alias("total"))


def rows(table):
    return {r.id: r.total for r in table.rows().collect()}


def test_merges_add_up_and_replays_change_nothing(spark, tmp_path):
    rng = random.Random(1)
    table, expected = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ("id",), buckets=5), Counter()
    assert rows(table) == {}
    for number in range(4):
        batch = [(rng.choice([None, *range(12)]), rng.randrange(100)) for _ in range(15)]
        for key, n in batch:
            expected[key] += n
        for _ in range(2):  # the second time as after a failure
            table.merge(number, spark.createDataFrame(batch, SCHEMA), add)
            assert rows(table) == expected


def test_only_touched_buckets_are_read_and_written(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ("id",), buckets=50)
    table.merge(0, spark.range(100).select("id", F.lit(1).cast("long").alias("total")), add)
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "t").rglob("*.parquet")}
    read = []

    def watched(stored, changes):
        read.extend(stored.inputFiles())
        return add(stored, changes)

    table.merge(1, spark.createDataFrame([(7, 5)], SCHEMA), watched)
    assert len(read) == 1
    assert all(f.stat().st_mtime_ns == t for f, t in before.items())
    assert len({f.parent for f in (tmp_path / "t").rglob("*.parquet")} - {f.parent for f in before}) == 1
    assert rows(table) == {i: 6 if i == 7 else 1 for i in range(100)}


def test_a_failed_merge_is_not_seen(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ("id",))
    table.merge(0, spark.createDataFrame([(1, 1), (2, 1)], SCHEMA), add)
    broken = lambda stored, changes: add(stored, changes).withColumn("total", F.raise_error(F.lit("stop")).cast("long"))
    with pytest.raises(Exception, match="stop"):
        table.merge(1, spark.createDataFrame([(1, 1)], SCHEMA), broken)
    assert rows(table) == {1: 1, 2: 1}


def test_buckets_can_become_empty(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ("id",), buckets=2)
    table.merge(0, spark.createDataFrame([(1, 1), (2, 1), (3, 1)], SCHEMA), add)
    table.merge(1, spark.createDataFrame([(1, 0), (2, 0), (3, 0)], SCHEMA), lambda stored, changes: stored.where("id = 2"))
    assert rows(table) == {2: 1}


def test_changes_replace_only_buckets_with_hits(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ("total",), buckets=64)
    table.load(spark.range(1000).select("id", (F.col("id") % 10).alias("total")))
    files = lambda: {f: f.stat().st_mtime_ns for f in (tmp_path / "t").rglob("*.parquet")}
    before, hit = files(), F.col("total") == 7
    table.change(1, hit, lambda rows: rows.where(~hit))
    assert table.rows().count() == 900 and before.items() <= files().items() and len(files()) - len(before) <= 1
    assert len(table.rows().inputFiles()) in (len(before) - 1, len(before))


def test_a_merge_that_moves_rows_is_refused(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ("id",), buckets=64)
    table.load(spark.range(100).select("id", F.lit(1).cast("long").alias("total")))
    with pytest.raises(Exception, match="keep the keys"):
        table.change(1, F.col("id") == 7, lambda rows: rows.withColumn("id", F.col("id") + 1))
    assert table.rows().count() == 100
