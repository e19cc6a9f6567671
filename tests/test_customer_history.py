"""The versioned customer table against a brute-force model that applies
the landed files one merge at a time in plain Python."""

import datetime as dt
import os

import pytest

from lakeworks.operators.history import RetentionTooShort, VersionNotReadable
from lakeworks.plans import customer_history as h
from lakeworks.plans.customers import ATTRIBUTES, CURRENT_COLUMNS


def _num(s):
    try:
        return float(s)
    except (TypeError, ValueError):
        return None


def _key(row):
    # Highest sequence; ties: DELETE first, then greater attributes (nulls lowest).
    seq = _num(row["timestamp"])
    attrs = tuple((0, "") if row[c] is None else (1, row[c]) for c in ATTRIBUTES)
    return ((0, 0) if seq is None else (1, seq), row["operation"] == "DELETE", attrs)


def model_versions(rows):
    files = sorted({r["arrival_file"] for r in rows})
    state, versions, history = {}, [{}], []
    for f in files:
        best = {}
        for r in rows:
            if r["arrival_file"] != f or r["operation"] is None:
                continue
            k = r["customer_id"]
            if k not in best or _key(r) > _key(best[k]):
                best[k] = r
        ins = upd = dele = 0
        for k, r in best.items():
            if r["operation"] == "DELETE":
                if k in state:
                    del state[k]
                    dele += 1
            else:
                if k in state:
                    upd += 1
                else:
                    ins += 1
                state[k] = tuple(r[c] for c in CURRENT_COLUMNS)
        versions.append(dict(state))
        history.append((f, ins, upd, dele, len(state)))
    return files, versions, history


@pytest.fixture(scope="module")
def model(spark, sf001):
    rows = [r.asDict() for r in spark.read.parquet(os.path.join(sf001, "customer_feed.parquet")).collect()]
    return model_versions(rows)


def _rows(df):
    return {r["customer_id"]: tuple(r[c] for c in CURRENT_COLUMNS) for r in df.collect()}


def test_every_version_matches_sequential_merges(spark, sf001, model):
    files, versions, history = model
    table = h.build_history(spark, sf001)
    assert table.latest() == len(files)
    for v in [0, 1, len(files) // 2, len(files)]:
        assert _rows(table.snapshot(v)) == versions[v]
    got = {r["version"]: r for r in table.versions.collect()}
    for v, (f, ins, upd, dele, n) in enumerate(history, start=1):
        g = got[v]
        assert (g["source"], g["num_inserted"], g["num_updated"], g["num_deleted"], g["num_rows"]) == (f, ins, upd, dele, n)
    with pytest.raises(VersionNotReadable):
        table.snapshot(len(files) + 1)


def test_restore_and_expire(spark, sf001, model, tmp_path):
    files, versions, _ = model
    half, new = len(files) // 2, len(files) + 1
    table = h.build_history(spark, sf001).restore(half, str(tmp_path / "restored"), h.START + new * h.STEP)
    assert table.latest() == new
    assert _rows(table.snapshot()) == versions[half]
    assert _rows(table.snapshot(len(files))) == versions[-1]
    assert table.versions.where(f"version = {new}").first()["operation"] == "RESTORE"
    with pytest.raises(RetentionTooShort):
        table.expire(half, str(tmp_path / "refused"), h.START + half * h.STEP)
    assert sorted(r["version"] for r in table.expirable(half, pinned=[1]).collect()) == [v for v in range(half) if v != 1]
    expired = table.expire(half, str(tmp_path / "expired"), h.START + new * h.STEP + dt.timedelta(days=7), pinned=[1])
    with pytest.raises(VersionNotReadable):
        expired.snapshot(0)
    for v, rows in [(1, versions[1]), (half, versions[half]), (len(files), versions[-1]), (new, versions[half])]:
        assert _rows(expired.snapshot(v)) == rows


@pytest.mark.parametrize("clone_at", [None, 0])
def test_clone_sync_equals_source(spark, sf001, model, clone_at):
    assert _rows(h.customer_clone_sync(spark, sf001, clone_at)) == model[1][-1]


def test_change_capture_ignores_batch_split_and_order(spark, sf0001):
    import random

    from lakeworks.plans import customers
    from lakeworks.sources.tables import read_table

    feed = read_table(spark, sf0001, "customer_feed")
    clean = customers.clean_changes(feed).cache()
    once = sorted(tuple(r) for r in customers.current_from_state(customers.capture_changes(clean)).collect())
    files = sorted(r[0] for r in clean.select("arrival_file").distinct().collect())
    rng = random.Random(7)
    for _ in range(2):
        order = files[:]
        rng.shuffle(order)
        cut = rng.randrange(1, len(order))
        state = None
        for group in (order[:cut], order[cut:]):
            state = customers.capture_changes(clean.where(clean.arrival_file.isin(group)), state)
        folded = sorted(tuple(r) for r in customers.current_from_state(state).collect())
        assert folded == once


def test_one_more_merge_equals_building_anew(spark, sf0001, tmp_path):
    feed = spark.read.parquet(os.path.join(sf0001, "customer_feed.parquet"))
    files = sorted(r[0] for r in feed.select("arrival_file").distinct().collect())
    whole, grown = h.build_history(spark, sf0001), h.growing_history(spark, str(tmp_path / "grown"))
    grown.create(h.START)
    for version, name in enumerate(files, start=1):
        for _ in range(1 + (version == 3)):  # one file is merged again, as after a failure
            h.merge_file(grown, version, feed.where(feed.arrival_file == name), name)
    columns = [*CURRENT_COLUMNS, "valid_from", "valid_to"]
    assert sorted(map(str, grown.rows.select(columns).collect())) == sorted(map(str, whole.rows.select(columns).collect()))
    columns = whole.versions.columns
    assert sorted(grown.versions.select(columns).collect()) == sorted(whole.versions.collect(), key=lambda r: r.version)
    assert _rows(grown.restore(2, str(tmp_path / "restored"), h.START).snapshot()) == _rows(whole.snapshot(2))


def test_cleanup_trial(spark, sf001, model):
    import re

    from lakeworks.plans.customers import EMAIL_PATTERN

    files, versions, _ = model
    at = CURRENT_COLUMNS.index("email")
    expected = set()
    for key, row in versions[len(files) // 2].items():
        old = new = row[at]
        if old is not None:
            new = re.sub("@+", "@", old) if "@" in old else old.replace(".at.", "@", 1)
        if new is None or not re.search(EMAIL_PATTERN, new):
            expected.add((key, "delete", old, None))
        elif new != old:
            expected.add((key, "update", old, new))
    got = [tuple(r) for r in h.customer_cleanup_trial(spark, sf001).collect()]
    assert len(got) == len(set(got)) > 10 and set(got) == expected


def test_shallow_clone_stores_only_its_changes(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F

    from lakeworks.operators.history import ShallowClone

    source = h.build_history(spark, sf0001)
    before = {v: _rows(source.snapshot(v)) for v in (2, source.latest())}
    clone = ShallowClone.create(source, 2, "customer_id", str(tmp_path / "clone"))
    assert _rows(clone.rows()) == before[2] and not (tmp_path / "clone").exists()
    first, second = sorted(k for k in before[2] if k)[:2]
    clone.update(F.col("customer_id") == first, {"city": F.lit("Elsewhere")})
    clone.delete(F.col("customer_id") == second)
    assert spark.read.parquet(*clone._own().rows().inputFiles()).count() == 2
    changed = _rows(clone.rows())
    assert changed.keys() == before[2].keys() - {second} and changed[first][CURRENT_COLUMNS.index("city")] == "Elsewhere"
    assert {v: _rows(source.snapshot(v)) for v in before} == before
    expired = source.expire(source.latest(), str(tmp_path / "expired"), h.START + dt.timedelta(days=400))
    assert _rows(ShallowClone(expired, 2, "customer_id", clone.path).rows()) == changed
    with pytest.raises(VersionNotReadable):
        expired.snapshot(3)
