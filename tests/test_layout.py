"""Compaction and Z-order keep the same multiset of rows and publish a new
version of the table."""

import os

from lakeworks.operators.layout import compact, file_ranges, zorder
from lakeworks.schemas import RECORDING
from lakeworks.sources.published import publish, published


def _small_files(spark, data_dir, tmp_path):
    rec = spark.read.parquet(os.path.join(data_dir, "recordings.parquet"))
    return rec, publish(rec.repartition(12), str(tmp_path / "t"))


def _rows(df):
    rows = [tuple(r) for r in df.select(*RECORDING.fieldNames()).collect()]
    return sorted(rows, key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))


def _files(df):
    return df.select("_metadata.file_path").distinct().count()


def test_compaction_keeps_rows(spark, sf0001, tmp_path):
    rec, small = _small_files(spark, sf0001, tmp_path)
    compacted = compact(small, str(tmp_path / "t"))
    assert (_files(small), _files(compacted)) == (12, 1)
    assert _rows(compacted) == _rows(published(spark, str(tmp_path / "t"))) == _rows(small) == _rows(rec)


def test_readers_skip_an_unfinished_version(spark, tmp_path):
    publish(spark.range(3), str(tmp_path))
    (tmp_path / "v00000002").mkdir()  # its writer was lost
    assert published(spark, str(tmp_path)).count() == 3
    assert publish(spark.range(5), str(tmp_path)).count() == 5


def test_zorder_keeps_rows_and_clusters(spark, sf0001, tmp_path):
    rec, small = _small_files(spark, sf0001, tmp_path)
    clustered = zorder(small, str(tmp_path / "t"), ["mrn", "time"], files=4)
    assert _rows(clustered) == _rows(rec)

    def share_read(table):
        """Share of the files that a lookup of one reading has to open."""
        files = file_ranges(table, ["mrn", "time"]).collect()
        hits = [f["min_mrn"] <= r["mrn"] <= f["max_mrn"] and f["min_time"] <= r["time"] <= f["max_time"] for r in rec.collect() for f in files]
        return sum(hits) / len(hits)

    assert share_read(clustered) < 0.5 < 0.8 < share_read(small)
