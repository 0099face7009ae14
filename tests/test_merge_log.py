"""Merging logs: runs add up to larger ones, and every batch counts exactly once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lorekeep.streaming import merge_log

SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("total", T.LongType())])


def totals(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


@pytest.fixture
def pairwise(monkeypatch):
    """Runs merge two by two, and every set of runs read is noted."""
    reads = []
    read = merge_log._read
    monkeypatch.setattr(merge_log, "FAN_OUT", 2)
    monkeypatch.setattr(merge_log, "_read", lambda spark, runs, schema: reads.append(runs) or read(spark, runs, schema))
    return reads


def add(spark, root, batch_id):
    rows = spark.createDataFrame([("all", 1), (f"k{batch_id % 3}", batch_id)], SCHEMA)
    merge_log.add_batch(rows, root, batch_id, SCHEMA, totals)


def test_batches_count_once_whatever_was_merged(spark, tmp_path, pairwise):
    root = str(tmp_path / "log")
    assert merge_log.read_merged(spark, root, SCHEMA, totals).count() == 0
    want = {"all": 0}
    for batch_id in range(8):
        add(spark, root, batch_id)
        if batch_id in (3, 6):
            add(spark, root, batch_id)  # replayed after a stop
        want["all"] += 1
        want[f"k{batch_id % 3}"] = want.get(f"k{batch_id % 3}", 0) + batch_id
        assert dict(merge_log.read_merged(spark, root, SCHEMA, totals).collect()) == want


def test_a_batch_reads_earlier_ones_only_to_merge_them(spark, tmp_path, pairwise):
    root = str(tmp_path / "log")
    for batch_id in range(7):
        add(spark, root, batch_id)
    # Batches 1, 3 and 5 complete a run; the others read nothing.
    assert [len(runs) for runs in pairwise] == [2, 3, 2]
    assert len(merge_log.covering_runs(spark, root, 0, 7)) == 3


def test_parts_stand_in_for_an_unfinished_merged_run(spark, tmp_path, pairwise):
    root = str(tmp_path / "log")
    for batch_id in range(4):
        add(spark, root, batch_id)
    before = dict(merge_log.read_merged(spark, root, SCHEMA, totals).collect())
    (tmp_path / "log" / "level=2" / "first=0" / "_SUCCESS").unlink()
    assert dict(merge_log.read_merged(spark, root, SCHEMA, totals).collect()) == before
    # Batches 0 and 1 are merged; 2 and 3 went straight into the run that is missing now.
    assert len(merge_log.covering_runs(spark, root, 0, 4)) == 3
