"""Upsert logs: a compacted snapshot plus newer batches reads like the whole log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lorekeep.streaming.upsert_log import compact_latest, latest_per_key, read_log, write_batch

SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.LongType()),
                       T.StructField("seen", T.LongType())])
BATCHES = {0: [("a", 1, 5), ("b", 2, 1)], 1: [("a", 3, 2), ("c", 4, 9)], 2: [("b", 5, 7)],
           3: [("a", 6, 1), ("d", 7, 3)], 4: [("c", 8, 1), ("b", 9, 8)]}


@pytest.mark.parametrize("order_cols", [["batch_id"], ["seen", "value"]])
def test_snapshot_reads_like_whole_log(spark, tmp_path, order_cols):
    root = str(tmp_path / "log")
    for batch_id, rows in BATCHES.items():
        write_batch(spark.createDataFrame(rows, SCHEMA), root, batch_id)
    order = [F.col(c) for c in order_cols]

    def current():
        log = read_log(spark, root, SCHEMA)
        return sorted(map(tuple, latest_per_key(log, ["key"], order, ["value", "seen"]).collect()))

    before = current()
    compact_latest(spark, root, SCHEMA, ["key"], order, upto=2)
    assert current() == before
    compact_latest(spark, root, SCHEMA, ["key"], order, upto=4)
    assert current() == before
    if order_cols == ["batch_id"]:
        assert before == [("a", 6, 1), ("b", 9, 8), ("c", 8, 1), ("d", 7, 3)]


def test_fingerprint_follows_file_contents(spark, tmp_path):
    from lorekeep.sources.storage import fingerprint
    path = str(tmp_path / "t.parquet")
    spark.createDataFrame([(1,)], "a int").write.parquet(path)
    first = fingerprint(spark, path)
    assert fingerprint(spark, path) == first
    spark.createDataFrame([(1,), (2,)], "a int").write.mode("overwrite").parquet(path)
    assert fingerprint(spark, path) != first
    assert fingerprint(spark, str(tmp_path / "missing")) != first
