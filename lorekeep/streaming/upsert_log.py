"""Upsert logs: one folder of rows per micro-batch, read back as the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lorekeep.sources.storage import is_committed, list_children

BATCH_COL = "batch_id"

# Latest-row logs are compacted after every this many micro-batches.
COMPACT_EVERY = 10
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the batch overwrites them."""
    df.write.mode("overwrite").parquet(f"{root}/{BATCH_COL}={batch_id}")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, incremental checkpoints) for large key sets.

    The provider is fixed when a query first starts; a restarted query keeps it.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


SNAPSHOT_DIR = "_snapshot"


def _committed_snapshots(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in list_children(spark, f"{root}/{SNAPSHOT_DIR}"):
        if name.startswith("upto=") and is_committed(spark, f"{root}/{SNAPSHOT_DIR}/{name}"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_log(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every logged row with its ``batch_id``; empty when nothing was logged yet.

    ``schema`` lists the data columns; ``batch_id`` is added.  When the log has
    a compacted snapshot, it stands in for every batch up to its own id.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    if not any(name.startswith(f"{BATCH_COL}=") for name in list_children(spark, root)):
        return spark.createDataFrame([], full)
    rows = spark.read.schema(full).option("basePath", root).parquet(root)
    snapshots = _committed_snapshots(spark, root)
    if not snapshots:
        return rows
    upto = snapshots[-1]
    snapshot = spark.read.schema(full).parquet(f"{root}/{SNAPSHOT_DIR}/upto={upto}")
    return snapshot.unionByName(rows.where(F.col(BATCH_COL) > upto))


def compact_latest(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str],
                   order: Sequence[Column], upto: int) -> None:
    """Write the winning row per key of all batches up to ``upto`` as a snapshot.

    Only for logs read as the latest row per key: the snapshot keeps each
    key's winner with its ordering columns, so snapshot plus later batches
    give the same answer as the whole log, while readers scan far less.
    Rewriting the same snapshot after a replayed batch gives the same files.
    """
    log = read_log(spark, root, schema).where(F.col(BATCH_COL) <= upto)
    columns = [f.name for f in schema.fields if f.name not in keys] + [BATCH_COL]
    winners = latest_per_key(log, keys, order, columns)
    winners.write.mode("overwrite").parquet(f"{root}/{SNAPSHOT_DIR}/upto={upto}")


def latest_per_key(log: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per key, as a partial aggregate."""
    payload = F.struct(*[F.col(c).alias(c) for c in columns])
    best = log.groupBy(*keys).agg(F.max_by(payload, F.struct(*order)).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in columns])
