"""Maintain creature states while combat events arrive, late and redelivered ones included.

Redelivered events are dropped by a streaming de-duplication on ``log_id``
(its state lives in the checkpoint, so a restart still remembers them).  Each
micro-batch reduces its events to net changes per (creature, round) -- sums
and greatest positions, both mergeable -- and adds them to the stored changes
without reading earlier ones (see :mod:`lorekeep.streaming.merge_log`).  A
late event is just another change to its own round.  Readers replay the merged
changes, one row per creature and round, from the creatures' starting states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lorekeep.operators import combat as cb
from lorekeep.streaming.merge_log import add_batch, read_merged
from lorekeep.streaming.upsert_log import use_rocksdb_state

LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()), T.StructField("encounter_id", T.LongType()),
    T.StructField("round", T.IntegerType()), T.StructField("source_id", T.LongType()),
    T.StructField("target_id", T.LongType()), T.StructField("action", T.StringType()),
    T.StructField("delta", T.LongType()), T.StructField("x", T.IntegerType()), T.StructField("y", T.IntegerType()),
    T.StructField("logged_at", T.TimestampNTZType())])
NET_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("round", T.IntegerType()), T.StructField("delta", T.LongType()),
    T.StructField("x", T.IntegerType()), T.StructField("y", T.IntegerType())])


def merge_net(net: DataFrame) -> DataFrame:
    """Merge logged net changes of the same (id, round): sum, and the greatest position."""
    return cb.combine_deltas(net, key="id")


def start_combat_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start maintaining ``out/net`` from combat-log rows landing as Parquet files."""
    use_rocksdb_state(spark)
    events = spark.readStream.schema(LOG_SCHEMA).parquet(landing).dropDuplicates(["log_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = batch.select(F.col("target_id").alias("id"), "round", "delta", "x", "y")
        add_batch(changes, f"{out}/net", batch_id, NET_SCHEMA, merge_net)

    writer = events.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_state(spark: SparkSession, creatures: DataFrame, out: str) -> DataFrame:
    """Current state of every creature: its changes replayed by round, else its starting state."""
    start = cb.creature_state(creatures)
    changes = read_merged(spark, f"{out}/net", NET_SCHEMA, merge_net)
    return cb.final_state(start, cb.replay_deltas(start, changes))
