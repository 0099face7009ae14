"""Maintain the spell index while monster records arrive.

The index is stored as runs of distinct ``(term, name)`` postings.  A
micro-batch adds its own postings without reading earlier ones; runs merge as
they add up (see :mod:`lorekeep.streaming.merge_log`), and a reader gathers
the names of each term from the few runs there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lorekeep.operators import index as ix
from lorekeep.streaming.merge_log import add_batch, read_merged

TAGS_SCHEMA = T.StructType([T.StructField("name", T.ArrayType(T.StringType())),
                            T.StructField("spells", T.ArrayType(T.StringType())),
                            T.StructField("url", T.StringType())])
POSTINGS_SCHEMA = T.StructType([T.StructField("term", T.StringType()), T.StructField("name", T.StringType())])


def start_index_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start maintaining ``out/postings`` from tagged records landing as Parquet files."""
    tags = spark.readStream.schema(TAGS_SCHEMA).parquet(landing)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = ix.explode_postings(batch).where(F.col("term").isNotNull() & F.col("name").isNotNull())
        add_batch(new, f"{out}/postings", batch_id, POSTINGS_SCHEMA, DataFrame.distinct)

    writer = tags.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_index(spark: SparkSession, out: str) -> DataFrame:
    """The current index: every term with its distinct names, sorted and as one text."""
    return ix.inverted_index(read_merged(spark, f"{out}/postings", POSTINGS_SCHEMA, DataFrame.distinct))
