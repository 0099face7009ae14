"""Ingest spell export files as they land in a folder.

Large files are read in splits by several tasks.  A line's number is its place
within its split plus the lines of the file's earlier splits, so only one count
per split is gathered.  Lines are then parsed exactly as the batch ingest does:
good records are appended to the records log, unparseable lines to the quarantine.
"""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from lorekeep.sources.spell_exports import RECORD_FIELDS, classify_export_lines, split_classified
from lorekeep.streaming.upsert_log import read_log, write_batch

RECORDS_SCHEMA = T.StructType([T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType())]
                              + RECORD_FIELDS)


_ROW_BITS = 33  # monotonically_increasing_id keeps a row's place within its partition in its lower bits


def placed_lines(lines: DataFrame) -> DataFrame:
    """``(path, split, place, line)`` from ``(path, split, line)`` rows as a text source reads them.

    ``place`` orders the lines of one split without gaps.  The rows must come
    straight from the source: each partition then holds its splits one after
    another, in the order of their lines.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return lines.select("path", "split", place.alias("place"), "line")


def split_starts(placed: DataFrame) -> DataFrame:
    """``(path, split, shift)``: what turns a place within a split into a line number of its file."""
    counts = placed.groupBy("path", "split").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    return counts.select("path", "split", (before - F.col("first") + 1).alias("shift"))


def file_lines(placed: DataFrame, starts: DataFrame, root: str) -> DataFrame:
    """``(file, line_no, line)``; ``file`` is the path relative to ``root``."""
    root_path = re.sub(r"^file:", "", root).rstrip("/")
    rel = F.regexp_extract("path", "^(?:file:)?(?:/+)?" + re.escape(root_path.lstrip("/")) + "/(.*)$", 1)
    return placed.join(starts, ["path", "split"]).select(
        rel.alias("file"), (F.col("place") + F.col("shift")).alias("line_no"), "line")


def start_export_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start ingesting files under ``landing`` into ``out/records`` and ``out/quarantine``."""
    reader = (spark.readStream.format("text").option("lineSep", "\n")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(landing).select(F.col("_metadata.file_path").alias("path"),
                                        F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        placed = placed_lines(batch)
        # One row per split.  Once they are cached Spark knows their size and
        # joins them without moving the lines, unless there are too many.
        starts = split_starts(placed).persist(StorageLevel.MEMORY_AND_DISK)
        starts.count()
        classified = classify_export_lines(file_lines(placed, starts, landing)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            parsed = split_classified(classified)
            write_batch(parsed.records, f"{out}/records", batch_id)
            write_batch(parsed.quarantine, f"{out}/quarantine", batch_id)
        finally:
            classified.unpersist()
            starts.unpersist()

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_export_records(spark: SparkSession, out: str) -> DataFrame:
    """The ingested records: one row per (file, line_no)."""
    return read_log(spark, f"{out}/records", RECORDS_SCHEMA).drop("batch_id")
