"""Logs of rows that merge: each micro-batch adds a run, and runs merge into larger ones as they add up.

A log fits any rows that a ``merge`` function can combine in any order and more
than once over: distinct postings, or sums per key.  A batch writes only its
own rows.  After every ``FAN_OUT`` batches their runs merge into one, after
``FAN_OUT`` squared those merge in turn, so a row is rewritten once per level
and a reader merges a number of runs that grows with the logarithm of the
batches.  A run holds a fixed range of batch ids; a replayed batch therefore
writes the same runs again, and until a merged run is complete its parts
stand in for it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lorekeep.sources.storage import is_committed, list_children

FAN_OUT = 8

Merge = Callable[[DataFrame], DataFrame]


def _run(root: str, level: int, first: int) -> str:
    """The run of the ``FAN_OUT ** level`` batches from ``first`` on."""
    return f"{root}/level={level}/first={first}"


def _top_level(first: int, stop: int) -> int:
    """The highest level that has a run starting at ``first`` and ending by ``stop``."""
    level = 0
    while first % FAN_OUT ** (level + 1) == 0 and first + FAN_OUT ** (level + 1) <= stop:
        level += 1
    return level


def covering_runs(spark: SparkSession, root: str, first: int, stop: int, below: int | None = None) -> list[str]:
    """The fewest complete runs that hold the batches from ``first`` to before ``stop`` once each.

    Only runs of a level under ``below`` count, where it is given.
    """
    runs = []
    while first < stop:
        level = _top_level(first, stop)
        if below is not None:
            level = min(level, below - 1)
        while level and not is_committed(spark, _run(root, level, first)):
            level -= 1
        if level or is_committed(spark, _run(root, 0, first)):
            runs.append(_run(root, level, first))
        first += FAN_OUT ** level
    return runs


def _read(spark: SparkSession, runs: list[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*runs) if runs else spark.createDataFrame([], schema)


def add_batch(rows: DataFrame, root: str, batch_id: int, schema: T.StructType, merge: Merge) -> None:
    """Log one micro-batch's merged rows and merge the runs that it completes."""
    spark = rows.sparkSession
    merge(rows).write.mode("overwrite").parquet(_run(root, 0, batch_id))
    stop = batch_id + 1
    level = 0
    while stop % FAN_OUT ** (level + 1) == 0:
        level += 1
    if level:
        first = stop - FAN_OUT ** level
        parts = covering_runs(spark, root, first, stop, below=level)
        merge(_read(spark, parts, schema)).write.mode("overwrite").parquet(_run(root, level, first))


def read_merged(spark: SparkSession, root: str, schema: T.StructType, merge: Merge) -> DataFrame:
    """The merged rows of all batches so far; empty when nothing was logged yet."""
    logged = [int(name.split("=", 1)[1]) for name in list_children(spark, f"{root}/level=0") if name.startswith("first=")]
    stop = max(logged, default=-1) + 1
    return merge(_read(spark, covering_runs(spark, root, 0, stop), schema))
