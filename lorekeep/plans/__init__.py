"""Named jobs: each reads its tables from a folder and returns its result.

Every job is a function ``(spark, base)`` where ``base`` is the folder holding
``<table>.parquet`` inputs.  Jobs that store tables write them under the
session's workspace (see :mod:`lorekeep.session`) and return the stored rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lorekeep import __version__
from lorekeep.session import output_dir
from lorekeep.sources.storage import fingerprint, is_committed, save_table
from lorekeep.sources.tables import table_path


def result_dir(spark: SparkSession, job: str, base: str, tables: Sequence[str]) -> str:
    """Where ``job`` stores its result for the current contents of ``tables``.

    The folder is keyed by a fingerprint of the input files and the library
    version, so a rerun over unchanged inputs finds its earlier result, and
    changed inputs (or a new version) get a fresh folder instead of
    overwriting files that an earlier result may still be reading.
    """
    key = fingerprint(spark, *[table_path(base, t) for t in tables])
    return f"{output_dir(spark, job, base)}/{__version__}-{key}"


def keep_result(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The committed table at ``path``, building and storing it first when missing."""
    if is_committed(spark, path):
        return spark.read.parquet(path)
    return save_table(build(), path)
