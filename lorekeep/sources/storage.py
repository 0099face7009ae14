"""Stored tables: overwrite-in-place results and versioned tables.

File operations go through the Hadoop file system of the path, so the same
code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import hashlib
import re
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


@cache
def code_digest() -> str:
    """A digest of the library's source, so that results of other code are never taken for this code's."""
    root = Path(__file__).resolve().parents[1]
    digest = hashlib.sha1()
    for file in sorted(root.rglob("*.py")):
        digest.update(f"{file.relative_to(root)}\0".encode() + file.read_bytes())
    return digest.hexdigest()


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """A digest of the library's code and of the files under ``paths`` (names, sizes, modification times).

    Saved iteration state is keyed by it, so replacing an input in place
    starts a fresh run instead of resuming rounds computed from old data.
    """
    digest = hashlib.sha1(code_digest().encode())
    for path in paths:
        fs, jpath = _fs(spark, path)
        if not fs.exists(jpath):
            digest.update(f"{path}:missing".encode())
            continue
        files = fs.listFiles(jpath, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode())
    return digest.hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created itself (never an input or a setting)."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the stored rows.

    Rerunning the same job writes the same files again, so a restart after a
    failure simply repeats the write.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


_VERSION = re.compile(r"^v=(\d+)$")


def table_versions(spark: SparkSession, path: str) -> list[int]:
    """Committed versions of a versioned table, oldest first."""
    versions = []
    for name in list_children(spark, path):
        match = _VERSION.match(name)
        if match and is_committed(spark, f"{path}/{name}"):
            versions.append(int(match.group(1)))
    return sorted(versions)


def read_versioned(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Read the latest (or a given) committed version of a versioned table."""
    versions = table_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed version under {path}")
    chosen = versions[-1] if version is None else version
    return spark.read.parquet(f"{path}/v={chosen:08d}")


def commit_version(df: DataFrame, path: str) -> int:
    """Write ``df`` as the next version of a versioned table.

    Each version is its own folder and becomes visible to readers only once
    Spark has committed every file of it, so readers see either the previous
    version or the new one, never a mix.  Older versions stay readable.
    """
    spark = df.sparkSession
    versions = table_versions(spark, path)
    version = (versions[-1] + 1) if versions else 1
    df.write.mode("overwrite").parquet(f"{path}/v={version:08d}")
    return version


def save_text_lines(df: DataFrame, column: str, path: str) -> DataFrame:
    """Write one string column as text files, one line per row, and read them back."""
    df.select(column).write.mode("overwrite").text(path)
    return df.sparkSession.read.text(path).withColumnRenamed("value", column)
