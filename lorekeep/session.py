"""Session settings and shared storage locations.

Jobs that write tables or cut lineage need a folder every executor can see.
That folder is the session's ``spark.checkpoint.dir`` (a cluster sets it to
shared storage); ``spark.lorekeep.workspace`` overrides it for job outputs.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.lorekeep.workspace"

# Settings the jobs are written for: adaptive execution re-plans joins and
# partition counts at run time, splits skewed join partitions, and repeated
# map keys in parsed JSON keep their last value, as JSON readers do.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "lorekeep", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is set."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to shared storage (or "
            f"{WORKSPACE_CONF}) before running jobs that store tables"
        )
    return path.rstrip("/")


def workspace(spark: SparkSession) -> str:
    """Root folder for tables the jobs store."""
    path = spark.conf.get(WORKSPACE_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark) + "/lorekeep-tables"


def output_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over one set of inputs.

    The same job over the same input folder always lands in the same place, so
    a rerun overwrites its own earlier result and nothing else.
    """
    digest = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:16]
    return f"{workspace(spark)}/{job}/{digest}"


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's intermediate data."""
    return f"{workspace(spark)}/_scratch/{job}/{uuid.uuid4().hex}"


def in_small_batches(texts: DataFrame, limit: str = "4m") -> DataFrame:
    """``texts``, which from now on reach this session's Python workers in batches of about ``limit`` bytes.

    Spark otherwise sends 10,000 rows at once, which is much memory where texts are long.
    """
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", limit)
    return texts
