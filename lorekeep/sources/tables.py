"""Parquet tables in a folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base, name))


def inline_table(spark: SparkSession, rows: list, schema) -> DataFrame:
    """A small table from local rows (parameters, hand-made cases); not for data."""
    return spark.createDataFrame(rows, schema)


def sql_view(df: DataFrame, name: str, query: str) -> DataFrame:
    """Register ``df`` as a temporary view and run ``query`` against it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)


def format_rows(df: DataFrame, template: str, *columns: str) -> DataFrame:
    """One ``line`` per row, rendered with a ``printf``-style template."""
    from pyspark.sql import functions as F
    return df.select(F.format_string(template, *columns).alias("line"))
