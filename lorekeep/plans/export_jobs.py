"""Jobs over the scrapers' JSON export files (``spell_feed``: one row per line)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from lorekeep.operators import catalog as cat
from lorekeep.plans import keep_result, result_dir
from lorekeep.sources.spell_exports import (classify_export_lines, good_record_texts, inferred_schema_report,
                                            parse_export_lines, split_classified)
from lorekeep.sources.storage import is_committed, save_table
from lorekeep.sources.tables import read_table


def ingest_exports(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Parse export lines, store good records and quarantined lines, return the records.

    The parsed lines are kept (memory, then disk) across the two writes so
    each line is parsed once; a lost block is simply recomputed.
    """
    classified = classify_export_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed = split_classified(classified)
        save_table(parsed.quarantine, f"{out}/quarantine")
        return save_table(parsed.records, f"{out}/records")
    finally:
        classified.unpersist()


def spell_export_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Good records of both export layouts, read with the declared schema."""
    out = result_dir(spark, "spell_export_ingest", base, ["spell_feed"])
    if is_committed(spark, f"{out}/records"):
        return spark.read.parquet(f"{out}/records")
    return ingest_exports(spark, read_table(spark, base, "spell_feed"), out)


def export_castable_spells(spark: SparkSession, base: str) -> DataFrame:
    """The catalog query run end to end from the export files."""
    parsed = parse_export_lines(read_table(spark, base, "spell_feed"))
    return cat.catalog_query(parsed.records, columns=("file", "line_no", "name", "components"))


def catalog_schema_report(spark: SparkSession, base: str) -> DataFrame:
    """Leaf paths and types of the schema inferred from the good export records."""
    def build() -> DataFrame:
        good = good_record_texts(read_table(spark, base, "spell_feed"))
        return inferred_schema_report(spark, good)

    return keep_result(spark, result_dir(spark, "catalog_schema_report", base, ["spell_feed"]), build)
