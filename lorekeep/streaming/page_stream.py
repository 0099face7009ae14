"""Keep the spell catalog current while crawl responses arrive.

Each micro-batch parses the successful spell-page responses it received
into validated records and logs them with their fetch time.  The catalog is
the record of each url's latest logged fetch (greatest fetched_at, then
page_id), so responses may arrive in any order: an older fetch arriving late
never replaces a newer one, and a newer rejected fetch removes the url.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lorekeep.operators import crawl as cr
from lorekeep.streaming.upsert_log import COMPACT_EVERY, compact_latest, latest_per_key, read_log, write_batch

PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("spider", T.StringType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()), T.StructField("html", T.StringType())])
RECORD_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("name", T.StringType()),
    T.StructField("levels", T.MapType(T.StringType(), T.StringType())),
    T.StructField("components", T.ArrayType(T.StringType())), T.StructField("SR", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("reason", T.StringType())])
CATALOG_COLUMNS = ["name", "levels", "components", "SR", "status"]


def start_page_records_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                              spell_path: str = "/magic/all-spells/", available_now: bool = True) -> StreamingQuery:
    """Start turning crawl responses landing as Parquet files into logged records."""
    pages = spark.readStream.schema(PAGES_SCHEMA).parquet(landing)
    spells = cr.with_path_prefix(cr.successful(pages).where(F.col("spider") == "spell"), spell_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = cr.parsed(batch, ["headings", "markup"], keep=("url", "page_id", "fetched_at"))
        fields = cr.article_fields(cr.distinct_pages(parsed), ["url", "page_id", "fetched_at"])
        records = cr.catalog_records(fields, ["url", "page_id", "fetched_at"])
        write_batch(records.select(*[f.name for f in RECORD_SCHEMA.fields]), f"{out}/records", batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            compact_latest(spark, f"{out}/records", RECORD_SCHEMA, ["url"],
                           [F.col("fetched_at"), F.col("page_id")], batch_id)

    writer = spells.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _latest(spark: SparkSession, out: str) -> DataFrame:
    log = read_log(spark, f"{out}/records", RECORD_SCHEMA)
    return latest_per_key(log, ["url"], [F.col("fetched_at"), F.col("page_id")],
                          ["page_id", *CATALOG_COLUMNS, "reason"])


def read_catalog(spark: SparkSession, out: str) -> DataFrame:
    """Accepted records, one per url whose latest successful fetch was accepted."""
    return _latest(spark, out).where(F.col("status") != "rejected").select("url", *CATALOG_COLUMNS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Urls whose latest successful fetch was rejected, with the reason."""
    return _latest(spark, out).where(F.col("status") == "rejected").select("url", "page_id", "reason")
