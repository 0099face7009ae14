"""Scraper exports of spell records as JSON.

Exports come in two layouts: JSON lines (``.jl``, one object per line) and a
JSON array (``.json``) whose first and last lines are the brackets and whose
other lines each hold one object followed by a comma.  Records are read with a
declared schema -- ``levels`` is a class -> level map, not the struct that
schema inference would build -- and lines that do not parse are kept aside.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lorekeep.session import scratch_dir
from lorekeep.sources.storage import remove_own_path

RECORD_FIELDS = [
    T.StructField("name", T.StringType()),
    T.StructField("levels", T.MapType(T.StringType(), T.StringType())),
    T.StructField("components", T.ArrayType(T.StringType())),
    T.StructField("SR", T.StringType()),
]
RECORD_SCHEMA = T.StructType(RECORD_FIELDS)
CATALOG_SCHEMA = T.StructType(RECORD_FIELDS + [T.StructField("source_url", T.StringType())])

_CORRUPT = "_unparsed"
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def json_scan(spark: SparkSession, path: str, schema: T.StructType | None = RECORD_SCHEMA,
              array: bool = False) -> DataFrame:
    """Read JSON records from files: JSON lines, or one whole-file array when ``array``."""
    reader = spark.read.option("multiLine", str(bool(array)).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def json_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write records as JSON lines files (splittable, one object per line)."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def parse_record(text: Column, schema: T.StructType = RECORD_SCHEMA) -> Column:
    """Parse one JSON object text with ``schema``; the struct's ``_unparsed``
    field holds the text when it is not a JSON object of that shape."""
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(_CORRUPT, T.StringType())])
    return F.from_json(text, with_corrupt, _PARSE_OPTIONS)


class ParsedExports(NamedTuple):
    records: DataFrame
    quarantine: DataFrame


def record_lines(lines: DataFrame) -> DataFrame:
    """The record lines of export files given as ``(file, line_no, line)`` rows.

    Blank lines are dropped.  In array files the first and last lines are the
    brackets, and one trailing comma is cut from every other line.  Output
    columns: ``file, line_no, line, record_text``.
    """
    is_array = F.col("file").endswith(".json")
    # One row per file: the partial aggregate is tiny, so the join back is a
    # broadcast (chosen at run time) and the lines themselves never shuffle.
    last_lines = lines.groupBy("file").agg(F.max("line_no").alias("_last_line"))
    with_bounds = lines.join(last_lines, "file", "left")
    blank = F.col("line").rlike(r"^\s*$")
    bracket = is_array & ((F.col("line_no") == 1) | (F.col("line_no") == F.col("_last_line")))
    text = F.when(is_array, F.regexp_replace("line", ",$", "")).otherwise(F.col("line"))
    return (with_bounds.where(~blank & ~bracket)
            .select("file", "line_no", "line", text.alias("record_text")))


def single_object(text: Column, schema: T.StructType = RECORD_SCHEMA) -> Column:
    """True when the text is exactly one JSON object (whitespace aside).

    The JSON reader stops after the first complete value, so a line such as
    ``{"a": 1} junk`` or ``{...},{...}`` would otherwise pass; wrapped in
    brackets it must parse as an array holding exactly one object.
    """
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema),
                          {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.coalesce((F.size(wrapped) == 1) & F.get(wrapped, 0).isNotNull(), F.lit(False))


def _parsed_lines(lines: DataFrame) -> tuple[DataFrame, Column]:
    parsed = record_lines(lines).withColumn("_r", parse_record(F.col("record_text")))
    bad = (F.col("_r").isNull() | F.col(f"_r.{_CORRUPT}").isNotNull()
           | ~single_object(F.col("record_text")))
    return parsed, bad


def good_record_texts(lines: DataFrame) -> DataFrame:
    """``(file, line_no, record_text)`` of the record lines that parse."""
    parsed, bad = _parsed_lines(lines)
    return parsed.where(~bad).select("file", "line_no", "record_text")


def classify_export_lines(lines: DataFrame) -> DataFrame:
    """Record lines with their parse ``_r`` and a ``_good`` flag, for splitting later."""
    parsed, bad = _parsed_lines(lines)
    return parsed.withColumn("_good", ~bad)


def split_classified(classified: DataFrame) -> ParsedExports:
    """Records and quarantine from :func:`classify_export_lines` output."""
    records = classified.where("_good").select(
        "file", "line_no", *[F.col(f"_r.{f.name}").alias(f.name) for f in RECORD_FIELDS])
    quarantine = classified.where(~F.col("_good")).select("file", "line_no", "line")
    return ParsedExports(records, quarantine)


def parse_export_lines(lines: DataFrame) -> ParsedExports:
    """Parse export lines into records with the declared schema, quarantining bad lines."""
    parsed, bad = _parsed_lines(lines)
    records = parsed.where(~bad).select(
        "file", "line_no", *[F.col(f"_r.{f.name}").alias(f.name) for f in RECORD_FIELDS])
    quarantine = parsed.where(bad).select("file", "line_no", "line")
    return ParsedExports(records, quarantine)


def flatten_schema(schema: T.StructType, prefix: str = "") -> list[tuple[str, str]]:
    """Leaf field paths of a nested schema with their type names."""
    out: list[tuple[str, str]] = []
    for field in schema.fields:
        path = prefix + field.name
        if isinstance(field.dataType, T.StructType):
            out.extend(flatten_schema(field.dataType, path + "."))
        else:
            out.append((path, field.dataType.simpleString()))
    return out


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``(path, type)`` rows for the leaf fields of a DataFrame's schema."""
    return spark.createDataFrame(flatten_schema(df.schema), "path string, type string")


def inferred_schema_report(spark: SparkSession, record_texts: DataFrame) -> DataFrame:
    """Infer the schema JSON readers would give the record texts; one row per leaf path.

    The texts are written once as JSON lines and read back with inference, so
    the type inference runs as a distributed Spark job over every record.
    Inference keeps keys exactly as written, so spelling variants of a map key
    become separate struct fields.
    """
    scratch = scratch_dir(spark, "inferred_schema_report")
    record_texts.select(F.col("record_text").alias("value")).write.text(scratch)
    # Keys that differ only in case are distinct fields of the export.
    previous = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        inferred = (spark.read.option("samplingRatio", "1.0")
                    .option("allowSingleQuotes", "false")
                    .option("dropFieldIfAllNull", "false")
                    .json(scratch)).schema
    finally:
        spark.conf.set("spark.sql.caseSensitive", previous)
    remove_own_path(spark, scratch)
    rows = flatten_schema(T.StructType([f for f in inferred.fields if f.name != "_corrupt_record"]))
    return spark.createDataFrame(rows, "path string, type string")
