"""From raw documents to token ids: filter by language, remove copies, passages and leaks, encode.

Each stage takes ``(spark, docs, base)`` and returns documents for the next
one; ``run`` writes every stage's result to the shared workspace and reads it
back, so a stage never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorekeep.llm.byte_repeats import remove_repeated_bytes
from lorekeep.llm.contamination import find_contamination
from lorekeep.llm.jobs import default_tokenizer
from lorekeep.llm.language_id import identify_languages, language_samples
from lorekeep.llm.near_copies import group_near_copies
from lorekeep.llm.tables import stored
from lorekeep.llm.word_bpe import decode_ids, encode_texts
from lorekeep.session import in_small_batches
from lorekeep.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
TEXT_BATCH = "1m"  # documents reach Python in batches of about this many bytes


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep documents whose language is recognised, and set ``lang`` to it."""
    found = identify_languages(in_small_batches(docs.select(COLUMNS), TEXT_BATCH), language_samples(docs))
    return found.where("accepted").withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of each group of near copies (5-word shingles, 80 %) keep the document with the smallest id."""
    groups = group_near_copies(in_small_batches(docs.select(COLUMNS), TEXT_BATCH), shingle_words=5, percent=80).where("doc_id = component_id").select("doc_id").distinct()
    return docs.select(COLUMNS).join(groups, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages of 200 or more bytes that stand elsewhere too; documents with nothing left go."""
    cut = remove_repeated_bytes(in_small_batches(docs.select(COLUMNS), TEXT_BATCH), min_bytes=200, carry=["lang", "source"])
    # A cut may leave part of a character, which becomes a replacement character and goes as well.
    # Those that the text had before are set aside meanwhile, as a code point that stands for no character.
    kept, broken, aside = F.col("kept").cast("string"), "\N{REPLACEMENT CHARACTER}", "\uFDD0"
    left = F.translate(F.make_valid_utf8(F.replace(kept, F.lit(broken), F.lit(aside))), aside + broken, broken)
    return (cut.withColumn("text", F.when(F.col("n_removed") > 0, left).otherwise(kept))
            .where(F.col("text").rlike("\\S")).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item."""
    leaks = find_contamination(in_small_batches(docs.select(COLUMNS), TEXT_BATCH), read_table(spark, base, "benchmark")).select("doc_id").distinct()
    leaks = stored(leaks, "leaks")  # a short list of known size lets the documents stay where they are
    return docs.select(COLUMNS).join(leaks, "doc_id", "left_anti")


def encode_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace each text by its token ids and the text that they decode to.

    The ids are stored before they are decoded, so that a task runs one Python process at a time and not two.
    """
    path = default_tokenizer()
    ids = encode_texts(in_small_batches(docs.select(COLUMNS), TEXT_BATCH), path).drop("text")
    return decode_ids(stored(ids, "token-ids"), path)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` table of ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
