"""The corpus operators applied to the tables of a folder, with a digest of what each returns.

Every job is a function ``(spark, base)`` over ``<base>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorekeep.llm.byte_repeats import remove_repeated_bytes
from lorekeep.llm.chat_format import format_conversations, read_back
from lorekeep.llm.collocations import mine_collocations
from lorekeep.llm.contamination import find_contamination
from lorekeep.llm.filter_audit import audit_filters, text_failures
from lorekeep.llm.language_id import held_out, identify_languages, language_samples
from lorekeep.llm.license_scan import scan_licenses
from lorekeep.llm.line_quality import clean_lines, corpus_boilerplate, text_measures
from lorekeep.llm.near_copies import group_near_copies
from lorekeep.llm.piece_bpe import decode_pieces, encode_pieces
from lorekeep.llm.shard_packing import pack_shards
from lorekeep.llm.word_bpe import decode_ids, encode_texts
from lorekeep.llm.word_repeats import remove_repeated_words
from lorekeep.sources.tables import read_table


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return read_table(spark, base, "documents").select("doc_id", "text", *columns)


def repeated_words(spark: SparkSession, base: str) -> DataFrame:
    """Remove sequences of 35 or more words that stand anywhere else in the documents."""
    cut = remove_repeated_words(_documents(spark, base), min_words=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into 16 shards of nearly equal bytes, equal texts together."""
    packed = pack_shards(_documents(spark, base), n_shards=16)
    return packed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training and digest what can be read back from the formatted text."""
    back = read_back(format_conversations(turns))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def line_quality(spark: SparkSession, base: str) -> DataFrame:
    """Judge every document by its repetitions and by how much of its text fails line by line."""
    docs = _documents(spark, base)
    judged = clean_lines(text_measures(docs), boilerplate=corpus_boilerplate(docs))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("enough_left")).alias("kept"), "lost_share")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold most of a benchmark item's text, in any order of its passages."""
    return find_contamination(_documents(spark, base), read_table(spark, base, "benchmark"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predict every document's language, having learned from three folds of four."""
    docs = _documents(spark, base, "lang")
    samples = language_samples(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs.drop("lang"), samples)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """License phrases and near-complete license notices of every document."""
    return scan_licenses(_documents(spark, base)).drop("text")


def repeated_bytes(spark: SparkSession, base: str) -> DataFrame:
    """Remove strings of 200 or more bytes that stand anywhere else in the documents."""
    cut = remove_repeated_bytes(_documents(spark, base), min_bytes=200)
    return cut.select("doc_id", "n_bytes", "n_removed", (F.size("spans") / 2).cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode every document with a word vocabulary, decode it again and digest both."""
    path = tokenizer_file or default_tokenizer()
    ids = encode_texts(_documents(spark, base), path).select("doc_id", "ids")
    return _digested(decode_ids(ids, path))


def piece_digests(spark: SparkSession, base: str, model_file: str | None = None) -> DataFrame:
    """Encode every document into sentence pieces with an end id, decode it again and digest both."""
    path = model_file or default_tokenizer("piece_bpe_32k.model")
    ids = encode_pieces(_documents(spark, base), path).select("doc_id", "ids")
    return _digested(decode_pieces(ids, path))


def _digested(tokens: DataFrame) -> DataFrame:
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """Group documents whose 4-word shingles agree to 85 % or more."""
    return group_near_copies(_documents(spark, base), shingle_words=4, percent=85)


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What each of five text filters removes per language, in all 120 orders, and which good and toxic documents go."""
    labels = read_table(spark, base, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = text_failures(_documents(spark, base, "lang")).join(labels, "doc_id", "left")
    return audit_filters(judged, "ABCDE", part="lang")


def language_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 phrases of two or three words that hang together most in each language."""
    return mine_collocations(read_table(spark, base, "documents").select("text", "lang"))
