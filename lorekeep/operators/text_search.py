"""Full-text search: a stored word index of pages and scores by word rarity and page length.

The index has one row per word and page, in word order, so that a search reads
only the parts of the table that can hold its words.  Scores follow BM25.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K1, B = 1.2, 0.75  # how soon repeats stop counting; how much long pages are marked down


def words_of(texts: Column) -> Column:
    """The longest runs of letters, marks and digits in each of ``texts``, in lower case."""
    runs = F.transform(texts, lambda text: F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)))
    return F.transform(F.flatten(runs), F.lower)


def page_lengths(pages: DataFrame) -> DataFrame:
    """``(url, length)``: how many words each page has, pages without any included."""
    return pages.select("url", F.coalesce(F.array_size("words"), F.lit(0)).alias("length"))


def word_index(pages: DataFrame) -> DataFrame:
    """``(word, url, times, length)``, in word order; a very common word is spread over several parts."""
    postings = (pages.select("url", F.array_size("words").alias("length"), F.explode("words").alias("word"))
                .groupBy("url", "length", "word").agg(F.count("*").alias("times")))
    return postings.select("word", "url", "times", "length").repartitionByRange("word", "url").sortWithinPartitions("word", "url")


def search(index: DataFrame, lengths: DataFrame, words: Sequence[str]) -> DataFrame:
    """``(url, matched, score)`` of every page with at least one of ``words``, case ignored."""
    pages, average = lengths.agg(F.count("*"), F.avg("length")).first()
    hits = index.where(F.col("word").isin(sorted({word.lower() for word in words})))
    rarity = F.log(1 + (pages - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    weight = (K1 + 1) * F.col("times") / (F.col("times") + K1 * (1 - B) + K1 * B * F.col("length") / F.lit(average))
    scored = hits.join(hits.groupBy("word").agg(F.count("*").alias("holders")), "word")
    return scored.groupBy("url").agg(F.count("*").cast("int").alias("matched"), F.sum(rarity * weight).alias("score"))
