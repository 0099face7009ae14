"""Inverted index from tagged records: spell term -> monster names.

A tagged record is ``(name array<string>, spells array<string>)``: the text
nodes of a monster's heading and the spell link texts of its page.  Every
term pairs with every name of the same record.  Terms and names compare
exactly (case and inner spaces matter); names are sorted by code point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

NAMES_SEPARATOR = " | "
LINE_SEPARATOR = " ::: "
# Keyword rule for healing spells: any group matches when all its words occur.
HEALING_KEYWORDS = [["heal"], ["cure", "wounds"]]


def explode_postings(tagged: DataFrame, terms_col: str = "spells", names_col: str = "name") -> DataFrame:
    """``(term, name)`` for every term x name of each record; empty or null lists give none."""
    return (tagged.select(F.explode(terms_col).alias("term"), names_col)
            .select("term", F.explode(names_col).alias("name")))


def inverted_index(postings: DataFrame, sep: str = NAMES_SEPARATOR) -> DataFrame:
    """``(term, names, names_text)`` with the distinct names of each term, sorted.

    Postings are reduced to distinct ``(term, name)`` pairs first; that shuffle
    spreads a very common term over many tasks, and the second aggregate then
    sees each name once per map task.
    """
    pairs = postings.where(F.col("term").isNotNull() & F.col("name").isNotNull()).distinct()
    return (pairs.groupBy("term").agg(F.array_sort(F.collect_list("name")).alias("names"))
            .select("term", "names", F.array_join("names", sep).alias("names_text")))


def keyword_match(text: Column, any_of_all: Sequence[Sequence[str]] = HEALING_KEYWORDS) -> Column:
    """OR over groups of AND over case-sensitive substrings."""
    cond = F.lit(False)
    for group in any_of_all:
        part = F.lit(True)
        for word in group:
            part = part & text.contains(word)
        cond = cond | part
    return F.coalesce(cond, F.lit(False))


def keyword_search(index: DataFrame, any_of_all: Sequence[Sequence[str]] = HEALING_KEYWORDS) -> DataFrame:
    """Index entries whose term matches the keyword rule."""
    return index.where(keyword_match(F.col("term"), any_of_all))


def term_lookup(index: DataFrame, term: str) -> DataFrame:
    """The entry whose term equals ``term`` exactly."""
    return index.where(F.col("term") == F.lit(term))


def index_lines(index: DataFrame, sep: str = LINE_SEPARATOR) -> DataFrame:
    """One text line per entry: term, separator, names text."""
    return index.select(F.concat_ws(sep, "term", "names_text").alias("line"))


def term_page_counts(tagged: DataFrame, key_col: str = "url", terms_col: str = "spells") -> DataFrame:
    """``(term, monsters)``: distinct pages listing each exact term."""
    return (tagged.select(key_col, F.explode(terms_col).alias("term"))
            .where(F.col("term").isNotNull())
            .groupBy("term").agg(F.count_distinct(key_col).alias("monsters")))


def top_terms(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` terms with most pages (ties by term), numbered from 1."""
    top = counts.orderBy(F.col("monsters").desc(), F.col("term").asc()).limit(k)
    order = Window.orderBy(F.col("monsters").desc(), F.col("term").asc())
    return top.withColumn("rank", F.row_number().over(order))


def keyword_pages(tagged: DataFrame, key_col: str = "url", terms_col: str = "spells",
                  any_of_all: Sequence[Sequence[str]] = HEALING_KEYWORDS) -> DataFrame:
    """``(url, matches)``: pages listing a keyword-matching term, with how many distinct ones."""
    terms = (tagged.select(key_col, F.explode(terms_col).alias("term"))
             .where(keyword_match(F.col("term"), any_of_all)))
    return terms.groupBy(key_col).agg(F.count_distinct("term").alias("matches"))


def approx_term_page_counts(tagged: DataFrame, key_col: str = "url", terms_col: str = "spells") -> DataFrame:
    """``(term, monsters)``: how many distinct pages list each term.

    The counts are exact: with many small terms a sketch leaves any stated
    error for some of them.  Two aggregates, first by term and page, keep a term
    that a large share of pages lists from meeting in one task.
    """
    return (tagged.select(key_col, F.explode(terms_col).alias("term"))
            .where(F.col("term").isNotNull())
            .select("term", key_col).distinct().groupBy("term")
            .agg(F.count(key_col).cast("double").alias("monsters")))
