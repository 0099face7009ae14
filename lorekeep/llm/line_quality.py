"""Line-first text cleaning with built-in expressions only.

Every line is judged on its own: does it end like a sentence, does it look
like navigation, does it hold boilerplate wording, does it stand in many
unrelated documents of the corpus?  Failing lines are removed,
and a document that loses too much of its text that way is rejected whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
# A sentence's end in Latin, Greek, Cyrillic, East Asian, Indic, Arabic, Armenian, Ethiopic, Tibetan, Burmese and Khmer
# writing; closing quotes and brackets may follow.
SENTENCE_END = "[.!?…:;。！？：；｡।॥؟؛۔։።፧།။។][\"'”’»)\\]」』】）》〉]*$"
SEPARATORS = "|»>•"
BOILERPLATE = ("all rights reserved", "terms of use", "privacy policy", "accept cookies", "enable javascript",
               "click here", "sign up for our newsletter")


def _whole_rows(docs: DataFrame, text: str) -> DataFrame:
    """``_row`` with all columns and ``_text``, so that working columns can have any name."""
    return docs.select(F.struct("*").alias("_row"), F.coalesce(F.col(text), F.lit("")).alias("_text"))


def _own_columns(docs: DataFrame, *results: str) -> list[Column]:
    return [F.col("_row")[name].alias(name) for name in docs.drop(*results).columns]


def text_measures(docs: DataFrame, text: str = "text", window: int = 5) -> DataFrame:
    """Add word, symbol and repetition counts of every text.

    ``n_words`` and ``word_chars`` count words and their characters,
    ``n_symbols`` the characters of ``SYMBOLS``, ``n_dup_lines`` the lines with
    a word that equal an earlier line, ``n_repeat_words`` the words covered by
    a ``window``-word sequence that stands more than once in the text.  A null
    or empty text has zeros.  Repeated sequences are found by sorting the
    sequence hashes of one text, so a long text costs little more per word.
    Other columns stay; those named like a measure are replaced by it.
    """
    value = F.col("_text")
    steps = _whole_rows(docs, text).withColumn("_words", F.filter(F.split(value, SPACES), lambda w: w != ""))
    steps = steps.withColumn("_lines", F.filter(F.split(value, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")))
    in_window = ", ".join(f"_words[i + {k}]" for k in range(window))
    steps = steps.withColumn("_hashes", F.expr(
        f"if(size(_words) >= {window}, transform(sequence(0, greatest(0, size(_words) - {window})),"
        f" i -> xxhash64({in_window})), cast(array() as array<bigint>))"))
    steps = steps.withColumn("_ranked", F.expr(
        "if(size(array_distinct(_hashes)) < size(_hashes),"
        " sort_array(transform(_hashes, (h, i) -> struct(h as h, i as i))), null)"))
    steps = steps.withColumn("_places", F.expr(
        "sort_array(transform(filter(_ranked, (e, j) -> coalesce(e.h = get(_ranked, j - 1).h, false)"
        " or coalesce(e.h = get(_ranked, j + 1).h, false)), e -> e.i))"))
    covered = (f"coalesce(aggregate(transform(_places, (p, j) -> least({window}L, cast(coalesce("
               f"get(_places, j + 1) - p, {window}) as bigint))), 0L, (total, n) -> total + n), 0L)")
    return steps.select(
        *_own_columns(docs, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length(value) - F.length(F.translate(value, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr(covered).alias("n_repeat_words"))


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line, F.lit(" \t\x0b\f\r")))


def corpus_boilerplate(docs: DataFrame, text: str = "text", share: float = 0.001, least: int = 20) -> list[int]:
    """Hashes of lines that stand beside different lines in ``share`` of all documents, and ``least`` times at the least.

    A line's neighbour is the one before it or, for the first, the one after it.
    Copies of a document bring the same neighbours, so they make nothing
    boilerplate.  There are at most ``1 / share`` such lines for each line of an
    average document, however large the corpus.
    """
    lines = F.filter(F.transform(F.split(F.col(text), "\n"), _line_key), lambda key: key != _line_key(F.lit("")))
    placed = docs.select(lines.alias("lines")).where(F.size("lines") > 1).select("lines", F.posexplode("lines").alias("at", "line"))
    beside = placed.select("line", F.when(F.col("at") > 0, F.get("lines", F.col("at") - 1)).otherwise(F.get("lines", F.lit(1))).alias("beside"))
    wanted = max(least, share * docs.count())
    found = beside.distinct().groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= wanted)
    return sorted(row[0] for row in found.select("line").collect())


def line_passes(line: Column, lower: Column, phrases: Sequence[str] = BOILERPLATE) -> Column:
    """True for a line that ends like a sentence and is neither navigation nor boilerplate.

    ``lower`` is the same line in lower case.  Navigation has three or more
    items between separators.
    """
    # Nine characters are enough for the closing marks and keep long lines cheap.
    ends = F.right(F.rtrim(line, F.lit(" \t\x0b\f\r")), F.lit(9)).rlike(SENTENCE_END)
    separated = reduce(or_, [F.contains(line, F.lit(mark)) for mark in SEPARATORS])
    items = F.length(line) - F.length(F.translate(line, SEPARATORS, ""))
    holds = reduce(or_, [F.contains(lower, F.lit(phrase)) for phrase in phrases])
    return ends & ~(separated & (items >= 2)) & ~holds


def clean_lines(docs: DataFrame, text: str = "text", max_lost: float = 0.5, boilerplate: Sequence[int] = ()) -> DataFrame:
    """Remove failing lines; add ``clean_text``, ``lost_share`` and ``enough_left``.

    Lines whose hashes are in ``boilerplate`` (see :func:`corpus_boilerplate`) fail too.

    ``lost_share`` is the share of characters (line ends aside) that stood in
    removed lines, and ``enough_left`` is false where it exceeds ``max_lost``.
    A null or blank text loses nothing and has nothing left: its
    ``clean_text`` is empty, its share 0 and ``enough_left`` false.  Other
    columns stay; those named like a result are replaced by it.
    """
    value = F.col("_text")

    def passes(line: Column, lower: Column) -> Column:
        own = line_passes(line, lower)
        return own & ~_line_key(line).isin(list(boilerplate)) if boilerplate else own

    # The lambda refers to its columns more than once, which keeps Spark from computing them anew for each line.
    steps = _whole_rows(docs, text).withColumn("_lower", F.split(F.lower(value), "\n"))
    steps = steps.withColumn("_kept", F.filter(F.split(value, "\n"), lambda line, i: passes(line, F.get("_lower", i))))
    total = F.length(value) - F.size("_lower") + 1
    left = F.length(F.array_join("_kept", ""))
    share = F.when(total > 0, 1 - left / total).otherwise(F.lit(0.0))
    return steps.select(*_own_columns(docs, "clean_text", "lost_share", "enough_left"),
                        F.array_join("_kept", "\n").alias("clean_text"), share.alias("lost_share"),
                        ((share <= max_lost) & value.rlike("[^\\x20\\x09-\\x0D]")).alias("enough_left"))
