"""The word sequences of two or three words that hang together most, for each language.

A phrase scores low if its parts also stand apart often.  Phrases grow word by
word, best first: what a pair and its words count bounds the score of every
phrase that continues it, so only pairs whose bound reaches the frontier are
grown.  The frontier moves down until enough phrases above it have survived;
nothing below it can then change the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lorekeep.llm.tables import stored
from lorekeep.llm.text_units import SpanHash, Words, mix, text_chunks
from lorekeep.session import in_small_batches

CHUNK_BYTES = 1_000_000
MARK_BITS = 27  # the marks take 16 MB, however many phrases they stand for
_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_APART = _BREAK | np.isin(np.arange(256), list(b" \t"))
BEGINS, ENDS, LEADS = 1, 2, 3  # a pair may begin a phrase that reaches the frontier, may end one, is above it itself


def _places(hashes: np.ndarray, kind: int) -> np.ndarray:
    return mix(hashes + np.uint64(kind)) >> np.uint64(64 - MARK_BITS)


def _marks(phrases: DataFrame) -> np.ndarray:
    """A table with one bit set for each ``phrase`` and ``kind``.

    Phrases may share a bit.  A mark therefore only tells where counting could
    be spared; what is counted beyond that falls out later.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = batch.column(1).to_numpy()
            for row, end, data, offsets in text_chunks(batch.column(0), CHUNK_BYTES):
                words = Words(data, offsets, space=_APART)
                whole = SpanHash(words.hashes).spans(words.bounds[:-1], words.bounds[1:])
                bits = np.unique(np.concatenate([_places(whole[kinds[row:end] == k], k) for k in np.unique(kinds[row:end])]))
                yield pa.RecordBatch.from_arrays([pa.array((bits >> np.uint64(6)).view(np.int64)),
                                                  pa.array((np.uint64(1) << (bits & np.uint64(63))).view(np.int64))], names=["word", "bits"])

    words = phrases.mapInArrow(place, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(1 << (MARK_BITS - 6), np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def _marked(table: np.ndarray, hashes: np.ndarray, kind: int) -> np.ndarray:
    at = _places(hashes, kind)
    return (table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _grown(table: np.ndarray | None, span: SpanHash, size: int) -> np.ndarray | None:
    """Which runs of ``size`` words are worth counting."""
    if size == 1:
        return None
    parts = span.grams(size - 1)
    if size == 2:
        frequent = _marked(table, parts, BEGINS)
        return frequent[:-1] & frequent[1:]
    leads = _marked(table, parts, LEADS)
    return _marked(table, parts, BEGINS)[:-1] & _marked(table, parts, ENDS)[1:] | leads[:-1] | leads[1:]


def _count(texts: DataFrame, size: int, marks: np.ndarray | None = None) -> DataFrame:
    """``lang``, ``phrase`` and ``f``: how often runs of ``size`` words stand within a piece of text.

    Single words come with one empty phrase for each language, the number of all its words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                own = batch.column(1).filter(pc.equal(langs.indices, number))
                for _, _, data, offsets in text_chunks(own, CHUNK_BYTES):
                    phrases, counts = _counted(data, offsets, size, shared.value)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), phrases, pa.array(counts)],
                                                     names=["lang", "phrase", "f"])

    return texts.mapInArrow(count, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _counted(data: np.ndarray, offsets: np.ndarray, size: int, marks: np.ndarray | None) -> tuple[pa.Array, np.ndarray]:
    words = Words(data, offsets, lower=True, space=_APART)
    lengths = words.ends - words.starts
    capital = (data >= 0x41) & (data <= 0x5A)
    letters = (data + (capital * 0x20).astype(np.uint8))[~_APART[data]]
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    names = pa.StringArray.from_buffers(len(lengths), pa.py_buffer(ends), pa.py_buffer(letters)).dictionary_encode()
    number = names.indices.to_numpy().astype(np.int64)
    if size == 1:
        counts = np.bincount(number, minlength=len(names.dictionary))
        return pa.concat_arrays([names.dictionary, pa.array([""])]), np.append(counts, len(number))
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    piece = np.cumsum(_BREAK[data])[words.starts] + text  # grows with every break and every text
    last = size - 1
    at = np.flatnonzero((piece[:-last] == piece[last:]) & _grown(marks, SpanHash(words.hashes), size)) if len(number) > last else number[:0]
    kind = number[at]
    for step in range(1, size):
        _, kind = np.unique(kind * len(names.dictionary) + number[at + step], return_inverse=True)
    _, first, counts = np.unique(kind, return_index=True, return_counts=True)
    parts = [names.dictionary.take(pa.array(number[at[first] + step])) for step in range(size)]
    return pc.binary_join_element_wise(*parts, " "), counts


def _score(a: str, left: str, right: str) -> str:
    """The exact score of a cut; products take up to 37 digits."""
    a, left, right = (f"cast({name} as decimal(14,0))" for name in (a, left, right))
    return f"(1000000BD * {a} * {a}) div ({left} * {right})"


def _at_least(part: str, whole: str) -> F.Column:
    return F.expr(f"1000000BD * cast({part} as decimal(14,0)) >= frontier * cast({whole} as decimal(14,0))")


def mine_collocations(docs: DataFrame, top: int = 2000, least: int = 10, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (ASCII), split into pieces at ``.,;:!?`` and line
    ends, and those into words at spaces and tabs.  A phrase is two or three
    words that stand ``a`` times, ``least`` or more, in a row within a piece.
    Cut into a first part, counted ``l`` times, and a rest, counted ``r`` times,
    it scores ``1000000 * a * a / (l * r)``, rounded down; its lowest cut counts
    and among equal ones the first.  A pair is left out if a longer phrase
    accounts for half of its places or more.  ``n`` counts all words of the
    language.  Equal scores are ranked by ``a``, then by phrase.

    A null language is ``und``, and a null text has no words.  Repeated rows
    count as often as they stand there.  A language without such phrases has no rows.
    """
    texts = in_small_batches(docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text")))
    words = stored(_count(texts, 1).where((F.col("f") >= least) | (F.col("phrase") == "")), "word-counts")
    totals = words.where("phrase = ''").select("lang", F.col("f").alias("n"))
    words = words.where("phrase <> ''")
    marks = _marks(words.select("phrase", F.lit(BEGINS).alias("kind")))
    part = [F.substring_index("phrase", " ", 1).alias("x"), F.substring_index("phrase", " ", -1).alias("y")]
    pairs = (_count(texts, 2, marks).where(F.col("f") >= least).select("*", *part)
             .join(words.select("lang", F.col("phrase").alias("x"), F.col("f").alias("l")), ["lang", "x"])
             .join(words.select("lang", F.col("phrase").alias("y"), F.col("f").alias("r")), ["lang", "y"])
             .select("lang", "phrase", F.col("f").alias("a"), "l", "r", F.expr(_score("f", "l", "r")).alias("score")))
    pairs = stored(pairs, "pair-counts")

    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found, open_pairs, reach = [], pairs, 2 * top
    while not open_pairs.isEmpty():
        frontier = (open_pairs.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= reach).groupBy("lang")
                    .agg(F.when(F.count("*") == reach, F.min("score")).otherwise(0).alias("frontier")))
        frontier = stored(frontier, "frontier")
        above = stored(_above_frontier(texts, open_pairs.join(frontier, "lang"), frontier, least), "above-frontier")
        settled = (frontier.join(above.groupBy("lang").agg(F.count("*").alias("known")), "lang", "left")
                   .where((F.col("known") >= top) | (F.col("frontier") == 0)).select("lang"))
        found.append(above.join(settled, "lang", "left_semi"))
        open_pairs, reach = open_pairs.join(settled, "lang", "left_anti"), 4 * reach
    if not found:
        found = [pairs]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return (every.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def _above_frontier(texts: DataFrame, pairs: DataFrame, frontier: DataFrame, least: int) -> DataFrame:
    """All phrases that survive with the frontier's score or more; ``pairs`` carry their language's ``frontier``.

    A phrase stands no more often than either of its pairs, so it scores at
    most what its first pair counts against its first word, and what its last
    pair counts against its last word.
    """
    leading = F.col("score") >= F.col("frontier")
    kinds = F.array(F.when(_at_least("a", "l"), BEGINS), F.when(_at_least("a", "r"), ENDS), F.when(leading, LEADS))
    marks = _marks(pairs.select("phrase", F.explode(F.array_compact(kinds)).alias("kind")))
    growing = texts.join(F.broadcast(frontier.select("lang")), "lang", "left_semi")  # one row for each language
    triples = _count(growing, 3, marks).where(F.col("f") >= least).withColumnRenamed("f", "a3")
    first = pairs.select("lang", F.col("phrase").alias("first"), F.col("l").alias("x"), F.col("a").alias("xy"), "frontier")
    last = pairs.select("lang", F.col("phrase").alias("last"), F.col("r").alias("z"), F.col("a").alias("yz"))
    triples = (triples.withColumn("first", F.substring_index("phrase", " ", 2)).withColumn("last", F.substring_index("phrase", " ", -2))
               .join(first, ["lang", "first"]).join(last, ["lang", "last"])
               .withColumn("one", F.expr(_score("a3", "x", "yz"))).withColumn("two", F.expr(_score("a3", "xy", "z"))))
    triples = stored(triples, "triple-counts")
    early = F.col("one") <= F.col("two")
    scored = triples.select("lang", "phrase", F.col("a3").alias("a"), F.when(early, F.col("x")).otherwise(F.col("xy")).alias("l"),
                            F.when(early, F.col("yz")).otherwise(F.col("z")).alias("r"), F.least("one", "two").alias("score"), "frontier")
    longer = (triples.select("lang", F.explode(F.array("first", "last")).alias("phrase"), "a3")
              .groupBy("lang", "phrase").agg(F.max("a3").alias("a3")))
    alone = (pairs.where(leading).join(longer, ["lang", "phrase"], "left")
             .where(F.coalesce(2 * F.col("a3") < F.col("a"), F.lit(True))).drop("a3"))
    return alone.unionByName(scored.where(leading)).drop("frontier")
