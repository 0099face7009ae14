"""Remove long word sequences that occur elsewhere in the corpus, with suffix automata.

Texts are compared in reference shards: the passages that share an anchor
(see :mod:`lorekeep.llm.repeats`) and so may hold equal sequences.  A shard's
suffix automaton is built where its passages are, and each passage streamed
through it has, at every word, the length of the longest sequence ending
there that also ends elsewhere: its matching statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.llm.repeats import WHOLE, find_repeats, merged_spans
from lorekeep.llm.text_units import Words


class SuffixAutomaton:
    """The suffix automaton of all passages added so far."""

    def __init__(self) -> None:
        self._next: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        self._ends: list[int] = []  # the state reached at each word, separators included
        self._last = 0
        self._extend(-1)  # so that no beginning of the whole sequence ever occurs again

    def add(self, words: list) -> range:
        """Stream one passage in; returns the places of its words."""
        first = len(self._ends)
        for word in words:
            self._extend(word)
        self._extend(-1 - first)  # a separator that no passage holds
        return range(first, first + len(words))

    def _extend(self, word) -> None:
        following, link, length = self._next, self._link, self._length
        new = len(length)
        following.append({})
        link.append(0)
        length.append(length[self._last] + 1)
        state = self._last
        while state >= 0 and word not in following[state]:
            following[state][word] = new
            state = link[state]
        if state >= 0:
            target = following[state][word]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(length)
                following.append(following[target].copy())
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and following[state].get(word) == target:
                    following[state][word] = copy
                    state = link[state]
                link[target] = link[new] = copy
        self._last = new
        self._ends.append(new)

    def matched(self, places: range) -> np.ndarray:
        """For each place the length of the longest sequence ending there that ends elsewhere too."""
        return np.array([self._length[self._link[self._ends[p]]] for p in places], np.int64)


def _settle(width: int, shard_words: int):
    def settle_shard(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        automaton = SuffixAutomaton()
        places = [automaton.add(body.split()) for _, _, _, body in rows]
        spans = []
        for (_, _, copies, _), own in zip(rows, places, strict=True):
            if copies > 1:
                spans.append([0, WHOLE])
                continue
            matched = automaton.matched(own)
            ends = np.flatnonzero(matched >= width)
            spans.append(merged_spans(np.stack([ends + 1 - matched[ends], ends + 1], axis=1)).ravel().tolist())
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
             pa.array(spans, pa.list_(pa.int32()))], names=["anchor", "run", "spans"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(v.as_py() for v in row) for batch in batches for row in zip(*batch.columns, strict=True))
        shard, words = [], 0
        for _, group in groupby(rows, key=lambda row: row[0]):
            group = list(group)
            shard += group
            words += sum(body.count(b" ") + 1 for _, _, _, body in group)
            if words >= shard_words:
                yield settle_shard(shard)
                shard, words = [], 0
        if shard:
            yield settle_shard(shard)

    return settle


def remove_repeated_words(docs: DataFrame, min_words: int = 35, gram: int = 12, text: str = "text",
                          key: str = "doc_id", shard_words: int = 20_000, hot_runs: int = 20_000) -> DataFrame:
    """Cut out of every text the sequences of ``min_words`` or more words that also stand elsewhere.

    "Elsewhere" is any other place of the corpus, the same text included, and
    sequences are judged on the input: all copies go, the first one too.
    Returns ``key``, ``n_words``, ``n_removed``, ``spans`` (removed words,
    start and end, flat) and ``kept_text``, the other words joined by single
    spaces.  A null, empty or short text keeps its words.  Rows with a null key
    are left out, since no result could name them; rows with equal keys and
    texts are copies of each other.
    """

    def units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = Words(data, offsets)
        return words.hashes, words.bounds

    def body(data: bytes):
        words = data.split()
        return lambda start, end: b" ".join(words[start:end])

    spans = find_repeats(docs, units, body, _settle(min_words, shard_words), min_words, gram, key, text, hot_runs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                out = []
                for value, found in zip(batch.column(1), batch.column(2), strict=True):
                    words = (value.as_py() or "").encode().split()
                    removed = merged_spans(found.values.to_numpy()) if found.is_valid else np.zeros((0, 2), np.int64)
                    kept, done = [], 0
                    for start, end in removed.tolist():
                        kept += words[done:start]
                        done = end
                    kept += words[done:]
                    out.append((len(words), len(words) - len(kept), removed.ravel().tolist(), b" ".join(kept).decode()))
                n, gone, removed, left = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(n, pa.int64()), pa.array(gone, pa.int64()),
                     pa.array(removed, pa.list_(pa.int32())), pa.array(left, pa.string())],
                    names=[key, "n_words", "n_removed", "spans", "kept_text"])

    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, f"{key} long, n_words long, n_removed long, spans array<int>, kept_text string")
