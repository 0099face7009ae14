"""Remove long byte strings that occur elsewhere in the corpus, with a family of suffix arrays.

Passages that may hold equal strings meet in one task (see
:mod:`lorekeep.llm.repeats`) and arrive there in batches.  Each batch gets a
suffix array.  It is merged with the last existing one of about its size, the
result with the next, and so on, so only logarithmically many arrays exist
and every suffix moves logarithmically often.  A merge is also the scan for
matches: equal strings become neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lorekeep.llm.repeats import WHOLE, find_repeats, merged_spans
from lorekeep.llm.text_units import SpanHash, byte_values


class SuffixFamily:
    """Suffix arrays over growing text, each sorted by the suffixes' first ``depth`` bytes.

    Suffixes need telling apart only up to ``depth``.  They are ordered by
    their first eight bytes and then by a hash of all ``depth`` bytes, which
    puts equal strings side by side.
    """

    def __init__(self, depth: int) -> None:
        self._depth = depth
        self._levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # first bytes, hash, suffix number
        self._matched = np.zeros(0, bool)

    def add(self, data: np.ndarray, starts: np.ndarray) -> None:
        """Add a batch: the suffixes of ``data`` at ``starts``, numbered on from the last batch's."""
        first = np.zeros(len(starts), np.uint64)
        for k in range(8):
            first = (first << np.uint64(8)) | data[starts + k]
        whole = SpanHash(byte_values(data)).spans(starts, starts + self._depth)
        numbers = np.arange(len(self._matched), len(self._matched) + len(starts), dtype=np.int32)
        self._matched = np.concatenate([self._matched, np.zeros(len(starts), bool)])
        level = self._sorted((first, whole, numbers))
        while self._levels and len(self._levels[-1][0]) <= 2 * len(level[0]):
            level = self._merged(self._levels.pop(), level)
        self._levels.append(level)

    def _sorted(self, level: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
        first, whole, numbers = level
        order = np.lexsort((whole, first))
        first, whole, numbers = first[order], whole[order], numbers[order]
        same = (first[1:] == first[:-1]) & (whole[1:] == whole[:-1])
        self._matched[numbers[1:][same]] = True
        self._matched[numbers[:-1][same]] = True
        one_each = np.concatenate([[True], ~same])[:len(numbers)]
        return first[one_each], whole[one_each], numbers[one_each]

    def _merged(self, old: tuple[np.ndarray, ...], new: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
        # A string that is single in each array but stands in both turns up here; one that was
        # already matched inside an array still marks its counterpart.
        return self._sorted(tuple(np.concatenate(pair) for pair in zip(old, new, strict=True)))

    def matched(self) -> np.ndarray:
        """Which suffixes share their first ``depth`` bytes with another; merges all levels."""
        while len(self._levels) > 1:
            new = self._levels.pop()
            self._levels.append(self._merged(self._levels.pop(), new))
        return self._matched


def _settle(width: int, batch_bytes: int, shard_bytes: int):
    """Settle passages in shards of about ``shard_bytes``; passages of one anchor stay together."""

    def settle_shard(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        family, at = SuffixFamily(width), 0
        while at < len(rows):
            batch, size = [], 0
            while at < len(rows) and size < batch_bytes:
                batch.append(rows[at][3])
                size += len(batch[-1])
                at += 1
            lengths = np.fromiter(map(len, batch), np.int64, len(batch))
            windows = lengths - width + 1
            begins = np.repeat(np.cumsum(lengths) - lengths - (np.cumsum(windows) - windows), windows)
            family.add(np.frombuffer(b"".join(batch), np.uint8), np.arange(int(windows.sum())) + begins)
        matched, first, spans = family.matched(), 0, []
        for _, _, copies, body in rows:
            starts = np.flatnonzero(matched[first:first + len(body) - width + 1])
            first += len(body) - width + 1
            spans.append([0, WHOLE] if copies > 1
                         else merged_spans(np.stack([starts, starts + width], axis=1)).ravel().tolist())
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
             pa.array(spans, pa.list_(pa.int32()))], names=["anchor", "run", "spans"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(v.as_py() for v in row) for batch in batches for row in zip(*batch.columns, strict=True))
        shard, size = [], 0
        for row in rows:
            if size >= shard_bytes and row[0] != shard[-1][0]:
                yield settle_shard(shard)
                shard, size = [], 0
            shard.append(row)
            size += len(row[3])
        if shard:
            yield settle_shard(shard)

    return settle


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 200, gram: int = 32, text: str = "text",
                          key: str = "doc_id", batch_bytes: int = 250_000,
                          shard_bytes: int = 1_000_000, hot_runs: int = 20_000, carry: Sequence[str] = ()) -> DataFrame:
    """Cut out of every text the strings of ``min_bytes`` or more UTF-8 bytes that also stand elsewhere.

    "Elsewhere" is any other place of the corpus, the same text included, and
    strings are judged on the input: all copies go, the first one too.  Returns
    ``key``, ``n_bytes``, ``n_removed``, ``spans`` (removed bytes, start and
    end, flat, as maximal runs) and ``kept``, the other bytes in order; a cut
    may fall inside a character.  Columns of ``docs`` named in ``carry`` follow
    unchanged, which saves joining them on again.  A null, empty or short text
    is kept whole.  Rows with a null key are left out, since no result could
    name them; rows with equal keys and texts are copies of each other.
    """
    if gram < 8 or gram > min_bytes:
        raise ValueError("gram must lie between 8 and min_bytes")

    def units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return byte_values(data), offsets

    def body(data: bytes):
        return lambda start, end: data[start:end]

    spans = find_repeats(docs, units, body, _settle(min_bytes, batch_bytes, shard_bytes), min_bytes, gram, key, text, hot_runs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                out = []
                for value, found in zip(batch.column(1), batch.column(2), strict=True):
                    data = (value.as_py() or "").encode()
                    removed = merged_spans(found.values.to_numpy()) if found.is_valid else np.zeros((0, 2), np.int64)
                    edges = [0, *removed.ravel().tolist(), len(data)]
                    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                    out.append((len(data), len(data) - len(kept), removed.ravel().tolist(), kept))
                n, gone, removed, left = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(n, pa.int64()), pa.array(gone, pa.int64()),
                     pa.array(removed, pa.list_(pa.int32())), pa.array(left, pa.binary()), *batch.columns[3:]],
                    names=[key, "n_bytes", "n_removed", "spans", "kept", *carry])

    carried = [F.col(name).alias(f"carried_{i}") for i, name in enumerate(carry)]
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"), *carried)
    schema = StructType.fromDDL(f"{key} long, n_bytes long, n_removed long, spans array<int>, kept binary")
    return (texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans", *texts.columns[2:])
            .mapInArrow(cut, StructType(schema.fields + [docs.schema[name] for name in carry])))
