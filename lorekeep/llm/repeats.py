"""Find passages that occur more than once in a corpus, at any scale.

Units are words or bytes; a *window* is ``width`` units in a row.  Comparing
every window of the corpus would cost far more than the corpus itself, so
windows are grouped first.  Among the short runs of ``gram`` units inside a
window, the one with the smallest hash is its anchor.  Neighbouring windows
mostly share an anchor and travel as one *run*; equal windows always have
equal anchors.  A run whose anchor is unique holds nothing repeated, and one
that equals another run is repeated whole.  Only runs that share an anchor
but differ go to a settling function, which sees each distinct text once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.llm.tables import stored
from lorekeep.llm.text_units import SpanHash, text_chunks

_LOW = np.uint64(0xFFFFFFFF)
RUNS = "doc_id long, start int, size int, anchor long, run long"
BODIES = "anchor long, run long, copies long, body binary"
WHOLE = (1 << 31) - 1  # as a span's end: up to the end of the run
SPANS = "anchor long, run long, spans array<int>"
COMMON_ANCHORS = 1000  # no more anchors than this are broadcast


def _sliding_least(values: np.ndarray, reach: int) -> np.ndarray:
    """The least of every ``reach`` neighbouring values."""
    least, span = values, 1
    while span * 2 <= reach:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    return np.minimum(least[:len(least) - (reach - span)], least[reach - span:]) if span < reach else least


def cut_runs(values: np.ndarray, bounds: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text number, start, end, anchor hash and run hash of each.

    ``bounds`` are the places in ``values`` where texts begin, and their end.
    """
    nothing = np.zeros(0, np.int64)
    if len(values) < width:
        return nothing, nothing, nothing, nothing, nothing
    span = SpanHash(values)
    grams = span.grams(gram)
    placed = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
    anchors = (_sliding_least(placed, width - gram + 1) & _LOW).astype(np.int64)
    text_ends = np.repeat(bounds[1:], np.diff(bounds))[:len(anchors)]
    windows = np.flatnonzero(np.arange(len(anchors)) + width <= text_ends)
    if not len(windows):
        return nothing, nothing, nothing, nothing, nothing
    of = anchors[windows]
    first = np.flatnonzero(np.concatenate([[True], (of[1:] != of[:-1]) | (np.diff(windows) != 1)]))
    starts = windows[first]
    ends = windows[np.append(first[1:], len(windows)) - 1] + width
    texts = np.searchsorted(bounds, starts, side="right") - 1
    return texts, starts, ends, grams[of[first]].view(np.int64), span.spans(starts, ends).view(np.int64)


def find_repeats(docs: DataFrame, units: Callable, body: Callable, settle: Callable, width: int, gram: int,
                 key: str = "doc_id", text: str = "text", hot_runs: int = 20_000) -> DataFrame:
    """``doc_id`` and ``spans`` (start and end units, flat) of all texts with repeated windows.

    ``units(data, offsets)`` gives a chunk's unit values and text bounds,
    ``body(text)`` a function that cuts the bytes of some of a text's units, and
    ``settle`` maps Arrow batches of ``BODIES``, sorted by anchor, to ``SPANS``.
    An anchor with more than ``hot_runs`` distinct runs is settled window by
    window in a shuffle instead, so no task ever holds an unbounded group.
    """
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, end, data, offsets in text_chunks(batch.column(1)):
                values, bounds = units(data, offsets)
                number, starts, ends, anchor, run = cut_runs(values, bounds, width, gram)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row:end][number], pa.int64()), pa.array(starts - bounds[number], pa.int32()),
                     pa.array(ends - starts, pa.int32()), pa.array(anchor), pa.array(run)],
                    names=["doc_id", "start", "size", "anchor", "run"])

    runs = texts.mapInArrow(runs_of, RUNS)
    shared = (runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("run").alias("a"), F.max("run").alias("b"))
              .where("n > 1").select("anchor", "n", F.expr("a <> b").alias("mixed")))
    runs = stored(_with_shared_anchors(runs, stored(shared, "shared-anchors")), "repeated-runs")

    distinct = (runs.where("mixed").groupBy("anchor", "run")
                .agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "size")).alias("at")))
    wanted = distinct.groupBy("at.doc_id").agg(F.collect_list(F.struct("at.start", "at.size", "anchor", "run", "copies"))
                                               .alias("wanted"))

    def bodies_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                rows = [(w["anchor"], w["run"], w["copies"], piece)
                        for value, asked in zip(part.column(0), part.column(1), strict=True)
                        for w, piece in _pieces(value.as_py().encode(), asked.as_py(), body)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(),
                                                                             pa.binary()), strict=True)],
                    names=["anchor", "run", "copies", "body"])

    bodies = texts.join(wanted, "doc_id").select("text", "wanted").mapInArrow(bodies_of, BODIES)
    hot = distinct.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > hot_runs).select("anchor")
    hot = stored(hot, "hot-anchors")
    if hot.isEmpty():
        settled = bodies.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(settle, SPANS)
    else:
        bodies = stored(bodies, "run-bodies")
        settled = (bodies.join(hot, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
                   .mapInArrow(settle, SPANS)
                   .unionByName(_settle_by_window(bodies.join(hot, "anchor", "left_semi"), units, width)))

    whole = runs.where("not mixed").select("doc_id", F.array(F.col("start"), F.col("start") + F.col("size")).alias("spans"))
    partly = (runs.where("mixed").join(settled.where(F.size("spans") > 0), ["anchor", "run"])
              .select("doc_id", F.transform("spans", lambda x: F.col("start") + F.least(x, F.col("size"))).alias("spans")))
    return whole.unionByName(partly).groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def _with_shared_anchors(runs: DataFrame, shared: DataFrame) -> DataFrame:
    """The runs whose anchor is in ``shared``, with its ``mixed``; no anchor's runs have to meet in one task.

    Anchors of more than a thousandth of the shared runs, so at most a thousand
    anchors, are looked up where the runs are read.  Their runs are then dealt
    out by place, the others by anchor.
    """
    total = shared.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = shared.where(F.col("n") * COMMON_ANCHORS > total).select("anchor", F.col("mixed").alias("known"))
    marked = runs.join(F.broadcast(common), "anchor", "left").withColumn(
        "dealt", F.when(F.col("known").isNull(), F.col("anchor")).otherwise(F.xxhash64("doc_id", "start")))
    found = marked.join(shared.select(F.col("anchor").alias("dealt"), "mixed"), "dealt", "left")
    return found.select(*runs.columns, F.coalesce("known", "mixed").alias("mixed")).where(F.col("mixed").isNotNull())


def _pieces(data: bytes, asked: list[dict], body: Callable) -> Iterator[tuple[dict, bytes]]:
    cut = body(data)
    for w in asked:
        yield w, cut(w["start"], w["start"] + w["size"])


def _settle_by_window(bodies: DataFrame, units: Callable, width: int) -> DataFrame:
    """Settle runs by counting each of their windows in a shuffle."""

    def windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, run, _, data in zip(*batch.columns, strict=True):
                data = np.frombuffer(data.as_py(), np.uint8)
                values, _ = units(data, np.array([0, len(data)]))
                windows = SpanHash(values).grams(width).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([anchor.as_py()] * len(windows)), pa.array([run.as_py()] * len(windows)),
                     pa.array(np.arange(len(windows), dtype=np.int32)), pa.array(windows)],
                    names=["anchor", "run", "start", "window"])

    windows = bodies.mapInArrow(windows_of, "anchor long, run long, start int, window long")
    repeated = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1")
    found = (windows.join(repeated, "window").groupBy("anchor", "run")
             .agg(F.flatten(F.collect_list(F.array(F.col("start"), F.col("start") + width))).alias("spans")))
    copied = bodies.where("copies > 1").select("anchor", "run", F.array(F.lit(0), F.lit(WHOLE)).alias("spans"))
    return found.unionByName(copied)


def merged_spans(spans: np.ndarray) -> np.ndarray:
    """Flat start and end pairs, sorted and with overlapping or touching ones joined, as rows."""
    pairs = np.asarray(spans, np.int64).reshape(-1, 2)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    if not len(pairs):
        return pairs
    reach = np.maximum.accumulate(pairs[:, 1])
    opens = np.concatenate([[True], pairs[1:, 0] > reach[:-1]])
    first = np.flatnonzero(opens)
    return np.stack([pairs[first, 0], reach[np.append(first[1:], len(pairs)) - 1]], axis=1)
