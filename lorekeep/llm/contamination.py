"""Find benchmark items inside documents by greedy string tiling.

Documents and items are joined on shared seeds (short word sequences).  Each
pair found is then tiled: the longest match of words that are still free is
marked in both texts, again and again, until no match of the least length is
left.  The share of an item's words under tiles is its coverage, which does
not fall when the item's passages were put in another order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lorekeep.llm.tables import stored
from lorekeep.llm.text_units import SpanHash, Words, mix, text_chunks

# Words are digits, letters and all non-ASCII characters, lower-cased.
_GAP = np.uint64(1 << 40)
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def greedy_tiles(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Non-overlapping matches, longest first: ``(start in item, start in text, length)``.

    A match holds matches of every smaller length, so the longest one is found
    by halving, with the running hashes of all free runs of both sides.  Equal
    lengths go by their place in the item, then in the text.
    """
    free = [np.ones(len(item), bool), np.ones(len(text), bool)]
    rolling = [SpanHash(item), SpanHash(text)]

    def matching(length: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Starts and hashes of the free runs of each side that the other side has too."""
        sides = []
        for side, hashes in zip(free, rolling, strict=True):
            taken = np.concatenate([[0], np.cumsum(~side)])
            starts = np.flatnonzero(taken[length:] == taken[:-length])
            sides.append((starts, hashes.grams(length)[starts]))
        common = np.intersect1d(sides[0][1], sides[1][1])
        return [(starts[known], grams[known]) for starts, grams in sides for known in [np.isin(grams, common)]]

    tiles, longest = [], min(len(item), len(text))
    while longest >= least:
        low, high = least - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(matching(middle)[0][0]) else (low, middle - 1)
        if low < least:
            break
        own, other = matching(low)
        places = defaultdict(list)
        for start, gram in zip(other[0].tolist(), other[1].tolist(), strict=True):
            places[gram].append(start)
        for start, gram in zip(own[0].tolist(), own[1].tolist(), strict=True):
            if not free[0][start:start + low].all():
                continue
            for at, place in enumerate(places[gram]):
                if free[1][place:place + low].all():
                    free[0][start:start + low] = False
                    free[1][place:place + low] = False
                    tiles.append((start, place, low))
                    del places[gram][:at + 1]  # those before it are taken for good
                    break
            else:
                places[gram].clear()
        longest = low - 1
    return tiles


class _Items:
    """A block of benchmark items: their words, and sorted seeds beside the items that hold them."""

    def __init__(self, rows: list[tuple[int, str]], least: int) -> None:
        self.words = {}
        by_width: dict[int, list[tuple[np.ndarray, int]]] = defaultdict(list)
        for number, text in rows:
            data = np.frombuffer(text.encode(), np.uint8)
            words = Words(data, np.array([0, len(data)]), lower=True, space=_BETWEEN).hashes
            if len(words):
                self.words[number] = words
                width = min(least, len(words))
                by_width[width].append((np.unique(SpanHash(words).grams(width)), number))
        self.seeds = {}
        for width, held in by_width.items():
            seeds = np.concatenate([own for own, _ in held])
            order = np.argsort(seeds, kind="stable")
            self.seeds[width] = seeds[order], np.repeat([number for _, number in held], [len(own) for own, _ in held])[order]


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.6, min_tile: int = 5,
                       key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
                       block_bytes: int = 16_000_000) -> DataFrame:
    """Pairs of ``key`` and ``item_key`` where tiles cover at least ``min_coverage`` of the item.

    Also returns ``coverage``, ``n_tiles`` and ``longest_tile`` (in words).  An
    item shorter than ``min_tile`` words must occur whole.  Null and wordless
    texts and items match nothing, repeated rows give repeated pairs, and
    empty tables give an empty result.  The benchmark is sent to the documents
    in blocks of about ``block_bytes``.  A larger one means more passes, whose
    pairs are stored one after the other, so the driver holds one block at a time.
    """
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length(item_text)), F.lit(0))).first()[0]
    blocks = 1 + size // block_bytes
    kind = benchmark.schema[item_key].dataType
    schema = f"{key} long, {item_key} {kind.simpleString()}, coverage double, n_tiles int, longest_tile int"
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    found = None
    for block in range(blocks):
        rows = (benchmark.where(F.col(item_text).isNotNull() & (F.pmod(F.xxhash64(item_key, item_text), F.lit(blocks)) == block))
                .select(item_key, item_text).collect())
        names = [row[0] for row in rows]
        items = _Items([(number, row[1]) for number, row in enumerate(rows)], min_tile)
        pairs = texts.mapInArrow(_tile(items, names, min_tile, min_coverage, key, item_key, to_arrow_type(kind)), schema)
        pairs = stored(pairs, "leaks-of-block") if blocks > 1 else pairs
        found = pairs if found is None else found.unionByName(pairs)
    return found


def _tile(items: _Items, names: list, least: int, min_coverage: float, key: str, item_key: str, kind: pa.DataType):
    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, _, data, offsets in text_chunks(batch.column(1)):
                words = Words(data, offsets, lower=True, space=_BETWEEN)
                for number, places in _seed_hits(words, items).items():
                    doc, item = number
                    own, low = items.words[item], words.bounds[doc]
                    # Words farther than the item's length from every seed cannot be in a tile.
                    near = np.zeros(words.bounds[doc + 1] - low + 1, np.int64)
                    starts = np.array(places) - low
                    np.add.at(near, np.maximum(starts - len(own), 0), 1)
                    np.add.at(near, np.minimum(starts + len(own), len(near) - 1), -1)
                    inside = np.flatnonzero(np.cumsum(near)[:-1] > 0)
                    # Where words were left out, a value that no item holds keeps matches from running across.
                    gaps = np.flatnonzero(np.diff(inside) > 1) + 1
                    part = np.insert(words.hashes[low + inside], gaps, mix(gaps.astype(np.uint64) + _GAP))
                    tiles = greedy_tiles(own, part, min(least, len(own)))
                    coverage = sum(length for _, _, length in tiles) / len(own)
                    if coverage >= min_coverage:
                        out.append((batch.column(0)[row + doc].as_py(), names[item], coverage, len(tiles),
                                    max(length for _, _, length in tiles)))
            if out:
                doc, item, coverage, count, longest = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(item, kind),
                     pa.array(coverage, pa.float64()), pa.array(count, pa.int32()), pa.array(longest, pa.int32())],
                    names=[key, item_key, "coverage", "n_tiles", "longest_tile"])

    return tile


def _seed_hits(words: Words, items: _Items) -> dict[tuple[int, int], list[int]]:
    """For each (text, item) that share seeds, the places of those seeds among the chunk's words."""
    hits: dict[tuple[int, int], list[int]] = defaultdict(list)
    for width, (seeds, holders) in items.seeds.items():
        grams = SpanHash(words.hashes).grams(width)
        first, end = np.searchsorted(seeds, grams), np.searchsorted(seeds, grams, side="right")
        places = np.flatnonzero(first < end)
        docs = np.searchsorted(words.bounds, places, side="right") - 1
        for place, doc in zip(places.tolist(), docs.tolist(), strict=True):
            if place + width <= words.bounds[doc + 1]:
                for item in holders[first[place]:end[place]].tolist():
                    hits[doc, item].append(place)
    return hits
