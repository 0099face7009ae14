"""Pack documents into shards without parting equal texts: best fit, largest first.

Sizing the whole corpus group by group on one machine would not scale, so only
groups that matter on their own (a fixed share of a shard or more, hence a
bounded number) are packed singly.  All others are first pooled by hash into a
fixed number of parcels.  A group larger than a whole shard cannot stay
together and is dealt out in parts.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lorekeep.llm.tables import stored


class _Gaps:
    """Open bins by remaining capacity in a balanced tree (a treap of ``(priority, key, left, right)``)."""

    def __init__(self) -> None:
        self._root = None
        self._random = random.Random(0)

    def _split(self, node, key):
        if node is None:
            return None, None
        if node[1] < key:
            low, high = self._split(node[3], key)
            return (node[0], node[1], node[2], low), high
        low, high = self._split(node[2], key)
        return low, (node[0], node[1], high, node[3])

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[0] > high[0]:
            return low[0], low[1], low[2], self._join(low[3], high)
        return high[0], high[1], self._join(low, high[2]), high[3]

    def add(self, gap: int, number: int) -> None:
        low, high = self._split(self._root, (gap, number))
        self._root = self._join(self._join(low, (self._random.random(), (gap, number), None, None)), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least capacity that still holds ``size``."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            self._root = low
            return None
        node = high
        while node[2] is not None:
            node = node[2]
        _, rest = self._split(high, (node[1][0], node[1][1] + 1))
        self._root = self._join(low, rest)
        return node[1]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """The bin of each item, largest item first into the tightest bin that holds it.

    Bins are numbered in the order they are opened; equal sizes keep their
    order.  An item above ``capacity`` raises ``ValueError``.
    """
    gaps, bins, opened = _Gaps(), [0] * len(sizes), 0
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        if sizes[item] > capacity:
            raise ValueError(f"an item of size {sizes[item]} exceeds the capacity {capacity}")
        found = gaps.take_tightest(sizes[item])
        if found is None:
            found, opened = (capacity, opened), opened + 1
        bins[item] = found[1]
        gaps.add(found[0] - sizes[item], found[1])
    return bins


def pack_into(sizes: Sequence[int], n_bins: int) -> list[int]:
    """Bins 0 to ``n_bins - 1`` for all items, with the least capacity at which best fit needs no more bins."""
    if not sizes:
        return []
    low = max(max(sizes), -(-sum(sizes) // n_bins))
    high = low + max(sizes)
    best = None
    while best is None or low < high:
        middle = high if best is None else (low + high) // 2
        bins = best_fit_decreasing(sizes, middle)
        if max(bins) < n_bins:
            best, high = bins, middle
        elif best is None:
            high += max(sizes)
        else:
            low = middle + 1
    return best


def pack_shards(docs: DataFrame, n_shards: int = 16, text: str = "text", key: str = "doc_id", parcels: int = 4096,
                single_share: float = 1 / 64, rows_per_chunk: int = 100_000) -> DataFrame:
    """Shard and slot of every document, with shard sizes as equal as best fit makes them.

    Returns ``key``, ``size`` (UTF-8 bytes plus one), ``text_crc32``, ``shard``
    and ``slot`` (gapless from 0 in each shard).  Documents with equal texts
    share a shard unless together they exceed an even share of all bytes; null
    texts count as empty ones.  Repeated rows are kept and packed like others;
    an empty table gives an empty result.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    sized = stored(docs.select(F.col(key), (F.octet_length(value) + 1).cast("long").alias("size"),
                               F.crc32(value.cast("binary")).alias("text_crc32"), F.xxhash64(value).alias("same")),
                   "shard-sizes")
    total, rows = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    even = max(1, total // n_shards)
    # At most n_shards / single_share groups are this large.
    large = (sized.groupBy("same").agg(F.sum("size").alias("together"))
             .where(F.col("together") > int(even * single_share)))
    # A group beyond an even share is cut into parts of about a sixteenth of it.
    large = large.select("same", F.when(F.col("together") > even, F.ceil(F.col("together") * 16 / even))
                         .otherwise(1).alias("parts"))
    item = F.when(F.col("parts").isNull(), F.struct(F.lit(0).alias("kind"), F.pmod("same", F.lit(parcels)).alias("a"),
                                                    F.lit(0).cast("long").alias("b"))) \
            .otherwise(F.struct(F.lit(1).alias("kind"), F.col("same").alias("a"),
                                F.pmod(F.xxhash64(key), F.col("parts")).cast("long").alias("b")))
    items = sized.join(F.broadcast(large), "same", "left").withColumn("item", item)
    sums = sorted((tuple(r["item"]), r["size"]) for r in items.groupBy("item").agg(F.sum("size").alias("size")).collect())
    bins = pack_into([size for _, size in sums], n_shards)
    spark = docs.sparkSession
    placed = spark.createDataFrame([(*i, b) for (i, _), b in zip(sums, bins, strict=True)],
                                   "kind int, a long, b long, shard int").select(F.struct("kind", "a", "b").alias("item"), "shard")
    sharded = items.join(F.broadcast(placed), "item").select(key, "size", "text_crc32", "shard")
    return number_rows(sharded, "shard", key, -(-rows // (n_shards * rows_per_chunk)))


def number_rows(rows: DataFrame, group: str, key: str, chunks: int) -> DataFrame:
    """Add ``slot``, gapless from 0 in each ``group``, numbering at most one chunk of a group in a task."""
    chunked = rows.withColumn("chunk", F.pmod(F.xxhash64(key), F.lit(max(1, chunks))))
    before = Window.partitionBy(group).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    first = (chunked.groupBy(group, "chunk").agg(F.count("*").alias("n"))
             .select(group, "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_slot")))
    within = Window.partitionBy(group, "chunk").orderBy(key)
    return (chunked.withColumn("place", F.row_number().over(within)).join(first, [group, "chunk"])
            .withColumn("slot", F.col("first_slot") + F.col("place") - 1).drop("chunk", "first_slot", "place"))
